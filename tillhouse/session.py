"""Spark session setup tuned for these jobs. Results do not depend on the settings."""

from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.app.name": "tillhouse",
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark tracks only the average shuffle block size, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a call site for every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A transform run generates several hundred classes, and a stream reuses the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split join partitions skewed by a hot customer or product key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when every lookup table partition is within this size, to avoid sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Write accepted and rejected rows concurrently to avoid sorting by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Reading the wide table takes six times as long when codegen puts all 56 columns in one method.
    "spark.sql.codegen.maxFields": "50",
}

_TRIM_COMMAND = "systemTrimNativeHeap"
_COMMAND_SIGNATURE = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def release_jvm_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap to release freed memory to the operating system.

    Query planning and compilation allocate native memory in many threads, and glibc retains it in its malloc arenas.
    Over a multi-step job this adds up to hundreds of megabytes. No-op if the JVM does not support the trim command.
    """
    jvm_class = partial(getattr, spark._jvm)
    new_array = spark.sparkContext._gateway.new_array
    param_types = new_array(jvm_class("java.lang.Class"), 4)
    arguments = new_array(jvm_class("java.lang.Object"), 4)
    load_class = jvm_class("java.lang.Class").forName
    for index, class_name in enumerate(_COMMAND_SIGNATURE):
        param_types[index] = load_class(class_name)
    arguments[0] = jvm_class("javax.management.ObjectName")(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = _TRIM_COMMAND
    # Use reflection: the MBeanServer implementation class is not exported, so Py4J cannot call it directly.
    method = load_class("javax.management.MBeanServer").getMethod("invoke", param_types)
    with suppress(Py4JJavaError, PySparkException):
        method.invoke(
            jvm_class(
                "java.lang.management.ManagementFactory"
            ).getPlatformMBeanServer(),
            arguments,
        )
