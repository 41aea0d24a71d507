"""Staging queries over a warehouse or a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_all
from tillhouse.sources.feeds import INVENTORY, ORDERS, PRODUCTS, RETURNS
from tillhouse.staging.layer import Staging
from tillhouse.staging.profiling import profile_type_conversions, profile_document_keys


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest document, including its nested address, as typed columns."""
    return Staging.open(spark, data_dir).publish("stg_customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest document as typed columns."""
    return Staging.open(spark, data_dir).publish("stg_products")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest document as typed columns."""
    return Staging.open(spark, data_dir).publish("stg_orders")


def stg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each product return as typed columns."""
    return Staging.open(spark, data_dir).publish("stg_returns")


def document_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys of the five feeds to detect new keys and inconsistent casing."""
    return profile_document_keys(Staging.open(spark, data_dir))


def staging_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw numeric and date values that become null in staging because their cast fails."""
    staging = Staging.open(spark, data_dir)
    return union_all(
        profile_type_conversions(staging.raw(feed), feed)
        for feed in (ORDERS, PRODUCTS, RETURNS, INVENTORY)
    )
