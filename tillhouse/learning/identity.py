"""Identity resolution: find customer accounts that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    regexp_replace,
    translate,
    trim,
    when,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize
from tillhouse.vocabulary import EMAIL_PATTERN


def _normalize_contacts(customer_versions: DataFrame) -> DataFrame:
    """Return each customer's distinct normalized emails and phone numbers. Invalid values become null.

    Only emails contain an @, so both contact types can share a column without collisions.
    """
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        when(email.rlike(EMAIL_PATTERN), email), when(phone.rlike("[1-9]"), phone)
    )
    versions_with_id = customer_versions.filter("customer_id IS NOT NULL")
    return versions_with_id.select(
        "customer_id", explode(valid_contacts).alias("contact")
    ).distinct()


def resolve_identities(customer_versions: DataFrame) -> DataFrame:
    """Group customers who have ever shared an email or phone number, directly or transitively.

    Customers sharing a contact are linked to its minimum customer ID rather than to each other, so the
    edge count grows linearly instead of quadratically, even when millions share one contact.
    """
    contacts = materialize(_normalize_contacts(customer_versions))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("least_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        lookup_join(contacts, shared_contacts, ["contact"], how="inner"),
        "customer_id",
        "least_holder",
    )
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("other_members")
    )
    customer_groups = (
        contacts.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr("customer_id", "coalesce(component, customer_id) AS group_id")
    )
    return lookup_join(customer_groups, group_sizes, ["group_id"]).selectExpr(
        "customer_id", "group_id", "1 + zeroifnull(other_members) AS group_size"
    )
