"""Machine learning and identity resolution queries over a warehouse or a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.clusters import rfm_clusters
from tillhouse.learning.identity import resolve_identities
from tillhouse.learning.risk import lapse_risk, return_propensity
from tillhouse.marts import direct
from tillhouse.marts.customers import compute_lifetime_metrics
from tillhouse.marts.facts import with_return_flag
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import HALF_YEAR_START, PREVIOUS_HALF_YEAR_START
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, RETURNS
from tillhouse.staging.layer import Staging


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a group of accounts linked by shared emails or phone numbers."""
    return resolve_identities(
        Staging.open(spark, data_dir).versions(CUSTOMERS, ["email", "phone"])
    )


def customer_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by recency, frequency and monetary value."""
    return rfm_clusters(
        compute_lifetime_metrics(
            direct.get_orders_by_entity(Staging.open(spark, data_dir), CUSTOMERS)
        )
    )


def order_return_propensity(
    spark: SparkSession, data_dir: str, *, score_from: date = HALF_YEAR_START
) -> DataFrame:
    """Train on older orders and predict each newer order's return probability, alongside the actual outcome."""
    staging = Staging.open(spark, data_dir)
    products = direct.dim_product(staging).selectExpr(
        "product_id", "category", "rating AS product_rating"
    )
    orders = with_return_flag(staging.latest(ORDERS), staging.latest(RETURNS))
    return return_propensity(lookup_join(orders, products, ["product_id"]), score_from)


def customer_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    train_on: date = PREVIOUS_HALF_YEAR_START,
    score_on: date = HALF_YEAR_START
) -> DataFrame:
    """Predict each customer's churn probability (180 days without an order), alongside the actual outcome."""
    return lapse_risk(
        direct.get_orders_by_entity(Staging.open(spark, data_dir), CUSTOMERS),
        train_on,
        score_on,
    )
