"""Logistic regression models for order return propensity and customer churn risk."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    expr,
    least,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    stddev_pop,
    when,
    xxhash64,
)

from tillhouse.functions.measures import flag
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize

# Smoothing strength: the number of pseudo-orders that shrink a group's return rate towards the prior.
_PRIOR_ORDERS = 20

_RETURN_HISTORY_KEYS = ("product_id", "customer_id")


def _fit_and_score(
    df: DataFrame, features: Mapping[str, Column], label_col: str, output_col: str
) -> DataFrame:
    """Fit on the `is_training` rows and return the remaining rows with the predicted probability in `output_col`."""
    feature_array = array(*(feature.cast("double") for feature in features.values()))
    features_df = materialize(df.withColumn("array", feature_array)).withColumn(
        "features", array_to_vector("array")
    )
    train_df = features_df.filter("is_training")
    scoring_df = features_df.filter("NOT is_training")
    num_rows, num_positives = train_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(
        labelCol=label_col, regParam=2 / num_rows, maxIter=50, tol=1e-5
    ).fit(train_df)
    return model.transform(scoring_df).withColumn(
        output_col, vector_to_array("probability")[1]
    )


def return_propensity(orders: DataFrame, score_from: date) -> DataFrame:
    """Train on enriched orders dated before `score_from` and predict return probability from that date onwards.

    The base feature is the category's smoothed return rate. Order amount, product rating, and the product's
    and customer's mean residual against that rate are added if statistically significant. Target encoding
    replaces one-hot encoding, so the number of coefficients stays small for any catalogue size.

    To prevent target leakage, training orders are split into two folds, and each order's product and customer
    encodings are computed from the other fold.
    """
    dated_df = materialize(
        orders.filter("order_date IS NOT NULL")
        .select(
            "order_id",
            "order_date",
            "is_returned",
            "total_amount",
            "product_rating",
            "category",
            *_RETURN_HISTORY_KEYS,
        )
        .withColumn("is_training", col("order_date") < score_from)
    )
    train_df = dated_df.filter("is_training")
    overall_rate, mean_rating = train_df.selectExpr(
        "(count_if(is_returned = 1) + 1) / (count(*) + 2)",
        "zeroifnull(avg(double(product_rating)))",
    ).first()
    rate = (F.sum("is_returned") + _PRIOR_ORDERS * overall_rate) / (
        count("*") + _PRIOR_ORDERS
    )
    baseline_df = lookup_join(
        dated_df,
        train_df.groupBy("category").agg(rate.alias("rate")),
        ["category"],
        match_nulls=True,
    )
    fold = when(col("is_training"), pmod(xxhash64("order_id"), 2))
    encoded_df = baseline_df = baseline_df.fillna({"rate": overall_rate}).withColumn(
        "half", fold
    )

    residual = col("is_returned") - col("rate")
    features = {
        "amount": expr("log1p(greatest(total_amount, 0))"),
        "rating": least(coalesce("product_rating", lit(mean_rating)), lit(5)),
    }

    def smoothed_mean_residual(condition: Column) -> Column:
        return F.sum(when(condition, residual)) / (count_if(condition) + _PRIOR_ORDERS)

    for key in _RETURN_HISTORY_KEYS:
        encodings = [
            smoothed_mean_residual(condition)
            for condition in (col("half") == 1, col("half") == 0, lit(True))
        ]
        history_df = (
            baseline_df.filter("is_training")
            .groupBy(key)
            .agg(array(*encodings).alias(f"{key}_record"))
        )
        encoded_df = lookup_join(encoded_df, history_df, [key], match_nulls=True)
        features[key] = expr(f"zeroifnull(get({key}_record, int(coalesce(half, 2))))")

    encoded_df = materialize(encoded_df)
    selected = _select_significant_features(
        encoded_df.filter("is_training"), features, residual
    )
    scored_df = _fit_and_score(
        encoded_df,
        {"category": expr("ln(rate / (1 - rate))"), **selected},
        "is_returned",
        "probability",
    )
    return scored_df.selectExpr(
        "order_id", "order_date", "is_returned", "probability AS return_probability"
    )


def _select_significant_features(
    train_df: DataFrame, features: Mapping[str, Column], residual: Column
) -> dict[str, Column]:
    """Select features whose correlation with `residual` is over three standard errors from zero. Others only add noise."""
    tests = (
        F.abs(covar_pop(feature, residual)) * sqrt(count("*"))
        > 3 * stddev_pop(feature) * stddev_pop(residual)
        for feature in features.values()
    )
    return {
        name: features[name]
        for name, is_significant in zip(features, train_df.agg(*tests).first())
        if is_significant
    }


def lapse_risk(
    orders: DataFrame, train_cutoff: date, score_cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Predict each customer's probability of placing no order in the `horizon_days` after `score_cutoff`.

    Only customers who had ordered by then are scored. The model is trained on the same target as of the earlier
    `train_cutoff`. Features compare recency with the customer's usual order frequency and use no orders dated
    after their cutoff.
    """
    is_within_cutoff = col("order_date") <= col("cut_off")
    order_age_days = when(is_within_cutoff, datediff("cut_off", "order_date"))
    customers_df = (
        orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .withColumn("cut_off", explode(lit([train_cutoff, score_cutoff])))
        .groupBy("customer_id", (col("cut_off") == train_cutoff).alias("is_training"))
        .agg(
            F.min(order_age_days).alias("recency_days"),
            F.max(order_age_days).alias("tenure_days"),
            count(order_age_days).alias("orders"),
            count_if(order_age_days < horizon_days).alias("recent_orders"),
            flag(
                count_if(datediff("order_date", "cut_off").between(1, horizon_days))
                == 0
            ).alias("lapsed"),
        )
        .filter("orders > 0")
    )
    features = {
        "silence": sqrt("recency_days"),
        "orders": log("orders"),
        "recent_orders": log1p("recent_orders"),
        "orders_missed": expr(
            "log1p(recency_days * orders / (tenure_days - recency_days + 90))"
        ),
    }
    scored_df = _fit_and_score(customers_df, features, "lapsed", "lapse_probability")
    return scored_df.select(
        "customer_id", "recency_days", "lapsed", "lapse_probability"
    )
