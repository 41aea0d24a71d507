"""Test sketch error bounds and compare models against simple baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import create_df, values
from tests.comparison import run_sql
from tillhouse.catalog import all_queries
from tillhouse.definitions import inline_dependencies
from tillhouse.learning.clusters import rfm_clusters
from tillhouse.learning.risk import return_propensity
from tillhouse.operators.scratch import materialize
from tillhouse.periods import HALF_YEAR_START, PREVIOUS_HALF_YEAR_START


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def run_query_as_pandas(name, spark, data_dir):
    df = all_queries()[name](spark, data_dir)
    return pd.DataFrame(df.collect(), columns=df.columns)


def run_sql_as_pandas(sql, data_dir):
    columns, rows = run_sql(inline_dependencies(sql), data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def area_under_curve(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def mean_squared_error(labels, scores):
    return ((labels - scores) ** 2).mean()


def has_enough_samples_per_class(*label_sets):
    return all(min(labels.sum(), (1 - labels).sum()) >= 100 for labels in label_sets)


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    estimates = run_query_as_pandas("approx_category_buyers", spark, data_dir)
    exact = run_sql_as_pandas("FROM exact_category_buyers", data_dir)
    joined = estimates.merge(
        exact, on=["category", "order_month", "order_count"], suffixes=("", "_exact")
    )
    assert len(joined) == len(estimates) == len(exact)
    for name in ("month_buyers", "buyers_to_date"):
        assert (
            abs(joined[name] - joined[f"{name}_exact"])
            <= np.maximum(2, 0.05 * joined[f"{name}_exact"])
        ).all()


def test_cut_point_rank_error_is_within_one_percent(spark, data_dir):
    metrics = run_sql_as_pandas(
        """SELECT customer_recency_days AS recency, customer_total_orders AS frequency,
        customer_lifetime_value::DOUBLE AS monetary FROM customer_lifetime_metrics WHERE customer_id IS NOT NULL""",
        data_dir,
    )
    cut_points = run_query_as_pandas("approx_rfm_cut_points", spark, data_dir)
    assert len(cut_points) == 9
    for row in cut_points.itertuples():
        non_null = metrics[row.measure].dropna()
        assert row.customer_count == len(non_null) and (non_null == row.cut_point).any()
        assert (non_null < row.cut_point).sum() <= (row.percentile + 1) / 100 * len(
            non_null
        ) + 1
        assert (non_null <= row.cut_point).sum() >= (row.percentile - 1) / 100 * len(
            non_null
        ) - 1


def test_clusters_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    clustered = run_query_as_pandas(
        "customer_rfm_clusters", spark, data_dir
    ).sort_values("customer_id")
    features = run_sql_as_pandas(
        """SELECT customer_recency_days, ln(1 + customer_total_orders), ln(1 + greatest(customer_lifetime_value, 0))
        FROM customer_lifetime_metrics WHERE customer_id IS NOT NULL AND customer_recency_days IS NOT NULL
        ORDER BY customer_id""",
        data_dir,
    ).to_numpy(float)
    points = clustered[["recency_z", "frequency_z", "monetary_z"]]
    np.testing.assert_allclose(
        points, (features - features.mean(axis=0)) / features.std(axis=0), atol=1e-9
    )

    centroids = points.groupby(clustered.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered)), centroids.index.get_indexer(clustered.cluster_id)
    ]
    assert set(clustered.cluster_id) <= set(range(6))
    assert assigned_sq_distances.sum() <= (points.to_numpy() ** 2).sum() / 2
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95


@pytest.mark.parametrize("distinct_customers", [1, 2])
def test_fewer_distinct_customers_than_clusters(spark, distinct_customers):
    rows = [
        (customer_id, customer_id % distinct_customers, 1, None)
        for customer_id in range(10)
    ]
    schema = "customer_id int, customer_recency_days int, customer_total_orders int, customer_lifetime_value int"
    clustered = rfm_clusters(create_df(spark, rows, schema))
    assert values(clustered.select("frequency_z", "monetary_z").distinct()) == [(0, 0)]
    assert clustered.select("cluster_id").distinct().count() == distinct_customers


def test_return_model_meets_category_baseline_on_holdout_orders(spark, data_dir):
    orders = run_sql_as_pandas(
        "SELECT order_id, order_date, is_returned, category FROM orders_enriched",
        data_dir,
    )
    orders = orders.dropna(subset="order_date").fillna({"category": "(none)"})
    train = orders[orders.order_date < HALF_YEAR_START]
    holdout = orders[orders.order_date >= HALF_YEAR_START]
    predictions = run_query_as_pandas("order_return_propensity", spark, data_dir)
    scored = holdout.merge(predictions)
    assert len(scored) == len(holdout) == len(predictions)
    assert scored.return_probability.between(0, 1).all()

    labels = scored.is_returned
    scores = scored.return_probability
    if has_enough_samples_per_class(train.is_returned, labels):
        baseline = scored.category.map(
            train.groupby("category").is_returned.mean()
        ).fillna(train.is_returned.mean())
        assert (
            area_under_curve(labels, scores)
            >= area_under_curve(labels, baseline) - 0.02
        )
        assert (
            mean_squared_error(labels, scores)
            <= mean_squared_error(labels, baseline) + 0.005
        )


@pytest.fixture(scope="module")
def sample_orders(spark, data_root):
    enriched = all_queries()["orders_enriched"](spark, str(data_root / "sf0.1"))
    return materialize(enriched.where("order_date IS NOT NULL"))


@pytest.mark.parametrize(
    "fixed",
    [
        {},
        {"category": "one"},
        dict.fromkeys(["category", "product_id", "product_rating"]),
        {"customer_id": 1},
    ],
    ids=["as given", "one category", "no products", "one customer"],
)
def test_return_model_stays_calibrated_with_constant_features(sample_orders, fixed):
    dtypes = dict(sample_orders.dtypes)
    df = sample_orders.withColumns(
        {name: lit(value).cast(dtypes[name]) for name, value in fixed.items()}
    )
    orders = (
        df.select("order_id", "order_date", "is_returned", "category")
        .toArrow()
        .to_pandas()
        .fillna("(none)")
    )
    train = orders[orders.order_date < HALF_YEAR_START]
    scored = orders.merge(return_propensity(df, HALF_YEAR_START).toArrow().to_pandas())
    labels = scored.is_returned
    scores = scored.return_probability
    assert has_enough_samples_per_class(train.is_returned, labels)

    baseline = scored.category.map(train.groupby("category").is_returned.mean()).fillna(
        train.is_returned.mean()
    )
    assert area_under_curve(labels, scores) >= area_under_curve(labels, baseline) - 0.02
    assert (
        mean_squared_error(labels, scores)
        <= mean_squared_error(labels, baseline) + 0.005
    )
    assert scores.mean() == pytest.approx(baseline.mean(), abs=0.02)


def test_return_model_has_no_label_leakage(spark, awkward_dir):
    orders = materialize(all_queries()["orders_enriched"](spark, awkward_dir))
    is_scored = col("order_date") >= HALF_YEAR_START
    flipped = orders.withColumn(
        "is_returned", F.abs(col("is_returned") - is_scored.cast("int"))
    )
    original_scores, flipped_scores = (
        dict(
            values(
                return_propensity(df, HALF_YEAR_START), "order_id", "return_probability"
            )
        )
        for df in (orders, flipped)
    )
    assert flipped_scores == pytest.approx(original_scores, abs=1e-4)


def test_lapse_model_meets_baselines_six_months_after_training(spark, data_dir):
    def get_customers_as_of(cutoff):
        return run_sql_as_pandas(
            f"""SELECT customer_id,
            DATE '{cutoff}' - max(order_date) FILTER (order_date <= '{cutoff}') AS recency_days,
            (count(*) FILTER (order_date - DATE '{cutoff}' BETWEEN 1 AND 180) = 0)::INTEGER AS lapsed
            FROM resolved_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING recency_days >= 0""",
            data_dir,
        )

    train = get_customers_as_of(PREVIOUS_HALF_YEAR_START)
    holdout = get_customers_as_of(HALF_YEAR_START)
    predictions = run_query_as_pandas("customer_lapse_risk", spark, data_dir)
    scored = holdout.merge(predictions)
    assert len(scored) == len(holdout) == len(predictions)
    assert scored.lapse_probability.between(0, 1).all()

    labels = scored.lapsed
    scores = scored.lapse_probability
    if has_enough_samples_per_class(train.lapsed, labels):
        assert (
            area_under_curve(labels, scores)
            >= area_under_curve(labels, scored.recency_days) - 0.03
        )
        assert (
            mean_squared_error(labels, scores)
            <= mean_squared_error(labels, train.lapsed.mean()) + 0.005
        )
