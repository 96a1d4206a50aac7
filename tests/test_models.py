"""Evaluate models on held-out data, and check for data leakage and nondeterminism."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.datasets import generate_patterned_tables, write_tables
from tests.support import MULTI_PARTITION_CONF, create_df, rows_of
from tillroll.learning import (
    anomalies,
    categories,
    clusters,
    forecast,
    outlook,
    recommendations,
)
from tillroll.operators.facts import customer_visits
from tillroll.plans.retail_data import RetailData
from tillroll.queries import models
from tillroll.queries.catalogue import all_queries
from tillroll.queries.dates import LAST_QUARTER_START, VERDICT_TEST_START
from tillroll.scratch import materialize
from tillroll.session import settings
from tillroll.sources.warehouse import Warehouse

MODELS = [
    query for query in all_queries().values() if query.__module__ == models.__name__
]


@pytest.fixture(scope="module")
def patterned_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("patterned"), **generate_patterned_tables()
    )


@pytest.fixture(scope="module", params=["patterned_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    return materialize(RetailData(spark, data_dir).facts)


@pytest.fixture(scope="module")
def labelled(spark, data_dir, facts):
    reviews_df = RetailData(spark, data_dir).table("transaction_reviews")
    return anomalies.label_facts(facts, reviews_df, VERDICT_TEST_START)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (~labels).sum())


def test_classifier_ranks_held_out_anomalies_first(spark, data_dir, facts, tmp_path):
    result_df = models.anomaly_classifier(spark, data_dir, str(tmp_path))
    scored_pdf = result_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.role == "test"]
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(test_pdf.score, test_pdf.label) >= 0.85
    model_df = Warehouse(spark, tmp_path).read(anomalies.MODEL_TABLE)
    rescored_df = anomalies.score_facts(facts, model_df).select("line_no", "score")
    assert rows_of(rescored_df) == rows_of(result_df.select("line_no", "score"))


def test_classifier_ignores_held_out_labels(spark, labelled, tmp_path):
    flipped_df = labelled.withColumn(
        "label", F.expr("if(role = 'test', NOT label, label)")
    )
    expected = rows_of(anomalies.classify_anomalies(labelled, tmp_path).drop("label"))
    result_df = anomalies.classify_anomalies(flipped_df.repartition(5), tmp_path)
    assert rows_of(result_df.drop("label")) == expected


def test_classifier_handles_single_class_labels(labelled, tmp_path):
    scored_df = anomalies.classify_anomalies(labelled.where("NOT label"), tmp_path)
    [(score,)] = scored_df.select("score").distinct().collect()
    assert 0 < score < 0.01


def test_unsupervised_scores_agree_with_audit_labels(spark, data_dir, labelled):
    scored_pdf = models.unlabelled_anomaly_scores(spark, data_dir).toPandas()
    labelled_pdf = scored_pdf.merge(
        labelled.select("line_no", "label").dropna().toPandas()
    )
    assert area_under_roc(labelled_pdf.score, labelled_pdf.label) >= 0.8
    flags = scored_pdf.sort_values(
        ["score", "line_no"], ascending=[False, True]
    ).flagged.tolist()
    assert flags == [position * 100 < len(flags) for position in range(len(flags))]


def test_score_ties_are_broken_by_lowest_line_number(spark):
    tied_df = spark.range(201).selectExpr(
        "id AS line_no",
        "1 AS product_id",
        "1 AS quantity",
        "2.0 AS amount",
        "2.0 AS price",
    )
    flagged_df = anomalies.compute_unsupervised_anomaly_scores(tied_df).where("flagged")
    assert rows_of(flagged_df.select("line_no")) == [(0,), (1,), (2,)]


def test_finds_five_compact_clusters_regardless_of_partitioning(spark, data_dir):
    result_df = models.customer_behaviour_clusters(spark, data_dir)
    pdf = result_df.toPandas()
    log_features = np.log1p(pdf[list(clusters.RFM_COLUMNS)].astype(float))
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_errors = (z_scores - z_scores.groupby(pdf.cluster).transform("mean")) ** 2
    assert set(pdf.cluster) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.32 * (z_scores**2).to_numpy().sum()
    with settings(spark, MULTI_PARTITION_CONF):
        assert rows_of(models.customer_behaviour_clusters(spark, data_dir)) == rows_of(
            result_df
        )


def test_identical_customers_share_a_cluster(spark):
    rfm_df = spark.range(4).selectExpr(
        "3 AS recency_days", "1 AS purchase_days", "9 AS total_amount"
    )
    assert {row.cluster for row in clusters.cluster_customers(rfm_df).collect()} == {0}


def test_repeat_purchase_predictions_are_discriminative_and_calibrated(spark, data_dir):
    pdf = models.repeat_purchase_prediction(spark, data_dir).toPandas()
    assert area_under_roc(pdf.probability, pdf.bought_again) >= 0.8
    assert pdf.probability.mean() == pytest.approx(pdf.bought_again.mean(), abs=0.1)


@pytest.mark.parametrize(
    "buyer", ["customer_id", "if(line_no % 3 = 0, 1, customer_id)"]
)
def test_predicted_value_approximates_total_revenue_and_identifies_top_customers(
    facts, buyer
):
    transactions_df = facts.withColumn("customer_id", F.expr(buyer))
    predictions_df = outlook.predict_customer_value(
        customer_visits(transactions_df), LAST_QUARTER_START
    )
    pdf = predictions_df.toPandas().astype(float)
    actual_total = pdf.actual_revenue.sum()
    assert pdf.predicted_revenue.min() >= 0
    assert pdf.predicted_revenue.sum() == pytest.approx(actual_total, rel=0.35)
    assert (
        pdf.nlargest(len(pdf) // 5, "predicted_revenue").actual_revenue.sum()
        >= 0.6 * actual_total
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, facts):
    daily_df = facts.groupBy("category", "transaction_date").agg(
        F.sum("amount").cast("double")
    )
    revenue = defaultdict(float, {row[:2]: row[2] for row in daily_df.collect()})
    rows = models.category_revenue_forecast(spark, data_dir).collect()
    train_categories = {
        category for category, day in revenue if day < LAST_QUARTER_START
    }
    assert len(rows) == 28 * len(train_categories)
    model_error = naive_error = 0.0
    for category, day, actual, predicted in rows:
        baseline_day = LAST_QUARTER_START + timedelta(
            (day - LAST_QUARTER_START).days % 7 - 7
        )
        assert float(actual) == revenue[category, day]
        model_error += abs(predicted - float(actual))
        naive_error += abs(revenue[category, baseline_day] - float(actual))
    assert model_error < naive_error


def histories_and_offers(spark, data_dir):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(list)
    for row in RetailData(spark, data_dir).transactions.collect():
        split = train_items if row.transaction_date < LAST_QUARTER_START else test_items
        split[row.customer_id].add(row.product_id)
    for customer, position, product in rows_of(
        models.product_recommendations(spark, data_dir)
    ):
        recommended[customer].append(product)
        assert position == len(recommended[customer])
    return train_items, test_items, recommended


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    train_items, test_items, recommended = histories_and_offers(spark, data_dir)
    buyer_counts = pd.Series(
        [product for purchased in train_items.values() for product in purchased]
    ).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: [p for p in best_sellers if p not in purchased][:10]
        for c, purchased in train_items.items()
    }

    def count_hits(rankings):
        return sum(
            not test_items[customer].isdisjoint(products)
            for customer, products in rankings.items()
        )

    assert count_hits(recommended) > 1.2 * count_hits(baseline)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_recommends_ten_unpurchased_products_or_all_available(spark, request, folder):
    train_items, _, recommended = histories_and_offers(
        spark, request.getfixturevalue(folder)
    )
    catalogue = set().union(*train_items.values())
    assert set(recommended) <= set(train_items)
    for customer, purchased in train_items.items():
        candidates = catalogue - purchased
        assert (
            len(recommended[customer])
            == len(candidates.intersection(recommended[customer]))
            == min(10, len(candidates))
        )


@pytest.mark.parametrize(
    "predict",
    [
        lambda df, cutoff: outlook.predict_repeat_purchases(
            customer_visits(df), cutoff
        ),
        lambda df, cutoff: outlook.predict_customer_value(customer_visits(df), cutoff),
        forecast.category_revenue_forecast,
        recommendations.product_recommendations,
    ],
)
def test_predictions_are_independent_of_future_data_and_partitioning(
    spark, facts, predict
):
    label_columns = ("bought_again", "actual_revenue")
    expected = rows_of(predict(facts, LAST_QUARTER_START).drop(*label_columns))
    history_df = facts.where(F.col("transaction_date") < LAST_QUARTER_START)
    with settings(spark, MULTI_PARTITION_CONF):
        assert (
            rows_of(predict(history_df, LAST_QUARTER_START).drop(*label_columns))
            == expected
        )


def test_category_prediction_is_accurate_and_case_insensitive(spark, data_dir):
    result_df = models.unknown_category_prediction(spark, data_dir)
    pdf = result_df.toPandas()
    test_pdf = pdf[pdf.role == "test"]
    assert (test_pdf.predicted_category == test_pdf.category).mean() >= 0.65
    assert set(pdf.predicted_category) <= set(pdf[pdf.role == "train"].category)
    products_df = RetailData(spark, data_dir).products
    uppercase_df = products_df.withColumn("product_name", F.upper("product_name"))
    assert rows_of(categories.predict_categories(uppercase_df)) == rows_of(result_df)


def test_rarest_token_in_large_vocabulary_determines_category(spark):
    token_expr = "translate(string(id DIV 2 * 100 + n), '0123456789', 'abcdefghij')"
    filler_df = spark.range(6000).selectExpr(
        "5 * id + 11 AS product_id",
        f"array_join(transform(sequence(0, 99), n -> {token_expr}), ' ') AS product_name",
        "if(id < 3000, 'Tools', 'Toys') AS category",
        "4L AS price",
    )
    rows = [
        (1, "Yoyo", "Toys", 4),
        (2, "Saw", "Tools", 4),
        (3, "yoyo", "", 4),
        (4, "saw", "", 4),
    ]
    schema = "product_id bigint, product_name string, category string, price bigint"
    predictions_df = categories.predict_categories(
        create_df(spark, schema, rows).union(filler_df)
    )
    assert [row[3] for row in rows_of(predictions_df.where("role = 'unknown'"))] == [
        "Toys",
        "Tools",
    ]


@pytest.mark.parametrize(("product_id", "prediction"), [(1, "Toys"), (5, None)])
def test_category_prediction_with_one_or_zero_training_rows(
    spark, product_id, prediction
):
    rows = [(product_id, "123", "Toys", 4), (2, "Kite", "Unknown", 9)]
    schema = "product_id bigint, product_name string, category string, price bigint"
    products_df = create_df(spark, schema, rows)
    assert {row[3] for row in categories.predict_categories(products_df).collect()} == {
        prediction
    }


@pytest.mark.parametrize("query", MODELS)
def test_returns_finite_values_for_edge_cases_and_no_rows_for_empty_input(
    spark, awkward_dir, empty_dir, query
):
    numeric_pdf = query(spark, awkward_dir).toPandas().select_dtypes("number")
    assert len(numeric_pdf) and np.isfinite(numeric_pdf.to_numpy(dtype=float)).all()
    assert query(spark, empty_dir).collect() == []
