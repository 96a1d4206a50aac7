"""Machine learning scores and predictions, returned with actual outcomes for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning import (
    anomalies,
    categories,
    clusters,
    forecast,
    outlook,
    recommendations,
)
from tillroll.operators.customers import recency_frequency_revenue
from tillroll.plans.retail_data import RetailData
from tillroll.queries.dates import LAST_QUARTER_START, RUN_DATE, VERDICT_TEST_START
from tillroll.scratch import scratch_path


def anomaly_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = VERDICT_TEST_START,
) -> DataFrame:
    """Train an anomaly classifier on auditor labels, save it and score every transaction."""
    data = RetailData(spark, data_dir)
    labelled_df = anomalies.label_facts(
        data.facts, data.table("transaction_reviews"), test_from
    )
    return anomalies.classify_anomalies(
        labelled_df, output_dir or scratch_path(spark, "model")
    )


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score relative to its product and flag the top 1%."""
    return anomalies.compute_unsupervised_anomaly_scores(
        RetailData(spark, data_dir).facts
    )


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    visits_df = RetailData(spark, data_dir).visits
    return clusters.cluster_customers(recency_frequency_revenue(visits_df, as_of))


def repeat_purchase_prediction(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within a quarter."""
    return outlook.predict_repeat_purchases(RetailData(spark, data_dir).visits, as_of)


def customer_value_prediction(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict each customer's revenue over a one-quarter horizon."""
    return outlook.predict_customer_value(RetailData(spark, data_dir).visits, as_of)


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER_START
) -> DataFrame:
    """Forecast daily revenue per category over a four-week horizon."""
    return forecast.category_revenue_forecast(RetailData(spark, data_dir).facts, as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER_START
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommendations.product_recommendations(
        RetailData(spark, data_dir).facts, as_of
    )


def unknown_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its name and price."""
    return categories.predict_categories(RetailData(spark, data_dir).products)
