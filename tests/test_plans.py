"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from tests.support import get_executed_plan, rows_of
from tillroll.operators.frames import MAX_BROADCAST_KEYS, lookup_join, prefilter_by_keys
from tillroll.operators.rejects import classify_transactions
from tillroll.operators.summary import data_summary, table_counts
from tillroll.operators.validation import output_checks
from tillroll.plans.retail_data import RetailData
from tillroll.queries import cleaning, products, revenue
from tillroll.queries.catalogue import all_queries
from tillroll.session import SKEW_SETTINGS, settings

# Simulate large tables: disable auto-broadcast and lower the AQE partition size thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def count_transaction_shuffles(spark, df):
    """Count hash exchanges on ID columns downstream of the single raw transactions scan."""
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        plan_above_scan, _ = get_executed_plan(df).split("FileScan parquet [line_no")
    return len(
        re.findall(
            r"Exchange hashpartitioning.*(?:customer_id|product_id|line_no)",
            plan_above_scan,
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_across_tasks(spark, how):
    ids_df = spark.range(120_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(50_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(
            lookup_join(skewed_df, lookup_df, ["key"], how).groupBy("key").max()
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("key_count", [3, MAX_BROADCAST_KEYS + 1])
def test_batch_keys_are_broadcast_only_within_limit(spark, key_count):
    filtered_df = prefilter_by_keys(spark.range(1000), spark.range(3), key_count)
    with settings(spark, LARGE_TABLE_CONF):
        assert ("BroadcastHashJoin" in get_executed_plan(filtered_df)) == (
            key_count == 3
        )
    assert rows_of(filtered_df) == [(0,), (1,), (2,)]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_executed_plan(cleaning.clean_transactions(spark, small_dir))
    assert "partial_min_by" in plan and plan.count("Exchange") == 1
    assert "Window" not in plan and "Sort" not in plan


def test_revenue_scans_each_input_once_with_column_pruning(spark, small_dir):
    plan = get_executed_plan(revenue.customer_revenue(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sorted(re.sub(r"#\d+L?", "", columns) for columns in scans) == [
        "customer_id,email,registration_date",
        "line_no,customer_id,product_id,transaction_date,quantity,amount",
        "product_id,price",
    ]


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("revenue_reconciliation", ["purchase", "customer", "product"]),
        ("rolling_daily_revenue", ["purchase", "product", "visit", "customer"]),
        ("monthly_customer_movement", ["purchase", "product", "visit", "customer"]),
    ],
)
def test_transactions_are_scanned_once_and_shuffled_once_per_key(
    spark, small_dir, name, keys
):
    assert count_transaction_shuffles(
        spark, all_queries()[name](spark, small_dir)
    ) == len(keys)


def test_purchases_are_aggregated_before_customer_join(spark, small_dir):
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(
            revenue.revenue_by_segment_at_purchase(spark, small_dir)
        )
    plan_above_scan, _ = plan.split("FileScan parquet [line_no")
    assert re.search(
        r"(?s)Join \[[^\n]*customer_id.*partial_sum\(amount", plan_above_scan
    )


def test_classification_avoids_joining_all_rows_on_line_number(spark, small_dir):
    data = RetailData(spark, small_dir)
    classified_df = classify_transactions(
        data.raw_transactions, data.customers, data.products
    )
    assert count_transaction_shuffles(spark, classified_df) == 3


def test_job_leaves_session_config_unchanged(spark, small_dir):
    session = spark.newSession()
    revenue.revenue_history_intervals(session, small_dir)
    assert [session.conf.get(key, None) for key in SKEW_SETTINGS] == [None] * len(
        SKEW_SETTINGS
    )


def test_null_id_filters_are_pushed_down_to_scan(spark, small_dir):
    plan = get_executed_plan(cleaning.valid_transactions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id)]" in plan


@pytest.mark.parametrize("load", ["first_load", "next_load"])
@pytest.mark.parametrize("report", [data_summary, table_counts, output_checks])
def test_multi_table_reports_scan_transactions_once(spark, small_dir, load, report):
    plan = get_executed_plan(report(getattr(RetailData(spark, small_dir), load)))
    assert len(re.findall(r"FileScan parquet \[line_no", plan)) == 1


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(products.top_products_per_category(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_month_filter_prunes_fact_table_partitions(spark, small_dir):
    facts_df = revenue.transaction_facts(spark, small_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_executed_plan(facts_df.filter("month = '2024-03'"))
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-03", plan)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("revenue_ranking", lambda row: row.position),
        (
            "recent_transactions",
            lambda row: (-row.transaction_date.toordinal(), row.line_no),
        ),
    ],
)
def test_results_are_globally_sorted_with_range_partitioning(
    spark, small_dir, name, order
):
    result_df = all_queries()[name](spark, small_dir)
    assert "rangepartitioning" in get_executed_plan(result_df)
    assert result_df.collect() == sorted(result_df.collect(), key=order)
