"""Sketch estimates must stay within their error bounds of the exact answers."""

from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tillroll.operators import sketches
from tillroll.plans.retail_data import RetailData
from tillroll.queries import estimates


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    columns = ("month", "category", "customer_id", "amount")
    return RetailData(spark, data_dir).facts.select(*columns).collect()


def test_approx_unique_customers_at_every_grouping_level(spark, data_dir, facts):
    customers_by_group = defaultdict(list)
    for row in facts:
        for key in product((row.month, "ALL"), (row.category, "ALL")):
            customers_by_group[key].append(row.customer_id)
    rows = estimates.approx_unique_customers(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in customers_by_group.items()
    }


def test_approx_percentiles_are_observed_amounts_within_rank_error(
    spark, data_dir, facts
):
    rows = estimates.approx_amount_percentiles(spark, data_dir).collect()
    categories = {row.category for row in facts}
    assert sorted(row[:2] for row in rows) == sorted(
        product(categories, (25, 50, 75, 90, 99))
    )
    for category, percentile, count, amount in rows:
        amounts = [row[3] for row in facts if row[1] == category]
        assert amount in amounts and count == len(amounts)
        assert (
            sum(value < amount for value in amounts)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            sum(value <= amount for value in amounts)
            >= (percentile / 100 - 0.002) * count - 1
        )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    raw_rows = RetailData(spark, data_dir).raw_transactions.collect()
    hitters = estimates.approx_heavy_hitters(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        counts = Counter(row[column] for row in raw_rows if row[column] is not None)
        total = counts.total()
        approx_counts = {
            row.id: row.estimated_rows for row in hitters if row.column_name == column
        }
        assert {key for key, count in counts.items() if count > 0.005 * total} <= set(
            approx_counts
        )
        assert all(counts[key] >= 0.004 * total for key in approx_counts)
        assert all(
            abs(counts[key] - estimate) <= 0.001 * total
            for key, estimate in approx_counts.items()
        )


def test_approx_overlap_for_every_category_pair(spark, data_dir, facts):
    buyers = defaultdict(set)
    for row in facts:
        buyers[row.category].add(row.customer_id)
    rows = estimates.approx_category_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(buyers), 2))
    for a, b, union_size, intersection_size in rows:
        exact = len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        )
        assert 0 <= intersection_size <= union_size


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    facts_df = spark.range(900_000).selectExpr(
        "if(id < 500000, 'a', 'b') AS category",
        "id % 600000 AS customer_id",
        "if(id % 190 = 0, -1, if(id % 260 = 1, -2, id)) AS product_id",
    )
    overlap = sketches.category_overlap(facts_df).first()
    assert overlap[2:] == pytest.approx((600_000, 300_000), abs=30_000)
    [hitter] = sketches.heavy_hitters(facts_df).collect()
    assert tuple(hitter) == ("product_id", -1, pytest.approx(900_000 / 190, abs=900))
