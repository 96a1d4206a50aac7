"""Tests for the distributed algorithms against brute force on small random and extreme inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import MULTI_PARTITION_CONF, assert_same_rows, create_df, rows_of
from tillroll.operators import baskets, graphs
from tillroll.operators.identity import near_duplicate_emails
from tillroll.operators.ordering import with_running_columns
from tillroll.operators.outliers import clipped_amount_outliers
from tillroll.session import settings


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_running_columns_match_window_when_groups_span_partitions(spark, rng, group_by):
    keys = [rng.choice([None, 5, 5, rng.randint(0, 30)]) for _ in range(600)]
    rows = [(key, n, rng.choice([None, 1, 7])) for n, key in enumerate(keys)]
    df = create_df(spark, "key bigint, n bigint, value bigint", rows)
    value = F.col("value")
    window = Window.partitionBy(*group_by).orderBy(F.desc("n"))
    with settings(spark, MULTI_PARTITION_CONF):
        result = with_running_columns(
            df,
            group_by=group_by,
            order_by=[-F.col("n")],
            running={"total": value},
            previous={"before": value},
        )
    expected = df.select(
        "*", F.zeroifnull(F.sum(value).over(window)), F.lag(value).over(window)
    )
    assert rows_of(result) == rows_of(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark, rng):
    nodes = rng.sample(range(-500, 500), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    components = graphs.connected_components(
        create_df(spark, "source bigint, target bigint", edges)
    )
    assert_same_rows(
        components, [(n, min(group)) for group in (chain, star, cycle) for n in group]
    )


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(spark, rng, iterations):
    num_nodes, damping = 12, 0.85
    edges = [
        (a, b, rng.randint(1, 4)) for a in range(8) for b in rng.sample(range(10), 2)
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = (1 - damping) / num_nodes + damping * (
            scores / weights.sum(axis=1)
        ) @ weights
    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", edges)
    result = graphs.page_rank(
        spark.range(num_nodes).toDF("node"), edges_df, iterations, damping
    )
    assert_same_rows(result, enumerate(scores.tolist()))


def create_transactions_df(spark, basket_items):
    rows = [
        (index % 3, date(2024, 1, 1) + timedelta(index), product)
        for index, basket in enumerate(basket_items)
        for product in [*basket, basket[0]]
    ]
    return create_df(
        spark, "customer_id bigint, transaction_date date, product_id bigint", rows
    )


@pytest.mark.parametrize("ordinary_size", [1, 4, 100])
def test_pair_counts_are_exact_for_any_basket_size_threshold(spark, rng, ordinary_size):
    sizes = [1, 2, 2, 3, 4] * 20 + [8, 8, 8, 12, 12, 20, 25, 30]
    basket_items = [sorted(rng.sample(range(30), size)) for size in sizes]
    item_counts = Counter(product for basket in basket_items for product in basket)
    pair_counts = Counter(
        pair for basket in basket_items for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            n / item_counts[a],
            n / item_counts[b],
            n * len(basket_items) / item_counts[a] / item_counts[b],
        )
        for (a, b), n in pair_counts.items()
        if n >= len(basket_items) / 25
    ]
    transactions = create_transactions_df(spark, basket_items)
    result = baskets.basket_product_pairs(
        transactions, 3, Fraction(1, 25), ordinary_size
    )
    assert 0 < len(expected) < len(pair_counts)
    assert_same_rows(result, expected)


def test_full_catalogue_baskets_are_not_exploded_into_pairs(spark):
    # Enumerating all pairs in these two baskets would produce 3.6 billion rows.
    catalogue = list(range(60_000))
    basket_items = [catalogue, catalogue, [0, 1], *([product] for product in catalogue)]
    result = baskets.basket_product_pairs(
        create_transactions_df(spark, basket_items), 3, Fraction(0)
    )
    assert rows_of(result.select("product_a", "product_b", "pair_baskets")) == [
        (0, 1, 3)
    ]


def test_finds_frequent_itemsets_of_every_size(spark, rng):
    basket_items = [
        sorted(rng.sample(range(5, 14), rng.randint(1, 8))) for _ in range(60)
    ]
    counts = Counter(
        items
        for basket in basket_items
        for size in range(2, 9)
        for items in combinations(basket, size)
    )
    expected = [
        (",".join(map(str, items)), len(items), n)
        for items, n in counts.items()
        if n >= 5
    ]
    assert_same_rows(
        baskets.frequent_product_sets(create_transactions_df(spark, basket_items)),
        expected,
    )


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_near_duplicate_emails_detects_single_edit_at_every_position(spark, rng):
    # Synthetic addresses. Each is edited at one position only, so no pair matches via another.
    addresses = {
        "a@b.cd",
        "aa@b.cd",
        "aaa@b.cd",
        "x" * 900 + "@b.cd",
        "x" * 901 + "@b.cd",
    }
    for length in (9, 10, 11, 12, 13, 99, 100):
        for position in range(length + 1):
            for skipped in (0, 1):
                original = "".join(rng.choices("abcdefghijklmnop", k=length))
                addresses |= {
                    original,
                    original[:position] + "z" + original[position + skipped :],
                }
    addresses |= {"swap@ab.cd", "swap@ba.cd"}
    expected = [
        (a, b, 1, 1)
        for a, b in combinations(sorted(addresses), 2)
        if is_one_edit_apart(a, b)
    ]
    customers = create_df(spark, "email string", [(address,) for address in addresses])
    assert_same_rows(near_duplicate_emails(customers), expected)


def test_amount_at_exactly_three_standard_deviations_is_not_an_outlier(spark):
    categories = {
        "on the limit": ["0.10"] * 9 + ["99999999.99"],
        "beyond": ["0.10"] * 10 + ["0.11"],
        "uniform": ["0.10"] * 30,
        "layered": ["1"] * 40 + [f"1e{power}" for power in range(1, 8)],
    }
    amounts = [
        (name, Decimal(value))
        for name, values in categories.items()
        for value in values
    ]
    rows = [(line_no, *row) for line_no, row in enumerate(amounts)]
    facts = create_df(
        spark, "line_no bigint, category string, amount decimal(10,2)", rows
    )
    assert rows_of(clipped_amount_outliers(facts).drop("line_no")) == [
        ("beyond", Decimal("0.11"), 1),
        *(("layered", 10**power, 8 - power) for power in range(3, 8)),
    ]
