"""Identity resolution for customer accounts.

Accounts that share a value are each linked to the lowest id among them. This gives the same
clusters as linking every pair, but needs only one link per account, even for a placeholder email.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.text import normalize_email
from tillroll.operators.frames import lookup_join
from tillroll.operators.graphs import connected_components
from tillroll.operators.sieve import split_by_candidate_keys
from tillroll.operators.tiles import repartition_by_keys
from tillroll.scratch import materialize


def near_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return all pairs of email addresses with a Levenshtein distance of 1.

    Two addresses differ by a substitution if deleting the same position makes them equal, and by an
    insertion if deleting a position from one gives the other. Only hashes of these deletion
    variants are shuffled, and the alphabet size bounds the addresses per variant and position.
    """
    addresses = materialize(
        customers.groupBy(normalize_email("email").alias("email"))
        .agg(F.count("*").alias("rows"))
        .withColumn("address", F.xxhash64("email"))
    )
    segments = materialize(_find_candidate_edit_segments(addresses))
    candidates = materialize(
        split_by_candidate_keys(addresses, segments.select("address"))[0].join(
            segments, "address"
        )
    )
    variants = candidates.selectExpr(
        "*", "explode(sequence(kept_left + 1, length(email) - kept_right)) AS position"
    ).select(
        "address",
        "position",
        F.xxhash64(_delete_char_at_position("email")).alias("variant"),
    )
    substitutions = variants.join(
        variants.withColumnRenamed("address", "other"), ["variant", "position"]
    ).filter("address < other")
    deletions = variants.selectExpr("address", "position", "variant AS other")
    details = candidates.selectExpr(
        "address", "struct(email, rows) AS details"
    ).distinct()
    # Hashes can collide, so verify the edit against the actual addresses.
    is_single_edit = _delete_char_at_position("one.email").isin(
        F.col("another.email"), _delete_char_at_position("another.email")
    )
    return (
        deletions.union(substitutions.select("address", "position", "other"))
        .join(details.toDF("other", "another"), "other")
        .join(details.toDF("address", "one"), "address")
        .filter(is_single_edit)
        .selectExpr("least(one, another) AS a", "greatest(one, another) AS b")
        .select("a.email", "b.email", "a.rows", "b.rows")
        .toDF("email_a", "email_b", "rows_a", "rows_b")
        .distinct()
    )


def link_by_shared_value(accounts: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    """Link each `customer_id` (`source`) to the lowest id (`target`) with the same `match_keys`."""
    groups = (
        accounts.groupBy(*match_keys)
        .agg(
            F.min("customer_id").alias("target"), F.max("customer_id").alias("highest")
        )
        .filter("target < highest")
    )
    return lookup_join(accounts, groups, match_keys).selectExpr(
        "customer_id AS source", "target", *match_keys
    )


def with_cluster_id(
    accounts: DataFrame, links: DataFrame, output_column: str
) -> DataFrame:
    """Add the lowest `customer_id` in each account's connected component as `output_column`."""
    clusters = connected_components(links).toDF("customer_id", output_column)
    return lookup_join(accounts, clusters, ["customer_id"], "left").withColumn(
        output_column, F.coalesce(output_column, "customer_id")
    )


def customer_identity_clusters(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Cluster customer ids by shared email and return each with its cluster's size and revenue."""
    addresses = materialize(
        customers.filter("customer_id IS NOT NULL")
        .select("customer_id", normalize_email("email").alias("email"))
        .distinct()
    )
    members = with_cluster_id(
        addresses.select("customer_id").distinct(),
        link_by_shared_value(addresses, ["email"]),
        "cluster_id",
    )
    clusters = (
        members.join(revenue, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            money.total("total_amount").alias("cluster_revenue"),
        )
    )
    return lookup_join(members, clusters, ["cluster_id"])


def _delete_char_at_position(email_column: str) -> Column:
    """Return the email address with the character at `position` removed."""
    return F.expr(f"overlay({email_column}, '', position, 1)")


def _find_candidate_edit_segments(addresses: DataFrame) -> DataFrame:
    """Find segments that may contain an edit: masking one makes the address match another.

    A typical address needs eight blocking keys instead of one per character; very long addresses
    are split into more segments. Boundaries are based on the shorter address of a pair, so each
    address is segmented using both its own length and its length minus one.
    """
    masked = (
        addresses.selectExpr(
            "*", "explode(array(length(email), length(email) - 1)) AS size"
        )
        .selectExpr("*", "greatest(4, int(sqrt(size) / 2)) AS parts")
        .selectExpr("*", "explode(sequence(1L, parts)) AS part")
        .selectExpr(
            "*",
            "int(size * (part - 1) DIV parts) AS kept_left",
            "int(size - size * part DIV parts) AS kept_right",
        )
        .selectExpr(
            "address",
            "kept_left",
            "kept_right",
            "xxhash64(size, part, left(email, kept_left), right(email, kept_right)) AS rest",
        )
    )
    # Nearly all keys are unique, so map-side aggregation would only waste task memory.
    blocking_keys = repartition_by_keys(masked.select("rest"), ["rest"], masked.count())
    shared_keys = materialize(
        blocking_keys.groupBy("rest").count().filter("count > 1").select("rest")
    )
    return lookup_join(
        split_by_candidate_keys(masked, shared_keys)[0],
        shared_keys,
        ["rest"],
        "left_semi",
    ).drop("rest")
