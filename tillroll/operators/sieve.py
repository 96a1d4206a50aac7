"""Bloom filter utilities that limit shuffles to a small set of candidate rows.

The filter is stored as a table of 64-bit words, capped in size so that it can always be broadcast.
It has false positives but no false negatives, so candidates still go through an exact join or
aggregation. Too many keys raise the false positive rate but do not affect the final results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import MAX_BROADCAST_KEYS, lookup_join
from tillroll.scratch import materialize

# These settings give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Truncate the hash because random bits do not compress in a shuffle.
_DIGEST_BITS = 40


class KeyDigestFilter:
    """Bloom filter built from the output of `compute_key_digests`."""

    def __init__(self, digests: DataFrame) -> None:
        digests = materialize(digests)
        self._size = min(digests.count() // _KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS)
        words = self._placed(digests).groupBy(F.col("_place").alias("_word"))
        self._words = materialize(words.agg(F.bit_or("_mask").alias("_bits")))

    def split(self, df: DataFrame, *keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that match the filter on any of `keys` and rows that do not.

        Each key is a list of columns. Rows with equal keys (null-safe) go to the same output.
        Each output scans `df` separately.
        """
        is_hit, mask = F.col("_caught"), F.col("_mask")
        flagged = df.withColumn("_caught", F.lit(False))
        for key in keys:
            flagged = (
                self._placed(flagged.withColumn("_digest", _digest(key)))
                .join(F.broadcast(self._words), F.expr("_place = _word"), "left")
                .withColumn(
                    "_caught", is_hit | mask.bitwiseAND(F.col("_bits")).eqNullSafe(mask)
                )
                .drop("_digest", "_place", "_mask", "_word", "_bits")
            )
        return flagged.filter(is_hit).drop("_caught"), flagged.filter(~is_hit).drop(
            "_caught"
        )

    def _placed(self, digests: DataFrame) -> DataFrame:
        bits = (f"shiftleft(1L, hash(_digest, {n}) & 63)" for n in range(_BITS_PER_KEY))
        word_index = F.col("_digest") % self._size
        return digests.withColumns(
            {"_place": word_index, "_mask": F.expr(" | ".join(bits))}
        )


def compute_key_digests(keys: DataFrame) -> DataFrame:
    """Hash each row to a digest. Digests are comparable only when column names and types match."""
    return keys.select(_digest(keys.columns).alias("_digest"))


def find_duplicate_digests(keys: DataFrame) -> DataFrame:
    """Return the key digests that occur more than once. Only digests are shuffled."""
    return (
        compute_key_digests(keys)
        .groupBy("_digest")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a row of `keys` and rows that definitely do not."""
    casts = (
        F.col(name).try_cast(df.schema[name].dataType).alias(name)
        for name in keys.columns
    )
    return KeyDigestFilter(compute_key_digests(keys.select(*casts))).split(
        df, keys.columns
    )


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize and return all rows with a duplicate `key`, plus a few false positives."""
    return materialize(
        KeyDigestFilter(find_duplicate_digests(df.select(*key))).split(df, key)[0]
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join `df` on the columns of `keys`, shuffling few of the retained rows."""
    keys = materialize(keys)
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    candidates, unmatched = split_by_candidate_keys(df, keys)
    return candidates.join(keys, keys.columns, "left_anti").unionByName(unmatched)


def split_by_key_status(
    df: DataFrame, statuses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is marked `passed` and the rest. Both outputs may be large.

    `statuses` must have one row for every key in `df`. If it is too large to broadcast, passed and
    failed keys each get a Bloom filter, and only rows that match both filters are shuffled.
    """
    statuses = materialize(statuses)
    has_passed = F.expr("passed IS TRUE")
    key = statuses.drop("passed").columns

    def split_by_status(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
        return flagged.filter(has_passed).drop("passed"), flagged.filter(
            ~has_passed
        ).drop("passed")

    if statuses.count() <= MAX_BROADCAST_KEYS:
        return split_by_status(
            lookup_join(df, F.broadcast(statuses), key, nulls_match=True)
        )
    passed_keys, failed_keys = split_by_status(statuses)
    candidates, failed_rows = split_by_candidate_keys(df, passed_keys)
    ambiguous, passed_rows = split_by_candidate_keys(candidates, failed_keys)
    resolved = split_by_status(
        materialize(lookup_join(ambiguous, statuses, key, nulls_match=True))
    )
    return passed_rows.unionByName(resolved[0]), failed_rows.unionByName(resolved[1])


def _digest(key: Sequence[str]) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(",".join(key)), *key), 64 - _DIGEST_BITS
    )
