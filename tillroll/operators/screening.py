"""Pre-filter transactions so that only potential duplicates and orphans are shuffled.

All other transactions are guaranteed to have a unique purchase key and both parent records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import PURCHASE_KEY
from tillroll.operators.frames import union_all
from tillroll.operators.sieve import (
    KeyDigestFilter,
    compute_key_digests,
    find_duplicate_digests,
)

# Below this size, shuffling is faster than building a Bloom filter, so all rows get exact checks.
MIN_SCREENED_ROWS = 500_000


class ScreeningResult(NamedTuple):
    """Transactions split by whether they need exact duplicate and foreign key checks.

    Attributes:
        doubtful: Potential duplicates and orphans that need exact checks.
        sound: The remaining rows, with `has_customer` and `has_product` set to true.
        rivals: Potential duplicates among the earlier transactions, or None if none were supplied.
    """

    doubtful: DataFrame
    sound: DataFrame
    rivals: DataFrame | None


def screen_transactions(
    parsed: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    earlier: DataFrame | None = None,
) -> ScreeningResult:
    """Separate potential duplicates and orphans from the other parsed transactions.

    `parsed` is scanned several times, so materialize it first. A row is also a candidate if it may
    have a duplicate in `earlier`. Those earlier rows are included in the result's `rivals`.
    """
    parent_flags = dict.fromkeys(("has_customer", "has_product"), F.lit(True))
    if parsed.count() < MIN_SCREENED_ROWS:
        return ScreeningResult(
            parsed, parsed.limit(0).withColumns(parent_flags), earlier
        )
    batches = [parsed] if earlier is None else [parsed, earlier]
    digests = [
        find_duplicate_digests(union_all(df.select(*PURCHASE_KEY) for df in batches))
    ]
    for parent_df, key in ((customers, "customer_id"), (products, "product_id")):
        child_keys = parsed.select(key).distinct()
        parent_keys = parent_df.select(key).distinct()
        digests.append(
            compute_key_digests(child_keys.join(parent_keys, key, "left_anti"))
        )
    bloom_filter = KeyDigestFilter(union_all(digests))
    candidates, passed = bloom_filter.split(
        parsed, PURCHASE_KEY, ["customer_id"], ["product_id"]
    )
    earlier_candidates = (
        None if earlier is None else bloom_filter.split(earlier, PURCHASE_KEY)[0]
    )
    return ScreeningResult(
        candidates, passed.withColumns(parent_flags), earlier_candidates
    )
