"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs.

1. Texts with identical shingle sets are linked to the one with the smallest ID, which represents
   them in later steps.
2. Members of an LSH bucket are compared only with the member with the smallest ID, the centre of a
   star graph. Each text therefore has at most one candidate per band, regardless of bucket size.
3. Leaves of a star may be similar to each other but not to the centre, so stars whose leaves still
   span multiple connected components are compared exactly, in tiles of bounded size.

Every edge is verified against the full shingle sets. Shingle sets are shuffled only for texts that
share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import list_array, lengths_to_offsets, hash_runs, struct_array
from tillroll.llm.columns import temp_column_name, left_join_as_struct
from tillroll.llm.components import EDGE_SCHEMA, find_components
from tillroll.llm.shingles import (
    OnePermutationHasher,
    Similarity,
    hash_shingles,
    find_spanning_edges,
)
from tillroll.llm.texts import sliced_udf
from tillroll.operators.frames import lookup_join, union_all
from tillroll.scratch import materialize

# Fixed per-text overhead added to the shingle count, so blocks of very short texts stay bounded.
_TEXT_WEIGHT = 64
_ID_ROW_BYTES = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """Group near-duplicates, returning `key`, `n_shingles`, `component_id` and `kept` per row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. `component_id` is the
    smallest integer `key` in the row's connected component, and `kept` is true if it equals the
    row's own key. Null texts and texts without words have no shingles and no edges. Rows with the
    same key are treated as one document with the edges of all their texts. A row with a null key
    has no edges, gets a null `component_id` and is kept. Other input columns are ignored.

    Args:
        block_shingles: Target block size in shingles. A task compares about twice this many at a
            time. Does not affect the result.
    """
    texts = docs.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
    stars = materialize(_build_candidate_stars(valid_sketches))
    shingle_sets = materialize(_compute_member_shingles(texts, stars, similarity))

    initial_components = find_components(
        _verify_centre_edges(stars, shingle_sets, similarity)
    )
    leaves = materialize(
        _find_candidate_leaves(stars, initial_components, shingle_sets, similarity)
    )
    edge_dfs = [
        initial_components.selectExpr("node AS source", "component AS target"),
        _find_leaf_edges(leaves, shingle_sets, similarity, block_shingles),
        _find_exact_duplicate_edges(valid_sketches),
    ]
    components = find_components(union_all(edge_dfs)).withColumnRenamed("node", "id")
    component_id = F.coalesce("component", "id")
    return lookup_join(sketches, components, ["id"], "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    Kept rows that share a non-null key are deduplicated to the one whose text sorts first.
    """
    duplicate_keys = materialize(
        find_near_duplicate_groups(docs, similarity, key=key, text=text)
        .groupBy(F.col(key).alias("id"), "kept")
        .count()
        .filter("id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    match_col = temp_column_name()
    joined_df = left_join_as_struct(
        docs, duplicate_keys, {"id": F.col(key)}, match_col, F.lit(_ID_ROW_BYTES)
    )
    unmatched_df = joined_df.filter(F.col(match_col).isNull()).drop(match_col)
    if duplicate_keys.filter("kept").isEmpty():
        return unmatched_df
    first_row = F.min_by(F.struct("*"), F.struct(text)).alias(match_col)
    deduplicated_df = (
        joined_df.filter(F.col(match_col)["kept"])
        .drop(match_col)
        .groupBy(key)
        .agg(first_row)
    )
    return unmatched_df.union(deduplicated_df.select(f"{match_col}.*"))


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each shingle set's `size`, 128-bit fingerprint (`high`, `low`) and LSH `buckets`."""
    num_bands, rows_per_band = similarity.banding()

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = OnePermutationHasher(num_bands, rows_per_band)
        for batch in batches:
            hashes, offsets = hash_shingles(batch, similarity.shingle_words)
            sizes = np.diff(offsets)
            buckets = hasher.buckets(hashes, offsets).view(np.int64)
            yield struct_array(
                size=sizes,
                high=hash_runs(hashes, sizes, seed=1).view(np.int64),
                low=hash_runs(hashes, sizes, seed=2).view(np.int64),
                buckets=list_array(
                    buckets.ravel(), num_bands * np.arange(len(offsets))
                ),
            )

    sketch_schema = (
        "struct<size: bigint, high: bigint, low: bigint, buckets: array<bigint>>"
    )
    sketches = texts.select(
        "id", sliced_udf(sketch_batches, sketch_schema)("text").alias("sketch")
    )
    return sketches.select("id", "sketch.*")


def _find_exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    representatives = (
        sketches.groupBy("high", "low")
        .agg(F.min("id").alias("target"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(sketches, representatives, ["high", "low"]).selectExpr(
        "id AS source", "target"
    )


def _build_candidate_stars(sketches: DataFrame) -> DataFrame:
    """Return (`centre`, `id`, `size`) per leaf, merging buckets that share a centre into a star."""
    bucket_members = (
        sketches.groupBy("high", "low", "size")
        .agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"))
        .select("id", "size", F.explode("buckets").alias("bucket"))
    )
    centres = (
        bucket_members.groupBy("bucket")
        .agg(F.min("id").alias("centre"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    leaves = lookup_join(bucket_members, centres, ["bucket"]).filter("id <> centre")
    return leaves.select("centre", "id", "size").distinct()


def _compute_member_shingles(
    texts: DataFrame, stars: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute (`id`, `shingles`) for all centres and leaves in a second pass over their texts."""

    def compute_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes, offsets = hash_shingles(batch, similarity.shingle_words)
            yield list_array(hashes.view(np.int64), offsets)

    member_ids = materialize(
        stars.selectExpr("explode(array(centre, id)) AS id").distinct()
    )
    return (
        left_join_as_struct(
            texts, member_ids, {"id": F.col("id")}, "member", F.lit(_ID_ROW_BYTES)
        )
        .filter("member IS NOT NULL")
        .select(
            "id",
            sliced_udf(compute_shingle_sets, "array<bigint>")("text").alias("shingles"),
        )
        .distinct()
    )


def _verify_centre_edges(
    stars: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    centres = shingle_sets.selectExpr("id AS centre", "shingles AS centre_shingles")
    pairs = lookup_join(lookup_join(stars, shingle_sets, ["id"]), centres, ["centre"])
    intersection = F.array_intersect("shingles", "centre_shingles")
    sizes = (
        F.size(column).cast("bigint")
        for column in (intersection, "shingles", "centre_shingles")
    )
    return pairs.filter(similarity.holds(*sizes)).selectExpr(
        "id AS source", "centre AS target"
    )


def _find_candidate_leaves(
    stars: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the leaves, with their `component`, that may match another component in their star.

    Shingles unique to one candidate leaf cannot be in any intersection, which gives an upper bound
    on similarity. This prunes texts that share a bucket only because of a common passage, no matter
    how many there are.
    """
    leaves = lookup_join(
        stars, components.withColumnRenamed("node", "id"), ["id"], "left"
    ).withColumn("component", F.coalesce("component", "id"))
    multi_component_stars = (
        leaves.groupBy("centre")
        .agg(
            F.expr("min(component) < max(component) AS divided"),
            F.expr("min(size) AS smallest"),
        )
        .filter("divided")
    )
    leaves = materialize(lookup_join(leaves, multi_component_stars, ["centre"]))
    unique_shingle_counts = (
        shingle_sets.join(leaves, "id", "left_semi")
        .select(
            "id",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("id", "size")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.zeroifnull("private")
    return (
        lookup_join(leaves, unique_shingle_counts, ["id", "size"], "left")
        .filter(
            similarity.holds(
                max_overlap, F.col("size"), F.greatest(max_overlap, "smallest")
            )
        )
        .select("centre", "id", "size", "component")
    )


def _find_leaf_edges(
    leaves: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    def find_tile_edges(tile):
        shingles = tile["shingles"].combine_chunks()
        component_ids = tile["component"].to_numpy()
        hashes = shingles.flatten().to_numpy().view(np.uint64)
        offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())
        edges = component_ids[
            find_spanning_edges(hashes, offsets, component_ids, similarity)
        ]
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    tiles = lookup_join(_assign_tiles(leaves, block_shingles), shingle_sets, ["id"])
    return tiles.groupBy("centre", "tile").applyInArrow(find_tile_edges, EDGE_SCHEMA)


def _assign_tiles(leaves: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each star's leaves to tiles so that any two from different components share a tile.

    A component larger than a block gets its own `side`, and all other components share the null
    side. Each side is hash-partitioned into blocks, and a tile is a pair of blocks that may contain
    different components. A typical star therefore fits in one tile, and a very large component is
    never compared with itself.
    """
    component_weights = leaves.groupBy("centre", "component").agg(
        F.sum(F.col("size") + _TEXT_WEIGHT).alias("weight")
    )
    side = F.when(F.col("weight") > block_shingles, F.col("component")).alias("side")
    sides_by_star = (
        component_weights.groupBy("centre", side)
        .agg(
            F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
            F.expr("count(*) AS groups"),
        )
        .groupBy("centre")
        .agg(
            F.expr("collect_list(struct(side, blocks)) AS sides"),
            F.expr("sum(groups) AS groups"),
        )
        .filter("groups > 1")
    )
    own_side_sql = """coalesce(
        get(filter(sides, s -> s.side = component), 0), get(filter(sides, s -> s.side IS NULL), 0)
    )"""
    return (
        lookup_join(leaves, sides_by_star, ["centre"])
        .selectExpr(
            "centre",
            "id",
            "component",
            f"{own_side_sql} AS own",
            "explode(sides) AS other",
        )
        .filter("own.side IS NULL OR NOT own.side <=> other.side")
        .withColumn("number", F.expr("explode(sequence(0L, other.blocks - 1))"))
        .withColumn("own", F.expr("xxhash64(own.side, pmod(xxhash64(id), own.blocks))"))
        .withColumn("other", F.expr("xxhash64(other.side, number)"))
        .withColumn("tile", F.expr("xxhash64(least(own, other), greatest(own, other))"))
        .select("centre", "tile", "id", "component")
    )
