"""Category predictions for uncategorized products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import UNKNOWN_CATEGORY
from tillroll.operators.facts import product_dimension
from tillroll.operators.frames import lookup_join
from tillroll.scratch import materialize

# Use decimals so that scores do not depend on summation order.
_SCORE_TYPE = "decimal(18,9)"


def predict_categories(products: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Predict every product's category from its name and price.

    `role` is `unknown` for uncategorized products. Labelled products whose id is divisible by
    `test_modulus` are held out as `test` for evaluation. The model is complement naive Bayes,
    which, unlike standard naive Bayes, is not biased towards large categories. Term counts stay in
    DataFrames and are joined to the products, so the vocabulary size is not capped. Products with
    no known terms fall back to the most frequent category.
    """
    role = (
        F.when(F.col("category").isin(UNKNOWN_CATEGORY, ""), "unknown")
        .when(F.col("product_id") % test_modulus == 0, "test")
        .otherwise("train")
    )
    product_terms = materialize(
        product_dimension(products).select(
            "product_id",
            role.alias("role"),
            "category",
            _extract_terms().alias("terms"),
        )
    )
    train_df = product_terms.filter("role = 'train'")
    top_row = (
        train_df.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .first()
    )
    fallback = F.lit(top_row and top_row["category"]).cast("string")
    predictions = _select_best_categories(
        product_terms, _compute_term_weights(train_df)
    )
    return product_terms.join(predictions, "product_id", "left").select(
        "product_id",
        "role",
        "category",
        F.coalesce("guess", fallback).alias("predicted_category"),
    )


def _compute_term_weights(train_df: DataFrame) -> DataFrame:
    """Return each `term` with an `evidence` array of weights, one entry per category it occurs in.

    A term's weight for a category is the negative log of its smoothed frequency in all other
    categories. This equals the category's `base` plus the term's `gain`, up to an offset that is
    constant across categories.
    """
    counts = materialize(
        train_df.select("category", F.explode("terms").alias("term"))
        .groupBy("term", "category")
        .count()
    )
    total, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count_distinct("term")
    ).first()
    term_totals = counts.groupBy("term").agg(F.sum("count").alias("everywhere"))
    base = F.ln(total + vocab_size - F.sum("count")).cast(_SCORE_TYPE).alias("base")
    gain = (
        F.expr("ln((everywhere + 1) / (everywhere - count + 1))")
        .cast(_SCORE_TYPE)
        .alias("gain")
    )
    with_base = lookup_join(counts, counts.groupBy("category").agg(base), ["category"])
    return (
        with_base.join(term_totals, "term")
        .groupBy("term")
        .agg(F.collect_list(F.struct("category", "base", gain)).alias("evidence"))
    )


def _select_best_categories(
    product_terms: DataFrame, term_weights: DataFrame
) -> DataFrame:
    """Return each product's highest-scoring category as `guess`, breaking ties by name.

    Only categories that share at least one term with the product are scored.
    """
    terms = product_terms.select("product_id", F.explode("terms").alias("term"))
    return (
        lookup_join(terms, term_weights, ["term"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("known_terms"),
            F.collect_list("evidence").alias("evidence"),
        )
        .select("product_id", "known_terms", F.inline(F.flatten("evidence")))
        .groupBy("product_id", "category")
        .agg(F.expr("max(known_terms * base) + sum(gain) AS score"))
        .groupBy("product_id")
        .agg(F.expr("min_by(category, (-score, category)) AS guess"))
    )


def _extract_terms() -> Column:
    """Extract the product name's distinct words, excluding model numbers, and a price band term."""
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}++"), 0)
    price_band = F.concat(F.lit("price:"), F.floor(F.log2("price")).cast("string"))
    return F.array_append(F.array_distinct(words), price_band)
