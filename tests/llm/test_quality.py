"""Tests for the quality rule cascade. All texts, including the low-quality ones, are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    collect_sorted,
    documents,
    generate_paragraph,
    add_conflicting_columns,
    words,
)
from tests.support import get_executed_plan, rows_of
from tillroll.llm import quality
from tillroll.llm.quality import DEFAULT_RULES, TOO_SHORT, Rule
from tillroll.llm.queries import QUALITY_METRICS


def reference_quality_metrics(text: str) -> tuple[int, ...]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    covered = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    chars = [*"a b a b a b \n\n\t\r#|\xa0", "\U0001f600"]
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 400))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    long_text = generate_paragraph(rng, 15_000)
    texts += [*EDGE_CASE_TEXTS * 2, f"{long_text} {long_text[:500]}"]
    docs = add_conflicting_columns(documents(spark, texts), "words", "n_words", "kept")
    for row in collect_sorted(
        quality.apply_quality_rules(docs, report=QUALITY_METRICS)
    ):
        assert tuple(
            row[name] for name in QUALITY_METRICS
        ) == reference_quality_metrics(row.text or "")
        assert (row.kept, row.words) == (row.rejected_by is None, "words")


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    rng = random.Random(2)
    texts_by_rule = {
        "too_short": " ".join(words(rng, 9)),
        "repeated_phrases": " ".join(words(rng, 6) * 2),
        "repeated_lines": "\nread more\n".join(words(rng, 12)),
        "stuttering": " ".join(f"{word} {word}" for word in words(rng, 8)),
        "symbols": " #".join(words(rng, 20)),
        "shouting": generate_paragraph(rng, 2).upper(),
        "few_letters": " ".join(words(rng, 20, "0123456789")),
        "short_words": " ".join("abcdefghijklmnop"),
        "long_words": " ".join(word * 6 for word in words(rng, 20)),
        None: " ".join(words(rng, 10)),
    }
    docs = documents(spark, texts_by_rule.values())
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        verdicts = docs.select(
            "doc_id", quality.build_rule_cascade(rules)["rejected_by"]
        )
        assert rows_of(verdicts) == list(enumerate(texts_by_rule))


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda s: F.when(s["n_words"] < 10, F.raise_error("evaluated")).isNotNull(),
    )
    verdict = quality.build_rule_cascade([TOO_SHORT, raising_rule])["rejected_by"]
    assert rows_of(documents(spark, ["short"]).select(verdict)) == [("too_short",)]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def slow_predicate(signals):
        digest = F.sha2(F.repeat(signals.text, 50_000), 512)
        return (digest != "") & TOO_SHORT.rejects(signals)

    rules = [
        Rule("idle", lambda s: s["n_words"] < 0),
        Rule("slow", slow_predicate),
        TOO_SHORT,
    ]
    docs = documents(spark, ["short", generate_paragraph(random.Random(3), 1)] * 150)
    estimates = quality.estimate_rules(docs, rules)
    rejection_rates = [
        (estimate.rule.name, estimate.rejected_share) for estimate in estimates
    ]
    assert rejection_rates == [("too_short", 0.5), ("slow", 0.5), ("idle", 0)]


def test_filter_preserves_schema_without_python_udfs_or_shuffles(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    filtered_docs = quality.drop_low_quality(docs)
    assert (
        filtered_docs.schema == docs.schema
        and 0.7 < filtered_docs.count() / docs.count() < 1
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_executed_plan(filtered_docs)
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.apply_quality_rules(documents(spark, [])).collect() == []


def test_sample_documents_match_sql(spark, medium_dir):
    assert_query_matches_sql(spark, medium_dir, "quality_verdicts")
