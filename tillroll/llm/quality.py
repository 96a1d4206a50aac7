"""Heuristic quality rules, applied as a short-circuit cascade of native Spark expressions.

A text is rejected by the first rule it fails, and the remaining rules are skipped. Rules are
therefore timed on a sample and ordered by rejections per second, highest first. The order affects
the cost and which rule is reported, but never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import let, expand_struct
from tillroll.scratch import cached

WINDOW_WORDS = 5
_SPACE = r"\x20\x09-\x0D"
_LETTERS_AND_SPACE = rf"[\p{{L}}\p{{M}}{_SPACE}]+"
_SAMPLE_PARTITIONS = 2
# Differences in job duration below this many seconds are measurement noise.
_CLOCK_RESOLUTION = 0.005


@dataclass(frozen=True)
class TextMetrics:
    """Metrics for one text, keyed by their names in `METRICS` and computed on demand."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else METRICS[name](self).cast("bigint")
        )

    def lines(self) -> Column:
        return F.filter(
            F.split(self.text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
        )


METRICS: Mapping[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda m: F.size(m.words),
    "word_chars": lambda m: F.length(F.concat_ws("", m.words)),
    "n_symbols": lambda m: F.regexp_count(m.text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda m: F.regexp_count(m.text, F.lit(r"\p{Lu}")),
    "n_non_letters": lambda m: F.length(
        F.regexp_replace(m.text, _LETTERS_AND_SPACE, "")
    ),
    "n_echo_words": lambda m: F.size(
        F.filter(m.words, lambda x, i: x == F.get(m.words, i - 1))
    ),
    "n_lines": lambda m: F.size(m.lines()),
    "n_dup_lines": lambda m: let(
        m.lines(), lambda x: F.size(x) - F.size(F.array_distinct(x))
    ),
    "n_repeat_words": lambda m: _count_words_in_repeated_windows(m.words),
}


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 10)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 35 * m["n_lines"]),
    Rule("stuttering", lambda m: 100 * m["n_echo_words"] > 35 * m["n_words"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"]),
    Rule("few_letters", lambda m: 100 * m["n_non_letters"] > 60 * m["word_chars"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    rule: Rule
    rejected_share: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / self.seconds


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text: str = "text",
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Benchmark each rule on about `sample_rows` random texts and return the ranked estimates.

    Estimates are sorted by rejections per second, highest first, with ties going to the cheaper
    rule. Tokenization and the metrics in `report` are always computed, so their cost is excluded.
    """
    sample_fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts = docs.select(_text_or_empty(text).alias("text")).sample(
        sample_fraction, seed=0
    )
    tokenized_df = texts.repartition(_SAMPLE_PARTITIONS).withColumn(
        "words", _words(F.col("text"))
    )
    base_metrics = TextMetrics(F.col("text"), F.col("words"))
    metrics = TextMetrics(
        base_metrics.text, base_metrics.words, {name: F.col(name) for name in report}
    )

    with cached(
        tokenized_df.select("*", *(base_metrics[name].alias(name) for name in report))
    ) as sample_df:
        sample_size = max(sample_df.count(), 1)

        def benchmark(condition: Column) -> tuple[int, float]:
            start_time = time.perf_counter()
            num_rejected = sample_df.agg(F.count_if(condition)).first()[0]
            return num_rejected, time.perf_counter() - start_time

        results = [benchmark(rule.rejects(metrics)) for rule in rules]
        _, overhead = benchmark(F.octet_length("text") < F.size("words"))
    estimates = [
        RuleEstimate(
            rule, num_rejected / sample_size, max(seconds - overhead, _CLOCK_RESOLUTION)
        )
        for rule, (num_rejected, seconds) in zip(rules, results, strict=True)
    ]
    return sorted(
        estimates, key=lambda estimate: (-estimate.rejection_per_cost, estimate.seconds)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add `kept`, `rejected_by` and the metrics in `report`, replacing columns with those names.

    Words are split on ASCII whitespace, and blank lines are ignored. A null text is treated as
    empty, which the default rules reject as too short. Metrics cover the full text and rows are
    evaluated independently, so duplicates get the same result and only the sample is shuffled.
    """
    ordered_rules = [
        estimate.rule
        for estimate in estimate_rules(docs, rules, text=text, report=report)
    ]
    evaluated_df = expand_struct(docs, build_rule_cascade(ordered_rules, text, report))
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, *, text: str = "text"
) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as kept, with columns unchanged."""
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, text=text)
    ]
    return docs.filter(build_rule_cascade(ordered_rules, text)["rejected_by"].isNull())


def build_rule_cascade(
    rules: Sequence[Rule], text: str = "text", report: Sequence[str] = ()
) -> Column:
    """Build a struct of the metrics in `report` and `rejected_by`, the first failed rule's name."""

    def evaluate_text(words: Column) -> Column:
        base_metrics = TextMetrics(_text_or_empty(text), words)

        def build_result(metric_values: Column) -> Column:
            precomputed = {name: metric_values[i] for i, name in enumerate(report)}
            metrics = TextMetrics(base_metrics.text, words, precomputed)
            rejections = [F.when(rule.rejects(metrics), rule.name) for rule in rules]
            rejected_by = F.coalesce(*rejections, F.lit(None).cast("string")).alias(
                "rejected_by"
            )
            return F.struct(
                *(value.alias(name) for name, value in precomputed.items()), rejected_by
            )

        return let(F.array(*(base_metrics[name] for name in report)), build_result)

    return let(_words(_text_or_empty(text)), evaluate_text)


def _text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _words(text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a `WINDOW_WORDS`-word window that occurs more than once.

    Candidate duplicates are found by sorting integers that pack each window's hash and position.
    Only the candidates are then expanded to phrases and compared exactly.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start)
            for offset in range(WINDOW_WORDS)
        ]

    def encode_window(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_window(start)).cast("bigint"), 32).bitwiseOR(
            start
        )

    def decode_window(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(WINDOW_WORDS))
        )

    encoded_windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), encode_window
    )
    candidates = _find_duplicates_by_key(
        encoded_windows, lambda encoded: F.shiftright(encoded, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, decode_window), lambda window: window["phrase"]
    )
    count = let(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by their key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_items, i - 1))
            next_key = key(F.get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
