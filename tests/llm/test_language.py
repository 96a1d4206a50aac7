"""Test language identification on synthetic languages, each with its own alphabet."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_paragraph,
    table,
    add_conflicting_columns,
)
from tillroll.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillroll.llm.queries import document_languages, read_table
from tillroll.llm.viterbi import viterbi_decode

ALPHABETS_BY_LANGUAGE = {
    "north": "aeiklmnst",
    "south": "aoubdgrzé",
    "east": "абвгдежик",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_paragraph(rng, 9, letters), lang)
        for lang, letters in ALPHABETS_BY_LANGUAGE.items()
        for _ in range(40)
    ]
    mislabelled_duplicates = [
        (generate_paragraph(rng, 1, ALPHABETS_BY_LANGUAGE["south"]), "north")
    ] * 3000
    invalid_rows = [(None, "west"), ("abc", None)]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, rows + mislabelled_duplicates + invalid_rows)
    )


@pytest.mark.parametrize("penalty", [0, 7, 500])
def test_viterbi_finds_highest_scoring_path(penalty):
    rng = np.random.default_rng(penalty)
    scores = rng.integers(-9, 1, (3, 2000))
    is_sequence_start = rng.random(2000) < 0.004
    is_sequence_start[0], best_scores = True, np.zeros(3)
    for step_scores, is_start in zip(scores.T, is_sequence_start, strict=True):
        best_scores = step_scores + np.maximum(
            best_scores, best_scores.max() - (0 if is_start else penalty)
        )
    labels = viterbi_decode(scores, is_sequence_start, penalty)
    num_switches = np.count_nonzero((np.diff(labels) != 0) & ~is_sequence_start[1:])
    assert (
        scores[labels, np.arange(2000)].sum() - penalty * num_switches
        == best_scores.max()
    )


def test_labels_spans_in_mixed_language_text(spark, model):
    rng = random.Random(2)
    segments = [
        (lang, generate_paragraph(rng, n, ALPHABETS_BY_LANGUAGE[lang]))
        for n, lang in enumerate(ALPHABETS_BY_LANGUAGE, 1)
    ]
    segments.append(("und", "αβγ δεζ."))
    text = " \U0001f600 ".join(segment for _, segment in segments)
    row = identify_languages(documents(spark, [text]), model).first()
    assert [(lang, text[start : end + 1]) for lang, start, end in row.spans] == segments
    assert row.lang_pred == "east" and 0.4 < row.score < 0.6


def test_switch_penalty_prevents_split_on_single_loanword(spark, model):
    rng = random.Random(3)
    docs = documents(
        spark,
        [
            " bodrug ".join(
                generate_paragraph(rng, 1, ALPHABETS_BY_LANGUAGE["north"])
                for _ in range(2)
            )
        ],
    )
    assert len(identify_languages(docs, model).first().spans) == 1
    assert len(identify_languages(docs, model, switch_penalty=1).first().spans) == 3


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(4)
    long_text = generate_paragraph(
        rng, 10_000, ALPHABETS_BY_LANGUAGE["north"]
    ) + generate_paragraph(rng, 20_000, ALPHABETS_BY_LANGUAGE["south"])
    texts = [*EDGE_CASE_TEXTS, "αβγ", long_text, long_text]
    docs = add_conflicting_columns(documents(spark, texts), "score", "spans", "lang")
    *edge_case_rows, unknown_script_row, long_row, duplicate_row = collect_sorted(
        identify_languages(docs, model)
    )
    for row in edge_case_rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS_BY_LANGUAGE if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    assert (
        unknown_script_row.lang_pred in ALPHABETS_BY_LANGUAGE
        and unknown_script_row.score == 0
    )
    assert long_row.lang_pred == "south" and long_row[1:] == duplicate_row[1:]


def test_drops_documents_without_dominant_language(spark, model):
    rng = random.Random(5)
    monolingual_texts = [
        generate_paragraph(rng, 3, letters)
        for letters in ALPHABETS_BY_LANGUAGE.values()
    ]
    docs = documents(
        spark,
        [*monolingual_texts, " ".join(monolingual_texts), "αβγ δεζ", "1 2 3", None],
    )
    assert collect_sorted(drop_unidentified(docs, model)) == list(
        enumerate(monolingual_texts)
    )


def test_handles_empty_training_and_inference_input(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, ["word", "12"])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, empty_model).collect()
    } == {("und", 0)}
    assert collect_sorted(drop_unidentified(docs, empty_model)) == [(0, "word")]


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = (
        document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
