"""Test the corpus pipeline end to end on synthetic documents, with a case targeting each stage."""

import random

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_paragraph,
    table,
    add_conflicting_columns,
)
from tillroll.llm import bpe
from tillroll.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_paragraph(rng, 12) for _ in range(30)]
    repeated_passage = generate_paragraph(rng, 5)
    unique_passage = generate_paragraph(rng, 10)
    clean_texts[1] += f"\n{repeated_passage}"
    target_cases = {
        100: generate_paragraph(rng, 5).upper(),
        101: generate_paragraph(rng, 5, "αβγδεζηθ"),
        102: f"{clean_texts[0]} One more sentence.",
        103: f"{repeated_passage}\n{unique_passage}",
    }
    rows = [
        (doc_id, text, "north", "web", len(text))
        for doc_id, text in enumerate(clean_texts)
    ]
    unlabelled = [
        *target_cases.items(),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, generate_paragraph(rng, 3)),
    ]
    rows += [
        rows[2],
        *((doc_id, text, None, None, None) for doc_id, text in unlabelled),
    ]
    docs = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "score",
        "id",
        "start",
        "token_ids",
    )

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        removed_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids.append([row.doc_id for row in collect_sorted(removed_df)])
        docs = output_df
    assert removed_ids == [
        [100, *range(200, 200 + len(EDGE_CASE_TEXTS))],
        [101],
        [2, 102],
        [],
    ]
    expected_texts = [*clean_texts, unique_passage, unlabelled[-1][1]]
    assert [(row.text, row.n_chars) for row in collect_sorted(docs)] == [
        (text, len(text)) for text in expected_texts
    ]

    chunks_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    decoded_df = bpe.decode(chunks_df, bpe.load_tokenizer()).orderBy("start")
    # The end-of-document token ID decodes to an exclamation mark.
    assert "".join(chunk.decoded for chunk in collect_sorted(decoded_df)) == "!".join(
        [*expected_texts, ""]
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
