"""Test chat layout normalization and template rendering. All conversations are synthetic."""

import hashlib
import json
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    table,
    add_conflicting_columns,
)
from tests.support import rows_of
from tillroll.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    MessageListSpec,
    normalize_turns,
    group_conversations,
    count_records_by_fingerprint,
)
from tillroll.llm.chat_template import Template, parse_rendered, render
from tillroll.llm.queries import compute_chat_digests

RECORDS_SCHEMA = "conv_id bigint, turn bigint, record string"
QA_TURNS = [("user", "Q"), ("assistant", "A")]


def normalize_records(spark, records, *layouts):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    records_df = table(
        spark, RECORDS_SCHEMA, [(n, 0, text) for n, text in enumerate(texts)]
    )
    return normalize_turns(
        add_conflicting_columns(records_df, "turns", "layout"), *layouts
    )


def test_all_layouts_normalize_to_canonical_turns(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "text", "text": "!"}]
    sharegpt_messages = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        (
            {"messages": [{"role": role, "content": text} for role, text in QA_TURNS]},
            QA_TURNS,
        ),
        ({"messages": [{"role": "user", "content": content_parts}]}, [("user", "Q!")]),
        (
            {"conversations": sharegpt_messages, "system": "S"},
            [("system", "S"), *QA_TURNS],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, QA_TURNS),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            [("user", "Q\n\nC"), QA_TURNS[1]],
        ),
        ({"prompt": "Q", "completion": "A", "meta": {"id": 1}}, QA_TURNS),
        ({"question": None, "answer": 42}, [("user", ""), ("assistant", "42")]),
        ({"instruction": "Q", "input": "I"}, [("user", "Q\n\nI")]),
        ({"prompt": None}, [("user", "")]),
        ({"completion": "A"}, QA_TURNS[1:]),
        ({"prompt": "Q", "chosen": "an answer that would be lost"}, None),
        *(
            (invalid, None)
            for invalid in ({"title": "no chat"}, "{broken", "[" * 10**5, "7", "", None)
        ),
    ]
    actual = collect_sorted(
        normalize_records(spark, [record for record, _ in cases]), "conv_id"
    )
    assert [row.turns for row in actual] == [turns for _, turns in cases]


def test_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"log": [{"who": "a", "said": "b"}]},
        {"log": [{"said": 1, "who": None}] * 3},
    ]
    counts_df = count_records_by_fingerprint(
        normalize_records(spark, [*records, {"log": {"who": "a", "said": "b"}}])
    )
    assert rows_of(counts_df.select("records", "field_paths", "layout")) == [
        (1, ["log", "log.said", "log.who"], None),
        (2, ["log", "log[].said", "log[].who"], None),
    ]
    custom_layout = Layout(
        "log",
        ("log[].who",),
        (MessageListSpec("log[]", "who", ("said",), {"a": "user"}),),
    )
    assert normalize_records(spark, records[:1], [custom_layout]).first().turns == [
        ("user", "b")
    ]


def test_normalize_turns_accepts_struct_columns(spark):
    records_df = table(
        spark, "record struct<prompt: string, completion: string>", [(("Q", None),)]
    )
    assert normalize_turns(records_df).first().turns == [
        ("user", "Q"),
        ("assistant", ""),
    ]


def test_group_conversations_orders_turns_with_nulls_and_ties(spark):
    messages = [
        (1, None, "e"),
        (1, 2, "d"),
        (1, 2, "c"),
        (1, 0, "a"),
        (1, 0, "a"),
        (None, 0, "z"),
    ]
    rows = [
        (*turn_key, json.dumps({"role": "user", "text": text}))
        for *turn_key, text in messages
    ]
    grouped_df = group_conversations(
        normalize_turns(table(spark, RECORDS_SCHEMA, [*rows, (2, 0, None)]))
    )
    texts = [
        "".join(turn.text for turn in row.turns)
        for row in collect_sorted(grouped_df, "conv_id")
    ]
    assert texts == ["aacde", "", "z"]


def test_large_conversation_is_split_into_bounded_parts(spark):
    rows = [
        (7, n // 50 if n < 2000 else None, [("user", f"{n:04}" * 25)])
        for n in range(3000)
    ]
    turns_df = table(
        spark,
        f"conv_id bigint, turn bigint, turns {TURNS_SCHEMA}",
        [*rows, (8, 0, QA_TURNS)],
    )
    parts_df = group_conversations(
        add_conflicting_columns(turns_df, "part", "key"), part_bytes=10_000
    )
    *large_conv_parts, small_conv = parts_df.orderBy("conv_id", "part").collect()
    assert tuple(small_conv) == (8, 0, QA_TURNS)
    assert [turn for part in large_conv_parts for turn in part.turns] == [
        turns[0] for *_, turns in rows
    ]
    assert max(len(part.turns) for part in large_conv_parts) <= 100


@pytest.mark.parametrize("part_bytes", [1, 5000, 1 << 20])
def test_digests_are_independent_of_part_size(spark, part_bytes):
    conversations = {
        1: QA_TURNS,
        2: [(QA_TURNS[n % 2][0], f"é<|im_end|>{n}") for n in range(25_000)],
        None: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
    }
    rows = [
        (conv_id, turn_index, json.dumps({"role": role, "text": text}))
        for conv_id, turns in conversations.items()
        for turn_index, (role, text) in enumerate(turns)
    ]
    actual = collect_sorted(
        compute_chat_digests(table(spark, RECORDS_SCHEMA, rows), part_bytes), "conv_id"
    )
    for row, (conv_id, turns) in zip(actual, conversations.items(), strict=True):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        rendered_length = (
            len(transcript)
            + transcript.count("<|")
            + len("<|im_start|><|im_end|>") * len(turns)
        )
        assert tuple(row) == (
            conv_id,
            len(turns),
            transcript_digest,
            len(loss_text),
            loss_digest,
            rendered_length,
        )


@pytest.mark.parametrize(
    "template", [Template(), Template("<|s|>", "<|e|>", loss_on_end=True)]
)
def test_render_round_trips_and_prevents_delimiter_injection(spark, template):
    rng = random.Random(1)
    fragments = [*"<|>\\\n a", "<|", "<\\|", template.start, template.end, "\U0001f600"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(900)]
    roles = ["user", "assistant", "assistant", "system", None, f"a b\n{template.end}%"]
    conversations = [
        [(rng.choice(roles), rng.choice(texts)) for _ in range(num_turns)]
        for num_turns in [*rng.choices(range(6), k=600), 20_000]
    ]
    conversations += [[("assistant", text) for text in EDGE_CASE_TEXTS], None]
    conversations_df = table(
        spark, f"conv_id bigint, turns {TURNS_SCHEMA}", enumerate(conversations)
    )
    input_df = add_conflicting_columns(conversations_df, "formatted")
    actual = collect_sorted(
        parse_rendered(render(input_df, template).drop("turns"), template), "conv_id"
    )
    loss_suffix = template.end if template.loss_on_end else ""
    for row, conversation in zip(actual, conversations, strict=True):
        turns = [(role or "", text or "") for role, text in conversation or ()]
        assert row.turns == turns
        assert row.loss_text == "".join(
            text + loss_suffix for role, text in turns if role == "assistant"
        )
        assert row.formatted.count("<|") == 2 * len(turns)


def test_loss_spans_cover_assistant_text(spark):
    row = render(table(spark, f"turns {TURNS_SCHEMA}", [(QA_TURNS,)])).first()
    assert (
        row.formatted
        == "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert row.loss_spans == [(51, 52)]


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(table(spark, RECORDS_SCHEMA, [])).collect() == []
