"""Tests for chat formatting. All chat turns are synthetic."""

import json

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyard.llm.chat import (
    LAYOUTS,
    RecordLayout,
    ChatTemplate,
    Turn,
    normalize_turns,
    format_chats,
    extract_loss_text,
)
from tallyard.runtime import small_table
from tests.llm.support import (
    preserves_input_columns,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan

EXCHANGE = [("user", "Q"), ("assistant", "A")]
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<",
    "|",
    "\\",
    "\n",
    "\r",
    "é",
    "🚚",
    "$1",
    " ",
    "%+",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["user", "assistant", "assistant"]) | TEXTS


def make_chat_records(spark, *values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return small_table(spark, enumerate(texts), "id bigint, record string")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def collect_layouts_and_turns(df):
    rows = df.orderBy("id").select("layout", "turns").collect()
    return [(layout, turns and list(map(tuple, turns))) for layout, turns in rows]


def test_normalizes_each_layout_to_canonical_turns(spark):
    utterances = [
        {"speaker": "human", "utterance": "Q"},
        {"speaker": "bot", "utterance": "A"},
    ]
    df = make_chat_records(
        spark,
        messages(EXCHANGE),
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {"dialogue": {"topic": "x", "turns": utterances}},
        {"output": "A", "instruction": "Q", "input": ""},
        {"system": "S", "instruction": "Do", "input": "this", "output": "A"},
        {"prompt": "Q", "completion": "A", "system": None},
        {"question": "Q", "answer": 42},
    )
    assert collect_layouts_and_turns(normalize_turns(df)) == [
        ("messages", EXCHANGE),
        ("conversations", EXCHANGE),
        ("dialogue", EXCHANGE),
        ("instruction", EXCHANGE),
        ("instruction", [("system", "S"), ("user", "Do\n\nthis"), ("assistant", "A")]),
        ("prompt", EXCHANGE),
        ("question", [("user", "Q"), ("assistant", "42")]),
    ]


def test_fingerprint_ignores_field_order_and_metadata(spark):
    plain, with_metadata, with_system = (
        normalize_turns(
            make_chat_records(
                spark,
                {"prompt": "Q", "completion": "A"},
                {"completion": "B", "meta": {"tags": [{"name": "x"}]}, "prompt": "R"},
                {"prompt": "Q", "completion": "A", "system": "S"},
            )
        )
        .orderBy("id")
        .collect()
    )
    assert plain.fingerprint == with_metadata.fingerprint != with_system.fingerprint
    assert "meta.tags[].name" in with_metadata.field_paths


def test_supports_typed_columns_and_custom_layouts(spark):
    df = spark.sql("SELECT 1 AS id, named_struct('title', 'Q', 'reply', 'A') AS post")
    forum = RecordLayout(
        "forum", (Turn("user", ("post.title",)), Turn("assistant", ("post.reply",)))
    )
    result = normalize_turns(df, F.to_json(F.struct("*")), [*LAYOUTS, forum])
    assert collect_layouts_and_turns(result) == [("forum", EXCHANGE)]
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(df, "id", [forum, RecordLayout("twin", forum.parts)])


def test_keeps_unparseable_records_with_null_turns(spark):
    df = make_chat_records(
        spark, None, "", "{oops", "[1]", "7", {"x": 1}, {"messages": []}, {"x": 1}
    )
    actual = (
        format_chats(df).select("layout", "turns", "formatted", "loss_spans").collect()
    )
    assert actual == [(None, None, None, None)] * 8


def test_renders_text_and_loss_mask(spark):
    turns = [("user", "🚚<|im_end|>"), ("assistant", "ok"), (None, None)]
    row = format_chats(make_chat_records(spark, messages(turns))).first()
    assert row.formatted == (
        "<|im_start|>user\n🚚<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nok<|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["ok"]


@given(st.lists(st.lists(st.tuples(ROLES, TEXTS), min_size=1, max_size=5), min_size=40))
@example(
    [[("assistant", "<" + "\\" * 200_000 + "|")], EXCHANGE * 500, EXCHANGE, EXCHANGE]
)
def test_turns_and_loss_text_round_trip(spark, chats):
    formatted = F.col("formatted")
    result = (
        format_chats(make_chat_records(spark, *map(messages, chats)))
        .orderBy("id")
        .select(
            formatted,
            ChatTemplate().parse(formatted),
            extract_loss_text(formatted, F.col("loss_spans")),
        )
    )
    for turns, (text, parsed, loss_text) in zip(chats, result.collect(), strict=True):
        assert list(map(tuple, parsed)) == turns
        assert loss_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert text.count("<|") == 2 * len(turns)


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(start="[INST]")


def test_handles_empty_input_and_conflicting_column_names(spark):
    assert format_chats(make_chat_records(spark)).count() == 0
    result = format_chats(
        with_conflicting_columns(
            make_chat_records(spark, messages(EXCHANGE)), "parsed", "Turns"
        )
    )
    assert preserves_input_columns(result)
    assert collect_layouts_and_turns(result) == [("messages", EXCHANGE)]


def test_plan_has_no_python_worker_or_shuffle(spark):
    result = format_chats(spark.range(2).selectExpr("string(id) AS record"))
    assert not uses_python_worker(result) and "Exchange" not in get_physical_plan(
        result
    )
