"""Tests for chat formatting. All chat turns in this file are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsignal.llm.chat import (
    MARKERS,
    ChatCodec,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from shelfsignal.llm.settings import CHAT_VOCABULARY
from shelfsignal.llm.tables import SCHEMAS
from shelfsignal.llm.vocabularies import vocabulary_path
from shelfsignal.session import create_small_df

CONTENT_STRATEGY = st.lists(
    st.sampled_from([*MARKERS, "<", "|", "\\", "\n", " "]) | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def template() -> ChatTemplate:
    return ChatTemplate(vocabulary_path(CHAT_VOCABULARY))


def make_codec(template: ChatTemplate) -> ChatCodec:
    return ChatCodec(template, Path(template.vocabulary_path).read_bytes())


def test_arbitrary_content_round_trips_without_marker_injection(template):
    codec = make_codec(template)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.tuples(st.just("assistant") | CONTENT_STRATEGY, CONTENT_STRATEGY),
            min_size=1,
            max_size=4,
        )
    )
    def check_round_trip(turns):
        decoded = codec.read(*codec.assemble(turns))
        assert [(turn["role"], turn["text"]) for turn in decoded["turns"]] == turns
        assert decoded["loss_text"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert decoded["formatted"].count("<|") == len(MARKERS) * len(turns)

    check_round_trip()


@pytest.mark.parametrize("loss_on_end", [False, True])
def test_loss_mask_covers_only_response_tokens(template, loss_on_end):
    codec = make_codec(replace(template, loss_roles=["b"], loss_on_end=loss_on_end))
    ids, mask = codec.assemble([("a", "x"), ("b", "y"), ("b", "")])
    assert ids[[0, 2, 4]].tolist() == [codec.start_id, codec.separator_id, codec.end_id]
    assert mask.tolist() == [False] * 8 + [True, loss_on_end] + [False] * 3 + [
        loss_on_end
    ]


def test_formats_edge_case_rows_and_empty_input(spark, template):
    long_text = "word " * 30_000 + "z" * 30_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 1, "user", "hi"),
        (1, 1, "user", "hi"),
    ]
    rows += [
        (1, 1, "assistant", "tie"),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", ""),
    ]
    turns_df = create_small_df(spark, rows, SCHEMAS["conversations"]).selectExpr(
        "*", "7 AS part", "7 AS place", "7 AS turns"
    )
    decoded = decode_conversations(
        format_conversations(turns_df, template), template
    ).collect()
    assert {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_text) for row in decoded
    } == {
        1: (
            [
                ("assistant", "tie"),
                ("user", "hi"),
                ("user", "hi"),
                ("", ""),
                ("user", "last"),
            ],
            "tie",
        ),
        None: ([("assistant", long_text), ("assistant", "")], long_text),
    }
    assert format_conversations(turns_df.limit(0), template).isEmpty()


def test_splits_long_conversation_across_rows(spark, template, as_if_large):
    rows = [
        (1, 10 * turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in reversed(range(50))
    ]
    turns_df = create_small_df(
        spark,
        [*rows, (1, None, "user", "bye"), (2, 0, "user", "short")],
        SCHEMAS["conversations"],
    )
    unsplit_row, _ = (
        format_conversations(turns_df, template).orderBy("conv_id").collect()
    )
    *parts, short_row = (
        format_conversations(turns_df, replace(template, max_turns=8))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.part, row.n_parts) for row in [*parts, short_row]] == [
        *((part, 7) for part in range(7)),
        (0, 1),
    ]
    for column in ("input_ids", "loss_mask"):
        assert [value for row in parts for value in row[column]] == unsplit_row[column]
