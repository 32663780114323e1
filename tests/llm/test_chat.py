"""Test chat formatting with hand-computed examples and round trips. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from filmstrata.llm.chat import (
    PART,
    PartVisitor,
    format_conversations,
    read_masked_text,
    read_turns,
    with_text_parts,
)
from tests.llm.corpora import with_conflicting_columns
from tests.plan_checks import get_physical_plan
from tests.support import make_df


def make_typed_turns(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark,
            f"conv_id bigint, turn bigint, role string, parts array<{PART}>",
            rows,
        )
    )


def make_text_turns(spark, rows):
    turns = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)
    return with_text_parts(with_conflicting_columns(turns))


def collect_conversations(formatted):
    """Collect the parsed turns, masked text and segment sizes, each keyed by conversation id."""
    turns = defaultdict(list)
    masked_text = defaultdict(str)
    sizes = defaultdict(list)
    columns = [
        read_turns(F.col("formatted")),
        read_masked_text(F.col("formatted"), F.col("loss_spans")),
        "n_turns",
    ]
    for conv_id, segment_turns, loss_text, size in (
        formatted.orderBy("segment").select("conv_id", *columns).collect()
    ):
        turns[conv_id] += map(tuple, segment_turns)
        masked_text[conv_id] += loss_text
        sizes[conv_id].append(size)
    return turns, masked_text, sizes


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 56},
        {"type": "text", "text": "😀 <|image|>?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "See <"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "|"},
    ]
    row = format_conversations(
        make_typed_turns(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    ).first()
    assert row.formatted == (
        "<|im_start|>user\n<|image|>\n😀 <\\|image|>?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee <\n<|document|>\n|<|im_end|>\n"
    )
    assert [
        (row.formatted[start:end], *rest) for start, end, *rest in row.attachments
    ] == [
        ("<|image|>", "image", "cat.png", 3 * 2),
        ("<|audio|>", "audio", "purr.wav", 38),
        ("<|document|>", "document", "cats.pdf", 512),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["See <", "|"]
    assert (row.segment, row.n_turns, row.attachment_tokens) == (0, 2, 556)


def test_supports_custom_visitor_and_preserves_malformed_parts(spark):
    class TranscriptVisitor(PartVisitor):
        def visit_audio(self, part):
            return self.visit_text(part)

    parts = [
        None,
        {"type": "video", "text": "a"},
        {"type": "audio", "text": "b"},
        {"type": "image"},
    ]
    turns = make_typed_turns(spark, [(1, 0, "user", parts), (1, 1, "user", None)])
    row = format_conversations(turns, TranscriptVisitor()).first()
    assert (
        row.formatted
        == "<|im_start|>user\n\na\nb\n<|image|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [(attachment.uri, attachment.tokens) for attachment in row.attachments] == [
        (None, 1)
    ]


@pytest.mark.parametrize(("turns_per_segment", "sizes"), [(256, [20]), (8, [8, 8, 4])])
def test_round_trip_preserves_arbitrary_text_and_roles(
    spark, as_if_large, turns_per_segment, sizes
):
    rng = random.Random(12)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "\\",
        "|",
        "\n",
        "assistant",
        "😀",
        "\ufeff",
        "$1",
        "%",
        " ",
    ]
    roles = ["assistant", "assistant", "user", "", "two\nlines + <|im_end|>"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 12))))
            for _ in range(size)
        ]
        for conv_id, size in [(None, 20), *((n, 20) for n in range(20)), (-1, 3)]
    }
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        make_text_turns(spark, rows), turns_per_segment=turns_per_segment
    )
    turns, masked_text, actual_sizes = collect_conversations(formatted)
    assert turns == conversations
    assert masked_text == {
        n: "".join(text for role, text in conv if role == "assistant")
        for n, conv in conversations.items()
    }
    assert actual_sizes == {
        conv_id: [3] if conv_id == -1 else sizes for conv_id in conversations
    }


def test_skewed_conversation_is_salted_in_every_join(spark, as_if_large):
    rows = [(None if n % 2 else n, n, "assistant", str(n)) for n in range(1200)]
    formatted = format_conversations(make_text_turns(spark, rows))
    joins = [
        line
        for line in get_physical_plan(formatted).splitlines()
        if "SortMergeJoin" in line
    ]
    assert joins and all("_salt" in join for join in joins)
    turns, _, sizes = collect_conversations(formatted)
    assert turns[None] == [("assistant", str(n)) for n in range(1, 1200, 2)]
    assert sizes == {None: [256, 256, 88]} | {n: [1] for n in range(0, 1200, 2)}


def test_handles_ties_duplicates_nulls_and_long_texts(spark):
    long_text = "<|word " * 300_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    turns, masked_text, _ = collect_conversations(
        format_conversations(make_text_turns(spark, rows))
    )
    assert turns == {
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", long_text),
        ]
    }
    assert masked_text == {1: long_text}


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_text_turns(spark, [])).collect() == []
