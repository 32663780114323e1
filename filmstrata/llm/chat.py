"""Format conversations with typed content parts for training, using only built-in Spark functions.

A turn is rendered as `<|im_start|>role`, a newline, its newline-separated parts, `<|im_end|>` and a final newline. A
visitor renders each part: text is escaped, and an attachment is replaced by a placeholder, recorded with its URI and
the number of tokens it will expand to. The loss mask covers only the assistant's text.

Every special token starts with `<|`. Escaping adds a backslash wherever `<` and `|` are separated by zero or more
backslashes, so text cannot inject a turn or placeholder. Unescaping removes one backslash to restore the original.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.corpus import store, sanitize_text
from filmstrata.llm.expressions import lengths_to_spans, let, substrings
from filmstrata.operators.joins import SkewedJoiner, join_skewed
from filmstrata.operators.ranking import add_row_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_SEGMENT = 256
PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


@dataclass(frozen=True)
class PartVisitor:
    """Renders a `PART` according to its type. Set the token rates to match your model, or override a `visit_` method.

    Null parts and parts with a null or unknown type are treated as text. An attachment of unknown size is one token.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        return (
            F.when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(part.type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_piece(escape(sanitize_text(part.text)), "text")

    def visit_image(self, part: Column) -> Column:
        grid_w, grid_h = (
            F.ceil(F.greatest(side, F.lit(0)) / self.patch_pixels)
            for side in (part.width, part.height)
        )
        return self.attachment("image", part, grid_w * grid_h)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, F.ceil(part.seconds * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, part.pages.cast("bigint") * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, num_tokens: Column) -> Column:
        return _make_piece(
            F.lit(f"<|{kind}|>"),
            kind,
            part.uri,
            F.greatest(num_tokens.try_cast("int"), F.lit(1)),
        )


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Convert each turn's plain `text` to a single-element `parts` array."""
    template = F.from_json(F.lit('{"type": "text"}'), PART)
    return turns_df.select(
        "conv_id",
        "turn",
        "role",
        F.array(template.withField("text", F.col("text"))).alias("parts"),
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Build each conversation's `formatted` text and span metadata from rows of `conv_id`, `turn`, `role` and `parts`.

    `loss_spans` and `attachments` (`kind`, `uri`, `tokens`) are ordered by position, with `start` and `end` offsets in
    code points. `attachment_tokens` is the total token count of the attachments. Each conversation produces one row
    with `segment` 0, unless it exceeds `turns_per_segment` turns, in which case it is split into numbered segments so
    that no task has to hold all of it.

    Turns are ordered by `turn` (nulls last), with ties broken by role and content. Duplicate rows are kept. Null roles,
    text and `parts` arrays are treated as empty, and all rows with a null `conv_id` form one conversation.
    """
    pieces = _turn_pieces(
        sanitize_text("role"), F.coalesce("parts", F.array()), visitor
    ).alias("pieces")
    rendered_df = turns_df.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("last"), "turn", pieces).alias("said"),
    )
    sorted_turns = F.sort_array(F.collect_list("said"))
    grouped = _assign_segments(rendered_df, turns_per_segment).groupBy(
        "conv_id", "segment"
    )
    segments_df = grouped.agg(
        F.count("*").alias("n_turns"),
        let(F.flatten(sorted_turns.pieces), _with_offsets).alias("pieces"),
    )
    attachments = F.filter("pieces", lambda piece: piece.tokens.isNotNull())
    total_tokens = F.aggregate(
        attachments.tokens, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return segments_df.select(
        "conv_id",
        "segment",
        "n_turns",
        F.array_join("pieces.text", "").alias("formatted"),
        F.transform(
            F.filter("pieces", lambda piece: piece.trained),
            lambda piece: _fields(piece),
        ).alias("loss_spans"),
        F.transform(
            attachments, lambda piece: _fields(piece, "kind", "uri", "tokens")
        ).alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the `role` and unescaped `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return let(
            fields,
            lambda pair: F.struct(
                F.url_decode(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def read_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""
    return F.array_join(F.transform(substrings(formatted, loss_spans), unescape), "")


def _turn_pieces(role: Column, parts: Column, visitor: PartVisitor) -> Column:
    """Return a turn's markup and rendered parts in order, each with a `trained` flag for the loss mask."""
    header = _make_piece(
        F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")), "markup"
    )
    line_break = _make_piece(F.lit("\n"), "markup")
    footer = _make_piece(F.lit(TURN_END), "markup")

    def prepend_separator(piece: Column, index: Column) -> Column:
        return F.when(index > 0, F.array(line_break, piece)).otherwise(F.array(piece))

    def add_loss_flag(piece: Column) -> Column:
        return piece.withField(
            "trained", (piece.kind == "text") & (role == TRAINED_ROLE)
        )

    body = F.flatten(F.transform(F.transform(parts, visitor.visit), prepend_separator))
    return F.transform(F.concat(F.array(header), body, F.array(footer)), add_loss_flag)


def _make_piece(
    text: Column, kind: str, uri: Column | None = None, num_tokens: Column | None = None
) -> Column:
    return F.struct(
        text.alias("text"),
        F.lit(kind).alias("kind"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(num_tokens).cast("int").alias("tokens"),
    )


def _with_offsets(pieces: Column) -> Column:
    spans = lengths_to_spans(F.transform(pieces, lambda piece: F.length(piece.text)))
    return F.zip_with(
        pieces,
        spans,
        lambda piece, span: piece.withField("start", span.start).withField(
            "end", span.end
        ),
    )


def _fields(piece: Column, *names: str) -> Column:
    return F.struct(*(piece[name].alias(name) for name in ("start", "end", *names)))


def _assign_segments(turns_df: DataFrame, limit: int) -> DataFrame:
    """Add a `segment` column. Row numbers are computed only for long conversations, using a distributed range sort.

    If there are too many long conversations to broadcast, hot keys are salted in each join.
    """
    # Wrap the join key in a struct to make the joins null-safe.
    keyed_df = turns_df.withColumn("key", F.struct("conv_id"))
    long_keys_df = store(
        keyed_df.groupBy("key").count().where(F.col("count") > limit).select("key")
    )
    first_segment = F.lit(0).cast("bigint").alias("segment")
    if long_keys_df.isEmpty():
        return turns_df.select("conv_id", "said", first_segment)
    joiner = SkewedJoiner(keyed_df.select("key"))
    ranked_df = add_row_number(
        store(joiner.join(keyed_df, long_keys_df, "left_semi")),
        [F.col("key"), F.col("said")],
        "number",
    )
    offsets_df = store(ranked_df.groupBy("key").agg(F.min("number").alias("first")))
    split_df = join_skewed(ranked_df, offsets_df, "key").selectExpr(
        "conv_id", "said", f"(number - first) DIV {limit} AS segment"
    )
    return (
        joiner.join(keyed_df, long_keys_df, "left_anti")
        .select("conv_id", "said", first_segment)
        .union(split_df)
    )
