"""Format conversations as ChatML training text with a loss mask, and parse them back. Runs entirely in the JVM."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.arrays import let
from curbstone.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from curbstone.llm.columns import expand_struct_once, prefix_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_NEWLINE_ESCAPE = "<|n|>"


def format_conversations(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build one training text per ``conv_id``. See ``normalize_turns`` for the schema of ``records``.

    Returns ``conv_id``, ``text``, ``loss_spans`` (``start`` and ``end`` UTF-8 byte offsets of the content of each
    ``trained_roles`` turn, excluding markers) and ``n_unread``, the number of records with no recognized layout.

    Records are ordered by ``position``, nulls last, with ties broken by their turns. Duplicate records are kept. Null
    roles and texts become empty strings, and rows with a null id form one conversation. Nothing is truncated, so each
    conversation must fit in a single value; use ``format_records`` for longer ones. Other columns are ignored, and
    empty input produces empty output.
    """
    position = F.col("position")
    sortable_record = F.when(
        F.col("turns").isNotNull(), F.struct(position.isNull(), position, "turns")
    )
    conversations = (
        normalize_turns(records, layouts)
        .groupBy("conv_id")
        .agg(
            F.flatten(F.sort_array(F.collect_list(sortable_record))["turns"]).alias(
                "turns"
            ),
            F.count_if(F.col("turns").isNull()).alias("n_unread"),
        )
    )
    return conversations.select(
        "conv_id",
        expand_struct_once(_render_turns(F.col("turns"), trained_roles)),
        "n_unread",
    )


def format_records(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Compute ``text`` and ``loss_spans`` per record, without a shuffle. Both are null for unrecognized records.

    Concatenating the texts of a ``conv_id`` in ``position`` order gives the full conversation, so this supports
    conversations of any length.
    """
    rendered = F.when(
        F.col("turns").isNotNull(), _render_turns(F.col("turns"), trained_roles)
    )
    return normalize_turns(records, layouts).select(
        "conv_id", "position", expand_struct_once(rendered)
    )


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Hash the content a trainer would read from ``formatted``, for comparison with the source or another run.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over every role and text, each followed by a newline),
    ``loss_chars`` and ``loss_sha256`` (over all text in the loss spans), ``formatted_chars`` and ``n_unread``.
    """
    text = F.col("text")
    loss_text = F.concat_ws("", extract_loss_texts(text, F.col("loss_spans")))
    parsed = formatted.withColumns({"turns": parse_turns(text), "trained": loss_text})
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
        "n_unread",
    )


def escape(text: Column) -> Column:
    r"""Escape control tokens by inserting a backslash after the ``<`` of every ``<|`` and ``<\``."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into its turns (``role``, ``text``)."""

    def parse_turn(header_and_body: Column) -> Column:
        role = F.replace(
            F.substr(header_and_body[0], F.lit(len(TURN_START) + 1)),
            F.lit(ROLE_NEWLINE_ESCAPE),
            F.lit("\n"),
        )
        return F.struct(
            unescape(role).alias("role"), unescape(header_and_body[1]).alias("text")
        )

    turns = F.array_remove(F.split(text, re.escape(TURN_END)), "")
    return F.transform(turns, lambda turn: let(F.split(turn, "\n", 2), parse_turn))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(F.substring(data, start + 1, end - start).cast("string"))

    return let(
        text.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def _render_turns(turns: Column, trained_roles: Sequence[str]) -> Column:
    def render_turn(turn: Column, body: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(ROLE_NEWLINE_ESCAPE))
        return F.struct(
            F.concat(F.lit(TURN_START), role, F.lit("\n"), body, F.lit(TURN_END)).alias(
                "text"
            ),
            F.when(turn["role"].isin(list(trained_roles)), F.octet_length(body)).alias(
                "trained_bytes"
            ),
        )

    def concat_turns(rendered_turns: Column) -> Column:
        def build_loss_span(turn_end: Column, i: Column) -> Column:
            end = turn_end - len(TURN_END)
            size = rendered_turns[i]["trained_bytes"]
            return F.when(
                size.isNotNull(),
                F.struct((end - size).alias("start"), end.alias("end")),
            )

        turn_ends = prefix_sums(
            F.transform(rendered_turns, lambda turn: F.octet_length(turn["text"]))
        )
        loss_spans = F.array_compact(F.transform(turn_ends, build_loss_span))
        return F.struct(
            F.concat_ws("", rendered_turns["text"]).alias("text"),
            loss_spans.alias("loss_spans"),
        )

    return let(
        F.transform(
            turns,
            lambda turn: let(
                escape(turn["text"]), lambda body: render_turn(turn, body)
            ),
        ),
        concat_turns,
    )
