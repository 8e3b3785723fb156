r"""Format conversations for training using a losslessly parseable chat template.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi[/REPLY][ROLE]tool[TEXT]42[/TEXT]</s>

Text is escaped by doubling backslashes and inserting one after the first character of every control
string, so ``</s>`` becomes ``<\/s>``. This prevents message text from opening or closing a turn.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from tilewright.functions.columns import ColumnOrName, as_column

BEGIN, END = "<s>", "</s>"
# Opening and closing markers for each role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "[/REPLY]"),
}
# For any other role, the role name is written before the text.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
TEXT_END = "[/TEXT]"
_OPENINGS, _CLOSINGS = zip(*MARKERS.values())
CONTROL_STRINGS = (BEGIN, END, *_OPENINGS, *_CLOSINGS, ROLE, TEXT, TEXT_END)
TURNS_PER_SEGMENT = 1024


def _regex_alternation(strings: Sequence[str]) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"


_CONTROL_STARTS = [
    f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in CONTROL_STRINGS
]
_ESCAPE_PATTERN = "|".join([r"\\", *_CONTROL_STARTS])
_TURN_PATTERN = (
    f"(?s)(?:{_regex_alternation(_OPENINGS)}|{re.escape(ROLE)}(.*?){re.escape(TEXT)})"
    f"(.*?){_regex_alternation([*_CLOSINGS, TEXT_END])}"
)


def escape(text: ColumnOrName) -> Column:
    """Escape backslashes and control strings, treating null as empty. See :func:`unescape`."""
    return regexp_replace(coalesce(as_column(text), lit("")), _ESCAPE_PATTERN, r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, keys: Sequence[str], loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return one row per conversation with its ``keys``, ``formatted`` text and ``loss_mask``.

    ``turns`` must have the ``keys``, ``turn``, ``role`` and ``text`` columns; others are ignored.
    Rows are ordered by turn (nulls last), with ties broken by role and then text. A null role or
    text is treated as empty. The mask lists the zero-based ``start`` and the ``length``, in code
    points, of each text from ``loss_roles``, excluding its markers. Each conversation is collected
    into a single value; use :func:`format_segments` if that could be too large.
    """
    return _format(turns, keys, loss_roles, lit(BEGIN), lit(END))


def format_segments(
    paths: DataFrame,
    keys: Sequence[str],
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format conversations of any length, returning one row per ``turns_per_segment`` turns.

    ``turn`` must run from 0 to ``n_turns`` - 1, as it does along the paths of a reply tree. The
    output has the columns of :func:`format_conversations` plus a zero-based ``segment`` and
    ``n_segments``. Concatenating the segments in order gives the formatted conversation. Mask
    offsets are relative to the start of each segment.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be at least 1")
    segment_cols = {
        "segment": expr(f"turn div {turns_per_segment}"),
        "n_segments": expr(f"(n_turns - 1) div {turns_per_segment} + 1"),
    }
    begin = when(col("segment") == 0, BEGIN).otherwise("")
    end = when(col("segment") == col("n_segments") - 1, END).otherwise("")
    return _format(
        paths.withColumns(segment_cols), [*keys, *segment_cols], loss_roles, begin, end
    )


def _format(
    turns: DataFrame,
    keys: Sequence[str],
    loss_roles: Sequence[str],
    begin: Column,
    end: Column,
) -> DataFrame:
    """Format each key's turns between ``begin`` and ``end``, which must depend only on the key."""
    role = coalesce("role", lit(""))
    opening = concat(lit(ROLE), escape(role), lit(TEXT))
    closing = lit(TEXT_END)
    for name, markers in MARKERS.items():
        opening = when(role == name, markers[0]).otherwise(opening)
        closing = when(role == name, markers[1]).otherwise(closing)
    key = struct(struct(*keys).alias("given"), begin.alias("begin"), end.alias("end"))
    turn_parts = turns.select(
        key.alias("key"),
        "turn",
        role.alias("role"),
        opening.alias("opening"),
        escape("text").alias("body"),
        closing.alias("closing"),
    )
    window = Window.partitionBy("key").orderBy(asc_nulls_last("turn"), "role", "body")
    turn_text = concat("opening", "body", "closing")
    end_offset = F.sum(F.length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_span = struct(
        (
            F.length("key.begin") + end_offset - F.length("closing") - F.length("body")
        ).alias("start"),
        F.length("body").cast("bigint").alias("length"),
        col("role").isin(*loss_roles).alias("has_loss"),
        turn_text.alias("whole"),
    )
    grouped = turn_parts.select("key", turn_span.alias("placed")).groupBy("key")
    collected = grouped.agg(sort_array(collect_list("placed")).alias("turns"))
    formatted = concat("key.begin", array_join("turns.whole", ""), "key.end")
    mask = transform(
        F.filter("turns", lambda turn: turn["has_loss"]),
        lambda turn: turn.dropFields("has_loss", "whole"),
    )
    return collected.select(
        "key.given.*", formatted.alias("formatted"), mask.alias("loss_mask")
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(regexp_extract(turn, _TURN_PATTERN, 1))
        for name, (opening, _) in MARKERS.items():
            role = when(turn.startswith(opening), name).otherwise(role)
        text = unescape(regexp_extract(turn, _TURN_PATTERN, 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(regexp_extract_all(formatted, lit(_TURN_PATTERN), 0), parse_turn)


def extract_masked_texts(formatted: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        length = span["length"].cast("int")
        return unescape(as_column(formatted).substr(start + 1, length))

    return transform(mask, extract_span)
