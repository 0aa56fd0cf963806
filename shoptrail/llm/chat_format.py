"""Chat formatting with round-trip validation, implemented as column expressions.

With the default delimiters, the grammar is::

    chat = { "### " role ": " text "</turn>" newline }

where neither role nor text contains a delimiter, and the role does not contain ": ". Every turn is rendered,
parsed back and compared with its input. On a mismatch, it is rendered again at a higher escape level. This
leaves ordinary text, including backslashes, unchanged while preventing any text from injecting an extra turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.expressions import concat_in_order, let
from shoptrail.operators.skew import salted_join

_ROLE_END = ": "
_ROLE_END_ESCAPE = (_ROLE_END, r"\{colon}")
_ESCAPE_ESCAPE = ("\\{", r"\{escape}")


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """Renders and parses chats using configurable start and end delimiters for each turn."""

    turn_mark: str = "###"
    end_mark: str = "</turn>"

    def _mark_escapes(self) -> list[tuple[str, str]]:
        return [(self.turn_mark, r"\{turn}"), (self.end_mark, r"\{end}")]

    def unescape(self, content: Column) -> Column:
        """Restore the original role or text from its escaped form."""
        escapes = [_ESCAPE_ESCAPE, *self._mark_escapes(), _ROLE_END_ESCAPE]
        return _apply_replacements(
            content, ((escape, plain) for plain, escape in reversed(escapes))
        )

    def _parse_turn(self, segment: Column) -> Column:
        prefix = f"{self.turn_mark} "
        content = F.substr(segment, F.lit(len(prefix) + 1))
        role = F.substring_index(content, _ROLE_END, 1)
        text = F.substr(content, F.length(role) + len(_ROLE_END) + 1)
        has_delimiter = content.contains(self.turn_mark) | content.contains(
            self.end_mark
        )
        is_valid = (
            segment.startswith(prefix) & content.contains(_ROLE_END) & ~has_delimiter
        )
        return F.when(
            is_valid,
            F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def parse(self, chat: Column) -> Column:
        """Parse a rendered chat into an array of ``role, text`` structs, or null if it is malformed."""

        def parse_segments(segments: Column) -> Column:
            parsed = F.transform(
                F.slice(segments, 1, F.size(segments) - 1), self._parse_turn
            )
            validated = let(
                parsed,
                lambda turns: F.when(
                    F.forall(turns, lambda turn: turn.isNotNull()), turns
                ),
            )
            return F.when(F.element_at(segments, -1) == "", validated)

        return let(F.split(chat, re.escape(self.end_mark) + "\n"), parse_segments)

    def render_turn(self, role: Column, text: Column) -> Column:
        """Render a turn as a ``head, body, tail, level`` struct, using the lowest escape level that round-trips.

        Level 0 escapes nothing, level 1 escapes the delimiters, and level 2 also escapes anything that looks like
        an escape sequence. Delimiters that collide with the escape sequences themselves fail the job.
        """
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def keep_if_round_trips(turn: Column) -> Column:
            return F.when(
                self.parse(F.concat(turn["head"], turn["body"], turn["tail"]))
                == expected,
                turn,
            )

        attempts = []
        for level, escapes in enumerate(
            [[], self._mark_escapes(), [_ESCAPE_ESCAPE, *self._mark_escapes()]]
        ):
            escaped_role = _apply_replacements(
                role, [*escapes, _ROLE_END_ESCAPE] if escapes else []
            )
            turn = F.struct(
                F.concat(
                    F.lit(f"{self.turn_mark} "), escaped_role, F.lit(_ROLE_END)
                ).alias("head"),
                _apply_replacements(text, escapes).alias("body"),
                F.lit(f"{self.end_mark}\n").alias("tail"),
                F.lit(level).alias("level"),
            )
            attempts.append(let(turn, keep_if_round_trips))
        return F.coalesce(
            *attempts,
            F.raise_error(
                F.lit("no escaping makes a turn parse back with these marks")
            ),
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as chat transcripts.

    Returns ``conv_id, part, n_parts, text, loss_spans, n_turns, escaped_turns``. Conversations are split into
    parts of ``turns_per_part`` turn numbers, so no task has to hold a very large conversation; concatenating the
    parts in order gives the full text. ``loss_spans`` holds the zero-based ``start`` and the ``length`` of each
    rendered ``loss_role`` text, in code points within the part.

    A null role or text is treated as empty, and texts may have any length. Rows with a null ``conv_id`` form one
    conversation. Null turns sort last, ties are broken by role and text, and duplicate rows are all rendered.
    Empty input produces empty output, and other columns are ignored.
    """
    turn_number = F.col("turn").cast("long")
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    part = F.coalesce(F.floor(turn_number / turns_per_part), F.lit(2**63 - 1))
    # Wrap the join key in a struct to make the join null-safe.
    key = F.struct(F.struct("conv_id").alias("chat"), part.alias("part")).alias("key")
    rows = turns.select(
        key, turn_number.alias("turn"), role.alias("role"), text_or_empty()
    )
    parts = rows.select("key", "key.chat").distinct()
    part_counts = salted_join(
        parts,
        parts.groupBy("chat").agg(F.count("*").alias("n_parts")),
        ["chat"],
        spread_by="key",
    )

    rendered = F.concat("form.head", "form.body", "form.tail")
    turn_window = Window.partitionBy("key").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    end_offset = F.sum(F.length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    body_length = F.length("form.body").cast("long")
    span = F.struct(
        (F.col("end") - F.length("form.tail") - body_length).alias("start"),
        body_length.alias("length"),
    )
    return (
        rows.repartition("key")
        .withColumn("form", template.render_turn(F.col("role"), F.col("text")))
        .withColumn("end", end_offset)
        .groupBy("key")
        .agg(
            concat_in_order(rendered, "end").alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == loss_role, span))
            ).alias("loss_spans"),
            F.count("*").alias("n_turns"),
            F.count_if(F.col("form.level") > 0).alias("escaped_turns"),
        )
        .join(part_counts, "key")
        .select(
            "chat.conv_id",
            "key.part",
            "n_parts",
            "text",
            "loss_spans",
            "n_turns",
            "escaped_turns",
        )
    )
