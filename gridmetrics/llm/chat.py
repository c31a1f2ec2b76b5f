"""Conversations as training text: marked turns, escaped texts, and which parts the model learns from.

A template declares the text around each role's turns, whether each part counts
for the loss, and which role may follow which.  Conversations stream through
tasks turn by turn, so one of any length needs little memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for the turn's own text, and for its role, among the parts of a turn.
TEXT, ROLE = "text", "role"
#: Turns of any other role, null included.
OTHER = "*"


@dataclass(frozen=True)
class Template:
    """Parts of each role's turns as (text, counts for the loss), and the states that turns lead through.

    A part is TEXT, ROLE or a control string.  Control strings may not hold their
    first or last character anywhere else, so none can arise where a text and a
    control string meet.
    """

    turns: dict[str, tuple[tuple[str, bool], ...]]
    order: dict[str, dict[str, str]]
    start: str
    ends: frozenset[str]

    def __post_init__(self):
        first, last = {c[0] for c in self.controls}, {c[-1] for c in self.controls}
        if any(first & set(c[1:]) or last & set(c[:-1]) for c in self.controls) or "\\" in "".join(self.controls):
            raise ValueError("a control string holds a backslash or another one's first or last character")
        openings = [parts[0][0] for parts in self.turns.values()]
        if len(set(openings)) < len(openings) or {TEXT, ROLE} & set(openings):
            raise ValueError("each role's turns must begin with a control string of their own")

    @cached_property
    def controls(self) -> list[str]:
        return sorted({part for parts in self.turns.values() for part, _ in parts} - {TEXT, ROLE})

    @cached_property
    def _controls(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    @cached_property
    def _plain(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in self.controls))

    def escape(self, text: str) -> str:
        """`text` without control strings: each gets a backslash after its first character, or one more."""
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """The text that `escape` was given."""
        return self._escaped.sub(lambda m: m[0][0], text)

    def segments(self, role: str | None, text: str | None) -> Iterator[tuple[str, bool]]:
        """A turn's parts filled in, each with its loss flag."""
        filled = {TEXT: text or "", ROLE: role or ""}
        for part, learned in self.turns.get(role, self.turns[OTHER]):
            yield (self.escape(filled[part]) if part in filled else part), learned

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        role, parts = next((r, p) for r, p in self.turns.items() if turn.startswith(p[0][0]))
        values = [self.unescape(v) for v in self._controls.split(turn)[1:-1]]
        held = dict(zip((p for p, _ in parts if p in (TEXT, ROLE)), values))
        return held.get(ROLE, role), held[TEXT]


def _turn(opening: str, closing: str, learned: bool = False) -> tuple[tuple[str, bool], ...]:
    return (opening, False), (TEXT, learned), (closing, False)


#: Optional instructions, then questions and answers in turn; answers are learned.
INSTRUCT = Template(
    turns={"system": _turn("[SYS]", "[/SYS]"), "user": _turn("[INST]", "[/INST]"), "assistant": _turn("<s>", "</s>", True),
           OTHER: (("[TURN]", False), (ROLE, False), ("[:]", False), (TEXT, False), ("[/TURN]", False))},
    order={"start": {"system": "instructed", "user": "asked"}, "instructed": {"user": "asked"},
           "asked": {"assistant": "answered"}, "answered": {"user": "asked"}},
    start="start", ends=frozenset({"answered"}))

SEGMENTS = "conv_id long, turn_no long, segment int, text string, loss boolean, state string"


def formatted(conversations: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Segments (conv_id, turn_no, segment, text, loss, state) of all conversations, in order within each partition.

    Joined, a conversation's segments are its training text.  `state` is where the
    template's order stands after the turn; it is null from the first turn on that
    may not follow the one before.  Turns out of order are formatted all the same,
    for the reader to keep or drop.  Rows are taken by turn, equal turns by role and
    text; rows with a null conv_id are one conversation, null texts are empty.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, turn_no, state = object(), 0, None
        for b in batches:
            out: list[tuple] = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in b.columns)):
                if conv_id != conv:
                    conv, turn_no, state = conv_id, 0, template.start
                state = template.order.get(state, {}).get(role)
                out += ((conv, turn_no, i, t, loss, state) for i, (t, loss) in enumerate(template.segments(role, text)))
                turn_no += 1
            yield _batch(out, SEGMENTS)

    rows = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    # Only the segments leave the sorted partitions: a long conversation is never one row or one group in memory.
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(apply, SEGMENTS))


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, _ARROW[t]) for c, t in zip(columns, types)], list(names))


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


def read_back(segments: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """What each conversation's training text says: turns, text under the loss mask, length, and whether order held.

    `segments` come as `formatted` returns them.  Roles and texts are read from the
    formatted text itself.
    """
    def finished(conv, n, turns, chars, learned, size, state) -> tuple:
        return conv, n, turns.hexdigest(), chars, learned.hexdigest(), size, state in template.ends

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, at = None, [], None
        for b in batches:
            out = []
            for conv, turn_no, _, text, loss, state in zip(*(c.to_pylist() for c in b.columns)):
                if at is not None and at != (conv, turn_no):
                    close(now, parts)
                    parts = []
                if now is None or now[0] != conv:
                    if now is not None:
                        out.append(finished(*now))
                    now = [conv, 0, sha256(), 0, sha256(), 0, None]
                at = conv, turn_no
                parts.append(text)
                now[5] += len(text)
                now[6] = state
                if loss:
                    plain = template.unescape(text)
                    now[3] += len(plain)
                    now[4].update(plain.encode())
            yield _batch(out, DIGESTS)
        if now is not None:
            close(now, parts)
            yield _batch([finished(*now)], DIGESTS)

    def close(now: list, parts: list[str]) -> None:
        role, text = template.read("".join(parts))
        now[1] += 1
        now[2].update(f"{role}\n{text}\n".encode())

    return segments.mapInArrow(apply, DIGESTS)
