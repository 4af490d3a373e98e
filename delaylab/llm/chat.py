"""Conversations as training text: marked turns, in pieces that say whether a model learns them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.bytetext import bound_batches
from delaylab.session import ensure_checkpoint_dir

_SEGMENTS = "array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class Template:
    """How turns are written, and in which order they may come.

    ``turns`` has the marks before and after the text of each role; ``other`` those of roles that
    it doesn't name: before the role's name, between name and text, and after the text.
    ``follows`` has the roles that may follow a role, and under None those that may come first.
    Texts of the roles in ``learnt`` count for the loss.

    A mark begins with a character that it doesn't hold again and that begins all marks. So marks
    and pieces of text can't make up a new mark where they meet.
    """

    start: str
    turns: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    follows: Mapping[str | None, frozenset[str]]
    learnt: frozenset[str]
    escape: str = "\\"

    @cached_property
    def marks(self) -> list[str]:
        """All marks, without the spaces around them."""
        found = {x.strip() for x in (self.start, *self.other, *(mark for pair in self.turns.values() for mark in pair))} - {""}
        first = {x[0] for x in found}
        if len(first) > 1 or any(x.count(x[0]) > 1 or x[1:2] in ("", self.escape) for x in found):
            raise ValueError("all marks need the same first character, once, and at least one more character")
        return sorted(found)

    @cached_property
    def _inside(self) -> re.Pattern:
        """A mark, its first character followed by any number of escapes."""
        rests = "|".join(re.escape(x[1:]) for x in self.marks)
        return re.compile(f"({re.escape(self.marks[0][0])})({re.escape(self.escape)}*)(?={rests})")

    def escaped(self, text: str) -> str:
        """``text`` without marks: each gets an escape behind its first character, one more if it has some."""
        return self._inside.sub(lambda x: x[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return self._inside.sub(lambda x: x[1] + x[2][len(self.escape) :], text)

    def problem(self, before: str | None, role: str) -> str | None:
        """What is wrong with a turn of ``role`` after one of ``before`` (None: at the start), if anything."""
        if role not in self.turns:
            return "unknown role"
        if before is None or before in self.turns:
            return None if role in self.follows.get(before, ()) else "out of turn"
        return None  # after an unknown role, any known one may go on

    def segments(self, role: str, text: str, first: bool) -> list[dict]:
        """A turn in pieces of text, each with whether it counts for the loss."""
        if role in self.turns:
            begin, end = self.turns[role]
        else:
            begin, end = self.other[0] + self.escaped(role) + self.other[1], self.other[2]
        pieces = [(self.start * first + begin, False), (self.escaped(text), role in self.learnt), (end, False)]
        return [{"text": piece, "loss": loss} for piece, loss in pieces]

    def turn(self, segments: list[dict]) -> tuple[str, str]:
        """Role and text of a turn from its pieces."""
        begin = segments[0]["text"].removeprefix(self.start)
        for role, marks in self.turns.items():
            if marks[0] == begin:
                return role, self.unescaped(segments[1]["text"])
        name = begin[len(self.other[0]) : len(begin) - len(self.other[1])]
        return self.unescaped(name), self.unescaped(segments[1]["text"])


#: Turns between bracketed marks; the system speaks first if at all, then user and assistant take turns.
BRACKETS = Template(
    start="[BOS]",
    turns={"system": ("[SYSTEM] ", " [/SYSTEM]"), "user": ("[INST] ", " [/INST]"), "assistant": ("[ANSWER] ", "[EOS]")},
    other=("[ROLE] ", " [SAYS] ", "[EOS]"),
    follows={
        None: frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
    learnt=frozenset({"assistant"}),
)


def format_conversations(conversations: DataFrame, template: Template = BRACKETS) -> DataFrame:
    """Each turn in marked pieces, and what is wrong with its place in the conversation.

    Takes a row for each turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``position`` (ascends within a conversation), ``segments`` and
    ``problem`` (null, "out of turn" or "unknown role"). No row is dropped, so callers choose what
    to do with conversations that have problems. A null role or text counts as empty. Turns come in
    ascending order, null first, and rows of the same turn by role and text (its first 100 characters, then a hash).
    Rows without ``conv_id`` make up one conversation.

    A machine whose state is the last turn's role judges the turns. Turns are dealt out by ranges, so
    a conversation can be longer than a task can take: each task begins in the state in which the
    one before it ends, which takes one row for each task.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    order = ["conv_id", "turn", "role", "beginning", "hash"]
    turns = conversations.select("conv_id", "turn", text("role"), text("text"))
    turns = turns.withColumns({"beginning": F.substring("text", 1, 100), "hash": F.xxhash64("text")})
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")
    turns = turns.checkpoint()  # ranges are drawn from a sample: tasks must not see others when they run again

    placed = turns.select("conv_id", "role", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place"))
    last = placed.groupBy("task").agg(F.max_by(F.struct("conv_id", "role"), "place").alias("last"))
    ends = {x["task"]: x["last"] for x in last.collect()}
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, segments {_SEGMENTS}, problem string"

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        end = ends.get(max((x for x in ends if x < task), default=None))
        before, position = (tuple(end) if end else None), task << 33
        for batch in batches:
            segments, problems = [], []
            ids, roles = batch["conv_id"].to_pylist(), batch["role"].to_pylist()
            for conv_id, role, text in zip(ids, roles, batch["text"].to_pylist(), strict=True):
                first = before is None or before[0] != conv_id
                segments.append(template.segments(role, text, first))
                problems.append(template.problem(None if first else before[1], role))
                before = conv_id, role
            positions = pa.array(range(position, position + len(ids)), pa.int64())
            position += len(ids)
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], positions, pa.array(segments, kind), pa.array(problems, pa.string())],
                ["conv_id", "position", "segments", "problem"],
            )

    return turns.mapInArrow(formatted, schema)
