"""Conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` marks. Each quoted passage is hashed as a whole
after normalising and linked to the latest earlier message that wrote the same run of lines;
only passages that were edited are looked up line by line. The message that accounts for most
of the quoted text is the one replied to. Following these links gives whole conversations,
which are returned without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wardstat.llm.arrays import MULTIPLIERS, mix
from wardstat.llm.bands import band_of, band_starts
from wardstat.llm.components import components
from wardstat.llm.storage import stored

#: The quote marks at the start of a line, each with a space before and after it at most.
MARKS = r"^(?: ?>)+ ?"


def quote_level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    marks = F.regexp_extract(line, MARKS, 0)
    return (F.length(marks) - F.length(F.translate(marks, ">", ""))).cast("int")


def without_quotes(text: Column) -> Column:
    """The lines that a message adds itself, without empty lines around quotes."""
    own = F.filter(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: quote_level(line) == 0)
    return F.trim(F.array_join(own, "\n"), F.lit(" \n\t\r"))


#: A quoted run of lines. ``part`` numbers the passages of a message; WHOLE stands for all of a level's passages together.
#: ``head`` and ``tail`` hash its first and last ``span`` lines, the highest power of two that it has.
QUOTED = "message_id bigint, level int, part int, n int, size bigint, span int, head bigint, tail bigint"
WHOLE = -1

#: What two equal runs of lines have in common.
RUN = "xxhash64(n, head, tail)"

#: Lines from ``at`` on that a message wrote itself; ``run`` hashes ``span`` of them.
WRITTEN = "message_id bigint, at int, span int, run bigint"


def _hashed_lines(text: str, known: dict[str, tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(quote level, hash, characters) of each line with text; case and white space don't matter."""
    for raw in text.split("\n"):
        if raw not in known:
            marks = re.match(MARKS, raw)
            words = " ".join(raw[marks.end() if marks else 0 :].lower().split())
            code = int.from_bytes(blake2b(words.encode(), digest_size=8).digest(), "little", signed=True)
            known[raw] = (marks[0].count(">") if marks else 0, code, len(words))
        if known[raw][2]:
            yield known[raw]


def _runs(lines: list[int], longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(span, hash of that many lines from each line on) for the spans 1, 2, 4 ... up to ``longest``."""
    hashes, span = np.array(lines, np.int64).view(np.uint64), 1
    while span <= min(longest, len(lines)):
        yield span, hashes.view(np.int64)
        hashes = mix(hashes[:-span] * MULTIPLIERS[0] + hashes[span:] * MULTIPLIERS[1])
        span *= 2


def _quoted(messages: DataFrame, single: bool = False) -> DataFrame:
    """The quoted passages of each message, or with ``single`` their lines one by one."""

    def row(message: int, level: int, part: int, run: list[tuple[int, int]]) -> tuple[int, ...]:
        *_, (span, hashes) = _runs([code for code, _ in run], len(run))
        return message, level, part, len(run), sum(size for _, size in run), span, int(hashes[0]), int(hashes[-1])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, known = [], {}
            for message, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parts, before = [], 0
                for level, code, size in _hashed_lines(text or "", known):
                    if level and level != before:
                        parts.append((level, []))
                    if level:
                        parts[-1][1].append((code, size))
                    before = level
                levels = {}
                for part, (level, lines) in enumerate(parts):
                    levels.setdefault(level, []).append(lines)
                    for run in [[line] for line in lines] if single else [lines]:
                        out.append(row(message, level, part, run))
                for level, passages in levels.items():
                    if len(passages) > 1 and not single:
                        out.append(row(message, level, WHOLE, [line for lines in passages for line in lines]))
            names = ["message_id", "level", "part", "n", "size", "span", "head", "tail"]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(names), kinds)], names)

    return messages.mapInArrow(find, QUOTED).withColumn("line", F.expr(RUN))


def _written(messages: DataFrame, longest: int) -> DataFrame:
    """The runs of 1, 2, 4 ... lines that each message wrote itself, up to ``longest``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = {}
            for message, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = [code for level, code, _ in _hashed_lines(text or "", known) if not level]
                for span, hashes in _runs(own, longest):
                    count = len(hashes)
                    columns = [np.full(count, message, np.int64), np.arange(count, dtype=np.int32), np.full(count, span, np.int32), hashes]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["message_id", "at", "span", "run"])

    return messages.mapInArrow(find, WRITTEN)


def _sources(messages: DataFrame, quoted: DataFrame, starts: list[int]) -> DataFrame:
    """The quoted runs that an earlier message wrote, with the latest such message as ``source``.

    A run of any length is known by its first and its last lines, a power of two of them,
    which may overlap. So a message needs a few hashes per line however many lengths are
    quoted, and lengths are tried only where the first half and more of a passage was written.
    """
    longest = quoted.agg(F.max("span")).first()[0] or 0
    written = stored(_written(messages, longest), "written")
    begun = written.withColumnRenamed("run", "head").join(quoted.select("span", "head", "n").distinct(), ["span", "head"])
    single = begun.where("n = span").withColumn("tail", F.col("head"))
    ends = written.withColumnRenamed("run", "tail").where("span > 1")
    longer = begun.where("n > span").withColumn("at", F.expr("at + n - span")).join(ends, ["message_id", "span", "at"])
    runs = single.unionByName(longer).select("message_id", F.expr(RUN).alias("line")).distinct()
    return _latest_before(quoted.unionByName(runs.withColumn("level", F.lit(0)), allowMissingColumns=True), starts)


def _latest_before(lines: DataFrame, starts: list[int]) -> DataFrame:
    """For each quoted run of lines, the latest earlier message that wrote the same run.

    A run may be in a large part of all messages, so each one is looked up within a band
    of message ids, and what the bands before hold comes from one row per run and band.
    """
    lines = lines.withColumn("band", band_of(F.col("message_id"), starts))
    wrote = F.when(F.col("level") == 0, F.col("message_id"))
    here = Window.partitionBy("line", "band").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = lines.withColumn("source", F.max(wrote).over(here)).where("level > 0")
    ends = lines.where("level = 0").groupBy("line", "band").agg(F.max("message_id").alias("last"))
    bands = ends.unionByName(near.select("line", "band").distinct(), allowMissingColumns=True).groupBy("line", "band").agg(F.max("last").alias("last"))
    before = Window.partitionBy("line").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    carried = bands.select("line", "band", F.max("last").over(before).alias("carried"))
    return near.join(carried, ["line", "band"], "left").withColumn("source", F.coalesce("source", "carried")).where("source IS NOT NULL")


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` of every message whose quotes lead to an earlier message.

    The outermost quote level decides. A message that wrote all that is quoted there, in the
    same order, wins; else the one that wrote most characters of its passages, then the later
    one. Smaller ids count as earlier.
    """
    messages = messages.where("message_id IS NOT NULL").selectExpr("CAST(message_id AS bigint) AS message_id", "text")
    starts = band_starts(messages, "message_id") or [0]
    quoted = stored(_quoted(messages), "quoted")
    found = stored(_sources(messages, quoted, starts), "sources")
    # Passages that nobody wrote as they are, unless the level or one further out is settled.
    reached = found.groupBy("message_id").agg(F.min(F.struct("level", "part")).alias("top"))
    passage = ["message_id", "level", "part"]
    edited = quoted.where(f"part <> {WHOLE} AND n > 1").join(found, passage, "left_anti").join(reached, "message_id", "left")
    edited = stored(edited.where(f"top IS NULL OR level < top.level OR level = top.level AND top.part <> {WHOLE}").select(*passage).distinct(), "edited")
    if not edited.isEmpty():
        single = _quoted(messages.join(edited, "message_id", "left_semi"), single=True).join(edited, passage, "left_semi")
        found = found.unionByName(_sources(messages, stored(single, "lines"), starts))
    votes = found.groupBy("message_id", "level", (F.col("part") == WHOLE).alias("whole"), "source").agg(F.sum("size").alias("size"))
    best = F.max(F.struct((-F.col("level")).alias("outer"), "whole", "size", "source"))
    return votes.groupBy("message_id").agg(best.alias("best")).selectExpr("message_id", "best.source AS reply_to")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote.

    ``messages`` has ``message_id``, unique and ascending in time, ``role`` and ``text``.
    Returns one row per message: ``conversation_id`` (its smallest message_id), ``turn``
    (from 0, each message after the one it replies to), ``message_id``, ``reply_to`` (NULL
    for one that quotes nothing known), ``role`` and ``text`` without quotes. A NULL text is
    empty and a conversation of its own; rows without message_id are left out. Rows that
    repeat a message_id share its links.
    """
    replies = stored(link_replies(messages), "replies")
    roots = components(replies.selectExpr("message_id AS a", "reply_to AS b"))
    found = (
        messages.where("message_id IS NOT NULL").selectExpr("CAST(message_id AS bigint) AS message_id", "role", "text")
        .join(replies, "message_id", "left")
        .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
    )
    text = without_quotes(F.col("text"))
    found = found.select(F.coalesce("root", "message_id").alias("conversation_id"), "message_id", "reply_to", "role", text.alias("text"))
    order = Window.partitionBy("conversation_id").orderBy("message_id", "role", "text")
    return found.select("conversation_id", (F.row_number().over(order) - 1).cast("bigint").alias("turn"), "message_id", "reply_to", "role", "text")
