"""Line deduplication against a levelled index of line hashes.

The index holds sorted runs of (line hash, first document). Each new batch of documents
is merge-joined with the runs: lines that the runs know are dropped, and the batch's own
new lines become a run. When a level has ``fanout`` runs, they are merged into one run of
the next level, so a batch meets a number of runs that grows with the logarithm of the
batches, and every key stays in exactly one live run.
"""

from __future__ import annotations

import string
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.llm.storage import stored
from wardstat.session import shared_root

#: White space stripped from both ends of a line.
LINE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(LINE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineIndex:
    """Hashes of the lines seen so far, in bucketed and sorted tables on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None, fanout: int = 4, min_length: int = 10):
        self.spark, self.fanout, self.min_length = spark, fanout, min_length
        self.name = f"line_runs_{uuid.uuid4().hex[:12]}"
        self.root = f"{(root or shared_root(spark)).rstrip('/')}/{self.name}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, list[str]] = defaultdict(list)
        self._written = 0

    def _write_run(self, level: int, keys: DataFrame) -> None:
        name = f"{self.name}_{self._written}"
        self._written += 1
        (keys.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.root}/{name}").saveAsTable(name))
        self.levels[level].append(name)

    def runs(self) -> list[DataFrame]:
        """The live runs, largest level first."""
        return [self.spark.table(name) for level in sorted(self.levels, reverse=True) for name in self.levels[level]]

    def _keyed_lines(self, documents: DataFrame) -> DataFrame:
        lines = documents.select("doc_id", "_text", F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
        keyed = lines.select("doc_id", "_text", "line_no", line_key(F.col("line")).alias("key")).where(F.length("key") >= self.min_length)
        return keyed.select("doc_id", "_text", "line_no", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"))

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return its documents without the lines known from a smaller doc_id.

        A batch must not hold a smaller doc_id than the batches before it. Returns the
        batch's rows with the kept lines as ``text``, ``n_lines`` before dropping and
        ``n_dropped``; columns of the latter two names are replaced. Lines shorter than ``min_length`` code points after trimming always
        stay, as do repeats within one document. Rows that share a doc_id count as one
        document and keep their own lines; a row without doc_id keeps all its lines
        and drops none elsewhere.
        """
        documents = documents.drop("n_lines", "n_dropped").withColumn("_text", F.xxhash64("text"))
        lines = stored(self._keyed_lines(documents.where("doc_id IS NOT NULL")), "lines")
        new = lines.groupBy(*KEY).agg(F.min("doc_id").alias("first_doc"))
        for run in self.runs():
            new = new.join(run.hint("merge"), KEY, "left_anti")
        self._write_run(0, new)
        dropped = None
        for run in self.runs():
            known = lines.join(run.hint("merge"), KEY).where("first_doc < doc_id").select("doc_id", "_text", "line_no")
            dropped = known if dropped is None else dropped.unionAll(known)
        self._compact()
        by_document = dropped.groupBy("doc_id", "_text").agg(F.collect_set("line_no").alias("_dropped"))
        split = documents.withColumn("_lines", lines_of(F.col("text"))).drop("text")
        return self._without(split.join(by_document, ["doc_id", "_text"], "left"), documents.columns)

    @staticmethod
    def _without(documents: DataFrame, columns: list[str]) -> DataFrame:
        """Drop the lines numbered in ``_dropped`` from ``_lines``."""
        count = F.size("_lines")
        numbers = F.array_except(F.sequence(F.lit(0), count - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
        kept = F.transform(numbers, lambda i: F.get(F.col("_lines"), i))
        return documents.select(
            *(F.array_join(kept, "\n").alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in columns if c != "_text"),
            count.cast("long").alias("n_lines"),
            (count - F.size(numbers)).cast("long").alias("n_dropped"),
        )

    def _compact(self) -> None:
        """Merge full levels upwards. Merged runs stay on disk, since results already returned may read them."""
        for level in range(len(self.levels) + 1):
            if len(self.levels[level]) >= self.fanout:
                names, self.levels[level] = self.levels[level], []
                merged = self.spark.table(names[0])
                for name in names[1:]:
                    merged = merged.unionAll(self.spark.table(name))
                self._write_run(level + 1, merged)


def drop_repeated_lines(documents: DataFrame, batches: int = 4, min_length: int = 10, root: str | None = None) -> DataFrame:
    """Feed a whole table to a fresh :class:`LineIndex` in ``batches`` ranges of ascending doc_id.

    The result is the same for any number of batches; see :meth:`LineIndex.add` for the
    columns and the odd cases. An empty table gives an empty result.
    """
    index = LineIndex(documents.sparkSession, root, min_length=min_length)
    shares = [k / batches for k in range(1, batches)]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else None
    cuts = sorted({*(cuts or [])})
    result = None
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = documents  # the first range also has the rows without doc_id
        if low is not None:
            part = part.where(F.col("doc_id") > low)
        if high is not None:
            part = part.where(F.col("doc_id") <= high) if low is not None else part.where((F.col("doc_id") <= high) | F.col("doc_id").isNull())
        cleaned = index.add(part)
        result = cleaned if result is None else result.unionAll(cleaned)
    return result
