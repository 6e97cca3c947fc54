"""Collocations: word sequences that stand together more often than their parts would by chance.

The words of a language are indexed in shards. A shard's index is the Burrows-Wheeler transform
of its word ids, sorted by as many following words as a phrase can have. Every phrase is an interval of
that order. A word before a phrase leads to the longer phrase's interval through the transform,
and the words behind it are the smaller intervals inside its own, so one step extends all
phrases of a shard at once, and a look at the enclosing interval tells whether the part without
the last word is frequent too. Counts of all shards are added up.

Before a length is listed with its words, the shards agree on which phrases can be frequent: they
add up counts by hash, and the frequent hashes come back as a filter of fixed size. The filter lets
some rare phrases through but never drops a frequent one, and exact sums decide at the end.

What the shards send each other is added up in each task first and travels sorted and compressed, so it
stays far smaller than the texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from wardstat.llm.arrays import PACKED, SPACE, Words, bucket_count, exchange, mix, pack, runs_of, squeeze, text_chunks, unsqueeze
from wardstat.llm.storage import stored

#: Bytes that end a piece; no phrase reaches across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"

#: Words and piece ends in a shard, about; bounds a task's memory.
SHARD_WORDS = 1_500_000

#: Counts of small shards that travel in the same rows.
SENT_TOGETHER = 2_000_000

#: Bytes of listed phrases that a task holds before it adds up equal ones, and sends them if over half is left.
LISTED_BYTES = 64_000_000

#: Lengths whose frequent phrases are filtered by hash before they are listed.
FILTERED = 3

#: Bits of a filter, which is all that is shared with every task.
FILTER_BITS = 1 << 26

#: Bits of a key within its bucket. Fewer make smaller steps between sorted keys, but let more rare phrases through.
KEY_BITS = 28

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, *BREAKS]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[*BREAKS]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_COUNT = np.dtype([("key", "<u4"), ("count", "<u4")])

#: ``words`` are joined by line ends, which no word has.
SHARDS = "lang string, shard string, n bigint, words string, bwt binary"

#: Counts of one language's phrases in one bucket: the phrases in order, joined by line ends, and their counts.
LISTED = "bucket int, lang string, phrases binary, counts binary"

#: One shard in each row group: tasks that read a file share it, and hold few shards at a time.
SHARD_FILES = {"parquet.block.row.count.limit": "1", "compression": "zstd"}


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Indices that sort 32-bit values and keep the order of equal ones, by two passes over 16 bits."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    if len(values) and values.max() > 0xFFFF:
        order = order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def transform(ids: np.ndarray, longest: int) -> np.ndarray:
    """The Burrows-Wheeler transform of a sequence that begins with 0, sorted by ``longest`` words from each place on."""
    order = np.arange(len(ids))
    for k in reversed(range(longest)):
        order = order[_stable_order(np.roll(ids, -k)[order])]
    return ids[order - 1]


class _Shard:
    """Word hashes of one language, collected until they are worth an index. A 0 stands between pieces."""

    def __init__(self):
        self.hashes, self.known, self.texts, self.size = [np.zeros(1, np.uint64)], [], [], 1

    def add(self, data: np.ndarray, offsets: np.ndarray) -> None:
        words = Words(data, offsets, fold_case=True, space=_SEPARATOR)
        if not len(words.hashes):
            return
        breaks = np.r_[0, np.cumsum(_BREAK[data])]
        ends = np.ones(len(words.hashes), bool)
        ends[:-1] = breaks[words.starts[1:]] > breaks[words.ends[:-1]]
        ends[words.bounds[1:][words.bounds[1:] > 0] - 1] = True
        hashes = np.zeros(len(ends) + ends.sum(), np.uint64)
        hashes[np.arange(len(ends)) + np.cumsum(ends) - ends] = words.hashes | np.uint64(1)
        known, first = np.unique(words.hashes | np.uint64(1), return_index=True)
        raw = data.tobytes()
        self.texts.append(pa.array([raw[a:b].lower() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], pa.binary()))
        self.known.append(known)
        self.hashes.append(hashes)
        self.size += len(hashes)

    def index(self, lang: str, longest: int) -> pa.RecordBatch:
        known, first = np.unique(np.concatenate(self.known), return_index=True)
        texts = pa.chunked_array(self.texts).take(pa.array(first)).combine_chunks().cast(pa.string())
        hashes = np.concatenate(self.hashes)
        ids = np.where(hashes > 0, np.searchsorted(known, hashes) + 1, 0).astype(np.uint32)
        words = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
        columns = [pa.array([lang]), pa.array([uuid.uuid4().hex]), pa.array([int((ids > 0).sum())]), words, pa.array([transform(ids, longest).astype("<u4").tobytes()])]
        return pa.RecordBatch.from_arrays(columns, ["lang", "shard", "n", "words", "bwt"])


def index_shards(documents: DataFrame, longest: int, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Index all texts where they are read; each row is one shard of one language."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, _Shard] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                for _, _, data, offsets in text_chunks(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    shards.setdefault(lang, _Shard()).add(data, offsets)
                    if sum(shard.size for shard in shards.values()) >= shard_words:
                        largest = max(shards, key=lambda name: shards[name].size)
                        yield shards.pop(largest).index(largest, longest)
        for lang, shard in shards.items():
            if shard.known:
                yield shard.index(lang, longest)

    source = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return source.mapInArrow(build, SHARDS)


class Filter:
    """Bits of the phrase hashes that can be frequent."""

    def __init__(self, buckets: int, bits: np.ndarray):
        self.buckets, self.bits = buckets, bits

    @staticmethod
    def places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """(bucket, key of ``KEY_BITS`` bits) of each hash."""
        return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), hashes.astype(np.uint32) >> np.uint32(32 - KEY_BITS)

    @staticmethod
    def width(buckets: int) -> int:
        """Bits of one bucket, a power of two."""
        return 1 << max(3, (FILTER_BITS // buckets).bit_length() - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bucket, key = self.places(hashes, self.buckets)
        width = self.width(self.buckets)
        place = bucket * width + (key.astype(np.int64) * width >> KEY_BITS)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


class Phrases:
    """All phrases of one length in a shard, as intervals of its order."""

    def __init__(self, lang: str, words: pa.Array, bwt: np.ndarray):
        self.bwt, self.words = bwt, words
        # A word's hash must be the same in every shard.
        self.codes = np.r_[np.uint64(0), _text_hashes(words, lang)]
        self.order = _stable_order(bwt)
        self.interval = np.zeros(len(bwt), np.int32)
        self.hashes, self.columns = np.zeros(1, np.uint64), []
        self.counts = np.array([len(bwt)])

    def extend(self, known: Filter | None) -> None:
        """Put each word that occurs there before each phrase; keep what has frequent parts and passes the filter."""
        inner = self.interval[self.order]
        word = self.bwt[self.order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (inner[1:] != inner[:-1])
        starts = np.flatnonzero(new)
        first, rest = word[starts], inner[starts]
        # The interval around a new phrase's own is the phrase without its last word.
        kept = np.flatnonzero((first > 0) & (rest >= 0) & (self.interval[starts] >= 0))
        hashes = mix(self.codes[first[kept]] + self.hashes[rest[kept]] * _ODD)
        if known is not None:
            passed = known.has(hashes)
            kept, hashes = kept[passed], hashes[passed]
        sizes, number = np.diff(np.r_[starts, len(word)]), np.full(len(starts), -1, np.int32)
        number[kept] = np.arange(len(kept))
        self.interval = np.repeat(number, sizes)
        self.columns = [first[kept], *(column[rest[kept]] for column in self.columns)]
        self.hashes, self.counts = hashes, sizes[kept]

    def texts(self, some: np.ndarray) -> pa.Array:
        """The phrases' words, joined by one space."""
        columns = [self.words.take(pa.array(column[some].astype(np.int64) - 1)) for column in self.columns]
        return pc.binary_join_element_wise(*columns, " ") if len(columns) > 1 else columns[0]


def _text_hashes(words: pa.Array, lang: str) -> np.ndarray:
    """A hash of each word and the language."""
    found = [np.empty(0, np.uint64)]
    salt = np.array([int.from_bytes(lang.encode()[:8].ljust(8), "little")], np.uint64)
    for _, _, data, offsets in text_chunks(words):
        found.append(Words(data, offsets, space=np.zeros(256, bool)).hashes)
    return mix(np.concatenate(found) + salt * _ODD)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    for batch in batches:
        for row in range(batch.num_rows):
            lang = batch.column("lang")[row].as_py()
            words = pc.split_pattern(batch.column("words").slice(row, 1), "\n").values
            yield lang, Phrases(lang, words, np.frombuffer(batch.column("bwt")[row].as_buffer(), "<u4"))


def _summed(places: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys, so that each leaves a task once."""
    keys = places.astype(np.uint64) << np.uint64(32) | records["key"]
    order = np.argsort(keys)
    starts, _ = runs_of(keys[order])
    if not len(starts):
        return places, records
    sums = np.empty(len(starts), _COUNT)
    sums["key"] = records["key"][order[starts]]
    sums["count"] = np.add.reduceat(records["count"][order], starts)
    return places[order[starts]], sums


def _steps(records: np.ndarray) -> bytes:
    """Compress the records of one bucket, which have ascending keys, as steps from key to key."""
    steps = records.copy()
    steps["key"][1:] -= records["key"][:-1]
    return squeeze(steps)


def _records(payload: bytes) -> np.ndarray:
    """The records that :func:`_steps` compressed."""
    records = unsqueeze(payload, _COUNT)
    records["key"] = np.cumsum(records["key"], dtype=np.uint32)
    return records


def _frequent(shards: DataFrame, filters: list, least: int, buckets: int) -> Filter:
    """The filter of the next length: phrases whose hash has a high enough sum over all shards."""
    width = Filter.width(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, parts = [], []
        for _, phrases in _opened(batches):
            for known in [*(f.value for f in filters), None]:
                phrases.extend(known)
            bucket, key = Filter.places(phrases.hashes, buckets)
            records = np.empty(len(key), _COUNT)
            records["key"], records["count"] = key, phrases.counts
            places.append(bucket.astype(np.int32))
            parts.append(records)
            del phrases  # before the next shard is opened
            if sum(map(len, parts)) >= SENT_TOGETHER:
                yield pack(*_summed(np.concatenate(places), np.concatenate(parts)), _steps)
                places, parts = [], []
        if parts:
            yield pack(*_summed(np.concatenate(places), np.concatenate(parts)), _steps)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, payload in zip(batch.column("bucket").to_pylist(), batch.column("payload").to_pylist()):
                parts.setdefault(bucket, []).append(payload)
        for bucket in [*parts]:
            records = np.concatenate([_records(payload) for payload in parts.pop(bucket)])
            records = records[np.argsort(records["key"])]
            starts, _ = runs_of(records["key"])
            if not len(starts):
                continue
            sums = np.add.reduceat(records["count"].astype(np.int64), starts)
            flags = np.zeros(width, bool)
            flags[records["key"][starts[sums >= least]].astype(np.int64) * width >> KEY_BITS] = True
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([np.packbits(flags, bitorder="little").tobytes()])], ["bucket", "payload"])

    bits = np.zeros(buckets * width // 8, np.uint8)
    for row in exchange(shards.mapInArrow(count, PACKED)).mapInArrow(add, PACKED).toLocalIterator():
        bits[row.bucket * width // 8 : (row.bucket + 1) * width // 8] = np.frombuffer(row.payload, np.uint8)
    return Filter(buckets, bits)


def _added_up(parts: list[pa.Table], keys: list[str]) -> pa.Table:
    """One row for equal ``keys`` with the sum of their counts ``a``."""
    summed = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([("a", "sum")])
    return summed.select([*keys, "a_sum"]).rename_columns([*keys, "a"])


def _listing(lang: str, parts: list[pa.Table]) -> pa.RecordBatch:
    """The phrases of one language, each once, as one row for each bucket."""
    found = _added_up(parts, ["bucket", "phrase"]).sort_by([("bucket", "ascending"), ("phrase", "ascending")]).combine_chunks()
    buckets, counts = found["bucket"].to_numpy(), found["a"].to_numpy()
    starts, ends = runs_of(buckets)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(found)], pa.int32()), found["phrase"].combine_chunks())
    texts = [squeeze(np.frombuffer(text.as_buffer(), np.uint8)) for text in pc.binary_join(lists, "\n")]
    columns = [pa.array(buckets[starts]), pa.array([lang] * len(starts), pa.string()), pa.array(texts, pa.binary())]
    return pa.RecordBatch.from_arrays([*columns, pa.array([squeeze(counts[a:b]) for a, b in zip(starts, ends)], pa.binary())], ["bucket", "lang", "phrases", "counts"])


def _listed(texts: bytes, counts: bytes) -> pa.Table:
    """The phrases and counts of one row of :func:`_listing`."""
    joined = pa.array([unsqueeze(texts, np.uint8).tobytes()], pa.binary()).cast(pa.string())
    return pa.table({"phrase": pc.split_pattern(joined, "\n").values, "a": unsqueeze(counts, np.int64)})


def count_phrases(shards: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``a`` (its count) of all phrases of 1 to ``longest`` words that occur ``least`` times or more."""
    context, filters = shards.sparkSession.sparkContext, []
    buckets = 1 << bucket_count(shards).bit_length() - 1
    for _ in range(min(FILTERED, longest)):
        filters.append(context.broadcast(_frequent(shards, filters, least, buckets)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[pa.Table]] = {}
        size_of = lambda: sum(part.nbytes for found in parts.values() for part in found)
        for lang, phrases in _opened(batches):
            for size in range(1, longest + 1):
                phrases.extend(filters[size - 1].value if size <= len(filters) else None)
                bucket = Filter.places(phrases.hashes, buckets)[0].astype(np.int32)
                for start in range(0, len(bucket), 100_000):
                    some = np.arange(start, min(start + 100_000, len(bucket)))
                    parts.setdefault(lang, []).append(pa.table({"bucket": bucket[some], "phrase": phrases.texts(some), "a": phrases.counts[some]}))
                    if size_of() >= LISTED_BYTES:
                        parts = {name: [_added_up(found, ["bucket", "phrase"])] for name, found in parts.items()}
                        if size_of() >= LISTED_BYTES // 2:
                            yield from (_listing(*item) for item in parts.items())
                            parts = {}
            del phrases  # before the next shard is opened
        yield from (_listing(*item) for item in parts.items())

    def add(rows: pa.Table) -> pa.Table:
        parts, most = [], SENT_TOGETHER
        for texts, counts in zip(rows["phrases"].to_pylist(), rows["counts"].to_pylist()):
            parts.append(_listed(texts, counts))
            if sum(map(len, parts)) >= most:
                parts = [_added_up(parts, ["phrase"])]
                most = max(SENT_TOGETHER, 2 * len(parts[0]))
        found = _added_up(parts, ["phrase"])
        found = found.filter(pc.greater_equal(found["a"], least))
        size = pc.add(pc.count_substring(found["phrase"], " "), 1).cast(pa.int32())
        return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(found), pa.string()), "phrase": found["phrase"], "size": size, "a": found["a"]})

    return shards.mapInArrow(listed, LISTED).groupBy("bucket", "lang").applyInArrow(add, "lang string, phrase string, size int, a bigint")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of each language.

    ``documents`` has ``lang`` (NULL counts as ``und``) and ``text``; NULL and empty texts have no words, and
    repeated rows count each time. A-Z are lower-cased, and phrases don't reach across line ends or
    ``.,;:!?``. A phrase must occur ``least`` times. Its score compares its count ``a`` with those of its two
    parts, ``l`` and ``r``, among all ``n`` words: the floor of 1000 * a * n / (l * r), for the cut where that
    is lowest, the first such one. Phrases that only occur inside one longer phrase are left out. Returns
    ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the first ``most``
    phrases, by score, count and text. An empty table gives no row.
    """
    shards = stored(index_shards(documents, longest), "word-shards", **SHARD_FILES)
    counts = stored(count_phrases(shards, longest, least), "phrases")
    totals = shards.groupBy("lang").agg(F.sum("n").alias("n"))
    longer = counts.where("size > 2").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    inside = longer.select("lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), "a")
    # A phrase has its full count inside a longer one only if it has in one with one word more.
    candidates = counts.where("size > 1").join(inside.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = candidates.withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    left, right = counts.selectExpr("lang", "phrase AS left", "a AS l"), counts.selectExpr("lang", "phrase AS right", "a AS r")
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    score = F.expr("(CAST(1000 AS decimal(4,0)) * CAST(a * CAST(n AS decimal(19,0)) AS decimal(34,0))) div CAST(CAST(l AS decimal(19,0)) * r AS decimal(38,0))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
