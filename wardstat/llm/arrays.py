"""Word hashing over Arrow text columns, and packed exchanges of numpy records.

Texts are hashed straight from their UTF-8 buffers, a few megabytes at a time, so a
task's memory doesn't depend on how many rows a batch has. Records that must meet
by key travel as packed byte strings: Spark shuffles and spills one row per chunk
and bucket instead of one per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: White space that separates words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text that are hashed at once. One longer text makes a chunk of its own.
CHUNK_BYTES = 1_000_000

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Odd multipliers, one per position of a word in a shingle or seed.
MULTIPLIERS = _RNG.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[str, np.ndarray] = {}


def _power_table(base: np.uint64, size: int, name: str) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        factors = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[name] = np.multiply.accumulate(factors)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, offsets) of consecutive rows; NULL is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


class Words:
    """The words of a chunk of texts.

    ``hashes`` has one 64-bit hash per word, ``starts`` and ``ends`` the words' byte
    positions, and ``bounds`` the index of each text's first word, plus the end. ``space``
    flags the bytes that separate words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, space: np.ndarray = SPACE):
        word = ~space[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.empty_like(word)
        before[:1], before[1:] = False, word[:-1]
        self.starts = np.flatnonzero(word & (~before | edge[:-1]))
        after = np.empty_like(word)
        after[-1:], after[:-1] = False, word[1:]
        self.ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
        codes *= _power_table(_BASE, len(data), "up")
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes, out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * _power_table(_BASE_INVERSE, len(data) + 1, "down")[self.starts])

    def windows(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash every run of ``size`` consecutive words of one text.

        Returns (text index, first word, hash). With ``short``, a text of fewer words
        gives its whole word sequence as one run.
        """
        counts = np.diff(self.bounds)
        usable = np.maximum(counts - size + 1, 0)
        texts = np.repeat(np.arange(len(counts)), usable)
        first = np.arange(len(texts)) + np.repeat(self.bounds[:-1] - (np.cumsum(usable) - usable), usable)
        hashes = self.run_hashes(size)[first] if len(first) else np.empty(0, np.uint64)
        if short and (few := np.flatnonzero((counts > 0) & (counts < size))).size:
            padded = np.zeros((len(few), size), np.uint64)
            for k in range(size - 1):
                there = counts[few] > k
                padded[there, k] = self.hashes[self.bounds[few[there]] + k]
            own = mix((padded * MULTIPLIERS[:size]).sum(1, dtype=np.uint64) + np.uint64(1))
            texts, first, hashes = np.concatenate([texts, few]), np.concatenate([first, self.bounds[few]]), np.concatenate([hashes, own])
            order = np.argsort(texts, kind="stable")
            texts, first, hashes = texts[order], first[order], hashes[order]
        return texts, first, hashes

    def run_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, whatever text they belong to."""
        if len(self.hashes) < size:
            return np.empty(0, np.uint64)
        if size > 8:  # two overlapping halves determine the run
            half = (size + 1) // 2
            part = self.run_hashes(half)
            return mix(part[: len(self.hashes) - size + 1] * MULTIPLIERS[62] + part[size - half :] * MULTIPLIERS[63])
        n = len(self.hashes) - size + 1
        total = self.hashes[:n] * MULTIPLIERS[0]
        for k in range(1, size):
            total += self.hashes[k : k + n] * MULTIPLIERS[k]
        return mix(total)


PACKED = "bucket int, payload binary"


def pack(buckets: np.ndarray, records: np.ndarray, encode: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.RecordBatch:
    """One row per bucket with its records as bytes."""
    order = np.argsort(buckets, kind="stable")
    buckets, records = buckets[order], records[order]
    cuts, ends = runs_of(buckets)
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets[cuts], pa.int32()), pa.array([encode(records[a:b]) for a, b in zip(cuts, ends)], pa.binary())],
        ["bucket", "payload"],
    )


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array, first bytes of all values first, so that the zeros of small numbers lie together."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(payload: bytes, dtype: np.dtype | str) -> np.ndarray:
    """The array that :func:`squeeze` compressed."""
    count, width = int.from_bytes(payload[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(payload[8:], count * width, codec="zstd", asbytes=True), np.uint8)
    return planes.reshape(width, count).T.copy().view(dtype).ravel()


def unpack(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """All records of a task's packed rows."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for batch in batches for x in batch.column("payload") if x.is_valid]
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def unpack_keyed(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, record) for all records of a task's packed rows."""
    buckets, parts = [], []
    for batch in batches:
        for bucket, payload in zip(batch.column("bucket").to_pylist(), batch.column("payload")):
            parts.append(np.frombuffer(payload.as_buffer(), dtype))
            buckets.append(np.full(len(parts[-1]), bucket, np.int32))
    return (np.concatenate(buckets), np.concatenate(parts)) if parts else (np.empty(0, np.int32), np.empty(0, dtype))


def runs_of(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of each run of equal values."""
    if not len(sorted_values):
        return np.empty(0, int), np.empty(0, int)
    cuts = np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]])
    return cuts, np.r_[cuts[1:], len(sorted_values)]


def group_range(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key: (order, smallest value, largest value), the latter two of each entry's key."""
    order = np.argsort(keys)
    if not len(order):
        return order, values, values
    keys, values = keys[order], values[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    cuts, group = np.flatnonzero(new), np.cumsum(new) - 1
    return order, np.minimum.reduceat(values, cuts)[group], np.maximum.reduceat(values, cuts)[group]


def bucket_count(df: DataFrame) -> int:
    """Buckets for a packed exchange: several for each shuffle partition, so that they spread evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exchange(packed: DataFrame) -> DataFrame:
    """Bring the packed rows of each bucket into one task."""
    n = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(n, F.col("bucket"))
