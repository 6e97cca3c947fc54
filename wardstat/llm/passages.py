"""Removing passages that an earlier document already has, by seed and extend.

Seeds are winnowed anchors: of the short word runs in every window, the one with the
smallest hash. Equal windows choose equal anchors, so only windows around an anchor that
two documents share can repeat. From those anchors the match is extended to both sides,
as far as whole windows agree; the windows' union is the maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.arrays import PACKED, Words, bucket_count, exchange, group_range, mix, pack, runs_of, text_chunks, unpack

#: Words in a seed.
SEED_WORDS = 10

_ENTRY = np.dtype([("key", "<u8"), ("doc", "<i8")])


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, window hash, anchor hash) of every window."""
    texts, first, hashes = words.windows(size)
    if not len(first):
        return texts, first, hashes, hashes
    seed = min(SEED_WORDS, size)
    smallest, width, span = words.run_hashes(seed), 1, size - seed + 1
    while width < span:  # minimum over ever wider stretches of seeds
        step = min(width, span - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return texts, first, hashes, smallest[first]


def _entries(keys: np.ndarray, docs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """(key, document) pairs, packed by key."""
    entries = np.empty(len(keys), _ENTRY)
    entries["key"], entries["doc"] = keys, docs
    return pack((entries["key"] % np.uint64(buckets)).astype(np.int32), entries)


def _answer(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    """(key, document) pairs, packed by document."""
    return pack((mix(entries["doc"].view(np.uint64)) % np.uint64(buckets)).astype(np.int32), entries)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all its keys."""
    entries = unpack(batches, _ENTRY)
    entries = entries[np.argsort(entries["doc"], kind="stable")]
    docs, keys = np.ascontiguousarray(entries["doc"]), np.ascontiguousarray(entries["key"])
    starts, ends = runs_of(docs)
    for k in range(0, len(starts), 5_000):
        a, b = starts[k : k + 5_000], ends[k : k + 5_000]
        yield pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array([keys[i:j].tobytes() for i, j in zip(a, b)], pa.binary())], ["doc_id", "keys"])


def _listed(lists: pa.Array, row: int) -> np.ndarray:
    """The keys that were sent to one document."""
    return np.frombuffer(lists[row].as_py() or b"", "<u8")


def drop_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove words covered by a window of ``window`` words that also starts in a document with a smaller doc_id.

    Windows are compared as they stand in the input, so the order of removal plays no
    part. Words are runs without ASCII white space. Returns ``doc_id``, ``text`` (the kept
    words, joined by one space), ``n_words`` and ``n_removed`` for every row. A NULL or
    empty text has no words. Rows with the same doc_id don't remove each other's words, and
    a row without doc_id keeps all its words and removes none elsewhere.
    """
    buckets = bucket_count(documents)
    documents = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    known = documents.where("doc_id IS NOT NULL")
    # Both joins below read the texts in this one partitioning.
    dealt = known.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc_id").to_numpy()
            for start, end, data, offsets in text_chunks(batch.column("text")):
                texts, _, _, anchor = _windows(Words(data, offsets), window)
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (texts[1:] != texts[:-1])
                yield _entries(anchor[new], docs[start:end][texts[new]], buckets)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = unpack(batches, _ENTRY)
        order, smallest, largest = group_range(entries["key"], entries["doc"])
        entries = entries[order][smallest != largest]
        yield _answer(entries, buckets)

    seeds = exchange(known.mapInArrow(anchors, PACKED)).mapInArrow(shared, PACKED)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, lists = batch.column("doc_id").to_numpy(), batch.column("keys")
            for start, end, data, offsets in text_chunks(batch.column("text")):
                texts, _, hashes, anchor = _windows(Words(data, offsets), window)
                cuts = np.searchsorted(texts, np.arange(end - start + 1))
                hit = np.zeros(len(texts), bool)
                for row in range(end - start):
                    part = slice(cuts[row], cuts[row + 1])
                    hit[part] = np.isin(anchor[part], _listed(lists, start + row))
                yield _entries(hashes[hit], docs[start:end][texts[hit]], buckets)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = unpack(batches, _ENTRY)
        order, smallest, _ = group_range(entries["key"], entries["doc"])
        entries = entries[order]
        entries = entries[entries["doc"] != smallest]
        yield _answer(entries, buckets)

    candidates = dealt.join(exchange(seeds).mapInArrow(_gather, "doc_id bigint, keys binary"), "doc_id").select("doc_id", "text", "keys")
    repeats = exchange(candidates.mapInArrow(extended, PACKED)).mapInArrow(later, PACKED)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            for start, end, data, offsets in text_chunks(batch.column("text")):
                out, n_words, n_removed, raw = [], [], [], data.tobytes()
                for row in range(end - start):
                    part = raw[offsets[row] : offsets[row + 1]].split()  # at ASCII white space
                    n_words.append(len(part))
                    keys = _listed(lists, start + row)
                    if len(keys):
                        own = data[offsets[row] : offsets[row + 1]]
                        _, first, hashes = Words(own, np.array([0, len(own)])).windows(window)
                        begins = first[np.isin(hashes, keys)]
                        edges = np.zeros(len(part) + 1, int)
                        np.add.at(edges, begins, 1)
                        np.add.at(edges, begins + window, -1)
                        part = [word for word, covered in zip(part, np.cumsum(edges[:-1]).tolist()) if not covered]
                    n_removed.append(n_words[-1] - len(part))
                    out.append(b" ".join(part).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    judged = dealt.join(exchange(repeats).mapInArrow(_gather, "doc_id bigint, keys binary"), "doc_id", "left").select("doc_id", "text", "keys")
    without_id = documents.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast("binary").alias("keys"))
    return judged.unionAll(without_id).mapInArrow(kept, "doc_id bigint, text string, n_words bigint, n_removed bigint")
