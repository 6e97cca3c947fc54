"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at fixed positions of a short stretch and ignores the others, so
it still hits when words there were replaced. Hashes of test and training texts are joined,
and around each hit the two texts are compared word by word along the hit's alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.arrays import MULTIPLIERS, Words, mix, text_chunks

#: Positions that count (1) and positions that are ignored (0). However the replaced words are
#: spread, at least one of these masks hits if three quarters of a stretch are equal and these
#: are 13 words or more, or three quarters of an item of five words or more.
MASKS = ("1111", "10111", "11011", "11101", "110011")

#: Items of fewer words have to be there without a replaced word.
LEAST_EDITED = 5

#: Benchmark items that are compared with the documents at once, to bound what is shared.
BLOCK_ITEMS = 50_000
BLOCK_CHARS = 20_000_000

#: Pairs of equal seeds, and then words, that are compared at once, to bound a task's memory.
COMPARED_SEEDS = 500_000
COMPARED_WORDS = 2_000_000

#: Bits of a seed hash that a table of flags tests before the seed is looked up.
_FLAG_BITS = 22

SCHEMA = "doc_id bigint, item_id bigint, start_word bigint, n_words bigint, n_matched bigint, item_words bigint"


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed hash from each word on."""
    count = max(0, len(hashes) - len(mask) + 1)
    total = np.zeros(count, np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            total += hashes[k : k + count] * MULTIPLIERS[k]
    return mix(total + np.uint64(int(mask, 2)))


def _within(bounds: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(text of each first word, whether ``span`` words from it stay in that text)."""
    texts = np.searchsorted(bounds, first, "right") - 1
    return texts, first + span <= bounds[texts + 1]


@dataclass
class Benchmark:
    """Seeds and words of a block of benchmark items; items of fewer words than the shortest mask match as a whole.

    ``needed`` is the number of equal words that each item asks for.
    """

    item_ids: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    flags: np.ndarray
    masks: list[str]
    needed: np.ndarray
    min_share: float

    @classmethod
    def of(cls, ids: list[int], texts: list[str], min_words: int, min_share: float) -> "Benchmark":
        ids_of, bounds, hashes = [], [0], []
        for start, end, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
            words = Words(data, offsets, fold_case=True)
            bounds.extend((words.bounds[1:] + bounds[-1]).tolist())
            hashes.append(words.hashes)
            ids_of.extend(ids[start:end])
        bounds, hashes = np.array(bounds), np.concatenate([*hashes, np.empty(0, np.uint64)])
        sizes = np.diff(bounds)
        needed = np.where(sizes < LEAST_EDITED, sizes, np.minimum(min_words, np.ceil(min_share * sizes - 1e-9))).astype(np.int64)
        short = ["1" * size for size in range(1, min(map(len, MASKS))) if (sizes == size).any()]
        seeds, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for mask in [*MASKS, *short]:
            own = _seeds(hashes, mask)
            if not len(own):
                continue
            first = np.arange(len(own))
            items, keep = _within(bounds, first, len(mask))
            if mask in short:
                keep &= sizes[items] == len(mask)
            seeds.append(own[keep])
            places.append(first[keep])
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seeds, kind="stable")
        flags = np.zeros(1 << _FLAG_BITS, bool)
        flags[seeds >> np.uint64(64 - _FLAG_BITS)] = True
        return cls(np.array(ids_of, np.int64), bounds, hashes, seeds[order], places[order], flags, [*MASKS, *short], needed, min_share)

    def alignments(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Slices of (text, item, first word of the item as a position in the texts) with a common seed.

        Many items and documents can share a phrase, so pairs of equal seeds are listed
        COMPARED_SEEDS at a time, in the order of the texts. An alignment comes once in a
        slice, and seldom in a second one.
        """
        hits = [np.empty((0, 4), np.int64)]
        for mask in self.masks:
            seeds = _seeds(words.hashes, mask)
            first = np.flatnonzero(self.flags[seeds >> np.uint64(64 - _FLAG_BITS)])
            low, high = np.searchsorted(self.seeds, seeds[first]), np.searchsorted(self.seeds, seeds[first], "right")
            texts, inside = _within(words.bounds, first, len(mask))
            inside &= high > low
            hits.append(np.stack([texts, first, low, high - low], 1)[inside])
        hits = np.concatenate(hits)
        texts, first, low, counts = hits[np.argsort(hits[:, 1], kind="stable")].T
        ends = np.cumsum(counts)
        span = len(words.hashes) + len(self.words) + 1
        for begin in range(0, int(counts.sum()), COMPARED_SEEDS):
            pair = np.arange(begin, min(begin + COMPARED_SEEDS, ends[-1]))
            hit = np.searchsorted(ends, pair, "right")
            places = self.places[low[hit] + pair - (ends - counts)[hit]]
            items = np.searchsorted(self.bounds, places, "right") - 1
            # An item can begin before its text does, so what is packed is moved up by the words of all items.
            starts = first[hit] - (places - self.bounds[items])
            packed = np.unique((items * len(words.bounds) + texts[hit]) * span + starts + len(self.words))
            pairs, starts = np.divmod(packed, span)
            yield pairs % len(words.bounds), pairs // len(words.bounds), starts - len(self.words)

    def passages(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word in the text, words, equal words) of the best stretch of each alignment that has enough equal words."""
        for texts, items, starts in self.alignments(words):
            begins = np.maximum(starts, words.bounds[texts])
            sizes = np.minimum(starts + np.diff(self.bounds)[items], words.bounds[texts + 1]) - begins
            ends = np.cumsum(sizes)
            at = 0
            while at < len(texts):
                until = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + COMPARED_WORDS, "right")))
                part = slice(at, until)
                cuts = ends[part] - sizes[part] - (ends[at] - sizes[at])
                place = np.repeat(begins[part] - cuts, sizes[part]) + np.arange(sizes[part].sum())
                same = words.hashes[place] == self.words[place + np.repeat(self.bounds[items[part]] - starts[part], sizes[part])]
                equal = np.add.reduceat(same, cuts, dtype=np.int64)
                for k in np.flatnonzero(equal >= self.needed[items[part]]).tolist():
                    text, item, size = int(texts[at + k]), int(items[at + k]), int(sizes[at + k])
                    first, last, matched = best_stretch(same[cuts[k] : cuts[k] + size], self.min_share) if equal[k] < size else (0, size, size)
                    if matched >= self.needed[item]:
                        yield text, item, int(begins[at + k] - words.bounds[text]) + first, last - first, matched
                at = until


def best_stretch(same: np.ndarray, min_share: float) -> tuple[int, int, int]:
    """(start, end, equal words) of the stretch with the most equal words among those where they are ``min_share`` of all.

    It starts and ends with an equal word.
    """
    equal = np.r_[0, np.cumsum(same)]
    # A stretch has the share if this doesn't fall from its start to its end.
    spare = equal - min_share * np.arange(len(equal))
    highest = np.maximum.accumulate(spare[::-1])  # from each place on, the last place first
    last = len(spare) - 1 - np.searchsorted(highest, spare - 1e-9)
    first = int(np.argmax(equal[last] - equal))
    inside = np.flatnonzero(same[first : last[first]])
    if not len(inside):
        return 0, 0, 0
    return first + int(inside[0]), first + int(inside[-1]) + 1, len(inside)


def find_contamination(documents: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.75) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A passage counts if at least ``min_words``
    words are equal (or ``min_share`` of the item, if that is less) and they are ``min_share``
    of the stretch that they span, so replaced words don't hide it. Items of fewer than five
    words count only word for word. Case doesn't matter. Returns one row for each
    document and item with the best stretch: ``doc_id``, ``item_id``, ``start_word`` (in the
    document, from 0), ``n_words``, ``n_matched`` and ``item_words``. NULL and empty texts and
    rows without an id match nothing. Repeated rows give one result. With less than the
    default ``min_words`` or ``min_share``, some of the passages with replaced words can be missed.

    The documents are neither shuffled nor collected. The benchmark is compared in blocks of
    about 50,000 items or 20 million characters, each shared with all tasks.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").selectExpr("CAST(item_id AS bigint) AS item_id", "text")
    documents = documents.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    rows, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(1.25 * max(rows / BLOCK_ITEMS, chars / BLOCK_CHARS)))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = Benchmark.of([r[0] for r in rows], [r[1] for r in rows], min_words, min_share)
        shared = documents.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                docs = batch.column("doc_id").to_pylist()
                for start, _, data, offsets in text_chunks(batch.column("text")):
                    words, out = Words(data, offsets, fold_case=True), []
                    for text, item, *stretch in block.passages(words):
                        size = int(block.bounds[item + 1] - block.bounds[item])
                        out.append((docs[start + text], int(block.item_ids[item]), *stretch, size))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 6)],
                        ["doc_id", "item_id", "start_word", "n_words", "n_matched", "item_words"],
                    )

        hits = documents.mapInArrow(search, SCHEMA)
        found = hits if found is None else found.unionAll(hits)
    best = F.max(F.struct("n_matched", (-F.col("start_word")).alias("early"), "n_words", "item_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).selectExpr(
        "doc_id", "item_id", "-best.early AS start_word", "best.n_words", "best.n_matched", "best.item_words")
