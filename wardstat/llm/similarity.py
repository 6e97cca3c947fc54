"""Groups of near-duplicate documents, by an exact join in the metric space of shingle sets.

Documents are points, their distance is one minus the Jaccard similarity of their sets of
word shingles, and links are pairs within a radius. Equal sets are one point. The join
narrows the space step by step and never loses a link:

1. A point can only have a neighbour if enough of its shingles occur in other points.
   Most points fail this and are settled at once.
2. The others are dealt into regions: two points within the radius always share one of
   their rarest shingles, so regions closed under such sharing hold every link.
3. Inside a region, pivots create Voronoi cells. The triangle inequality tells from the
   distances to the pivots which boundary points may have a neighbour in another cell, and
   only those become pivots in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.arrays import PACKED, Words, bucket_count, exchange, group_range, mix, pack, runs_of, text_chunks, unpack, unpack_keyed
from wardstat.llm.components import components
from wardstat.llm.storage import stored

#: Points of a region that one task joins. Larger regions are dealt into blocks, and every two blocks meet.
REGION_POINTS = 8_000

_SHARE = np.dtype([("key", "<u4"), ("point", "<u8")])
_TALLY = np.dtype([("point", "<u8"), ("shared", "<u4")])
_ENTRY = np.dtype([("key", "<u8"), ("point", "<u8"), ("size", "<u4"), ("points", "<u4")])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the sorted distinct shingles of each text, one text after the other."""
    texts, _, hashes = Words(data, offsets, fold_case=True).windows(size, short=True)
    bounds = np.searchsorted(texts, np.arange(len(offsets)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return np.searchsorted(texts[keep], np.arange(len(offsets))), hashes[keep]


def _points(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of each whole set, whatever the order; 0 for the empty set."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(1)), out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _needed(size, percent: int):
    """Shingles that a set of this size shares with any set within the radius, at least."""
    return -(-size * percent // 100)


class _Holders:
    """Which points of a region hold which shingles, to count what one of them shares with all others.

    Shingles that more than one in 64 points hold are bits of each point, the others list their holders.
    Both take no more room than the sets, and a count reads a 64th of them, about.
    """

    def __init__(self, sizes: np.ndarray, members: np.ndarray):
        self.sizes = sizes
        _, shingles, held = np.unique(members, return_inverse=True, return_counts=True)
        point = np.repeat(np.arange(len(sizes)), sizes)
        often = held > max(1, len(sizes) // 64)
        place = np.cumsum(often) - 1
        some = often[shingles]
        column = place[shingles[some]]
        self.bits = np.zeros((int(often.sum()) + 63 >> 6, len(sizes)), np.uint64)
        np.bitwise_or.at(self.bits, (column >> 6, point[some]), np.uint64(1) << (column & 63).astype(np.uint64))
        # The others, but not those of a single point, which it shares with none.
        some = ~some & (held[shingles] > 1)
        listed, point = shingles[some], point[some]
        order = np.argsort(listed, kind="stable")
        self.points = point[order]
        self.first, self.last = (np.searchsorted(listed[order], listed, side) for side in ("left", "right"))
        self.starts = np.searchsorted(point, np.arange(len(sizes) + 1))

    def shared(self, one: int) -> np.ndarray:
        """How many shingles each point shares with this one."""
        common = np.bitwise_count(self.bits & self.bits[:, one, None]).sum(0, dtype=np.int64)
        own = slice(self.starts[one], self.starts[one + 1])
        first, lengths = self.first[own], self.last[own] - self.first[own]
        listed = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        common += np.bincount(self.points[listed], minlength=len(common))
        common[one] = self.sizes[one]
        return common


def _link_region(sizes: np.ndarray, members: np.ndarray, percent: int) -> np.ndarray:
    """The component of each point of a region.

    ``members`` has the points' shingles, one point after the other. Distances are taken
    from one point to all others at once and aren't kept, so memory grows with the region only.
    """
    count, radius = len(sizes), 1 - percent / 100 + 1e-9
    holders, component = _Holders(sizes, members), np.arange(count)
    measured = np.zeros(count, bool)

    def measure(pivot: int) -> np.ndarray:
        """Distances to a pivot; joins it with all points within the radius."""
        common = holders.shared(pivot)
        union = sizes + sizes[pivot] - common
        if not measured[pivot]:
            near = np.unique(component[100 * common >= percent * union])
            if len(near) > 1:
                component[np.isin(component, near)] = near[0]
            measured[pivot] = True
        return 1 - common / union

    cell, to_own = np.full(count, -1), np.full(count, 2.0)
    for pivot in range(count):  # pivots until every point is near one
        if to_own[pivot] > radius:
            distance = measure(pivot)
            closer = distance < to_own
            cell[closer], to_own[closer] = pivot, distance[closer]
    # The neighbours of a pivot are known, so a cell without other points has none left to find.
    cells, points = np.unique(cell, return_counts=True)
    for pivot in cells[points > 1].tolist():
        distance, inside = measure(pivot), np.flatnonzero(cell == pivot)
        # A neighbour of a point in this cell is at most the radius further from the pivot than that point.
        outside = np.flatnonzero((cell != pivot) & ~measured & (distance <= to_own[inside].max() + radius))
        for x in outside[np.argsort(distance[outside], kind="stable")].tolist():
            apart = inside[component[inside] != component[x]]
            if (np.abs(distance[x] - to_own[apart]) <= radius).any():
                measure(x)
    return component


def near_groups(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Words are runs without ASCII white space, with A-Z lower-cased. A document of fewer
    words has its whole word sequence as one shingle; one without words, or with a NULL
    text, has no shingle and is linked with nothing. Returns, for every row, ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to, itself
    included. Rows that share a doc_id are texts of their own. A row without doc_id is linked
    with nothing and has a NULL component_id.
    """
    buckets = bucket_count(documents)
    documents = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("text")):
                bounds, hashes = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(np.diff(bounds)), pa.array(_points(bounds, hashes).view(np.int64))],
                    ["doc_id", "n_shingles", "point"],
                )

    described = stored(documents.mapInArrow(describe, "doc_id bigint, n_shingles bigint, point bigint"), "points")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each set, the smaller half of its hashes; two near sets share a known part of theirs."""
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                bounds, hashes = shingle_sets(data, offsets, size)
                sizes = np.diff(bounds)
                sent = sizes - _needed(sizes, percent) + _common(sizes)
                first = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes) < np.repeat(sent, sizes)
                spread = mix(hashes[first])
                entries = np.empty(len(spread), _SHARE)
                entries["key"], entries["point"] = spread.astype(np.uint32), np.repeat(_points(bounds, hashes), sizes)[first]
                yield pack(((spread >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32), entries)

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many hashes each point shares with others. Equal short keys of different shingles only add to it."""
        bucket, entries = unpack_keyed(batches, _SHARE)
        keys = (bucket.astype(np.uint64) << np.uint64(32)) | entries["key"]
        order, low, high = group_range(keys, entries["point"])
        points = entries["point"][order][low != high]
        points, counts = np.unique(points, return_counts=True)
        tallies = np.empty(len(points), _TALLY)
        tallies["point"], tallies["shared"] = points, counts
        yield pack((mix(points) % np.uint64(buckets)).astype(np.int32), tallies)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per point, from what all tasks have counted for it."""
        tallies = unpack(batches, _TALLY)
        tallies = tallies[np.argsort(tallies["point"], kind="stable")]
        starts, _ = runs_of(tallies["point"])
        sums = np.add.reduceat(tallies["shared"].astype(np.int64), starts) if len(starts) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(tallies["point"][starts].view(np.int64)), pa.array(sums)], ["point", "shared"])

    counted = exchange(documents.mapInArrow(shares, PACKED)).mapInArrow(count_shared, PACKED)
    shared = exchange(counted).mapInArrow(add_up, "point bigint, shared bigint")
    # Rows of one point hold the same set; any of them can stand for it.
    points = described.where("n_shingles > 0").groupBy("point").agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("doc_id"))
    enough = F.expr(f"shared >= ceil(ceil(n * {percent} / 100) / 4)")
    candidates = points.join(shared, "point").where(enough).select("doc_id", "point", "n")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("point").to_numpy().view(np.uint64)
            for start, end, data, offsets in text_chunks(batch.column("text")):
                bounds, hashes = shingle_sets(data, offsets, size)
                found = _points(bounds, hashes)
                rows = np.flatnonzero(found == wanted[start:end])  # another row may have the same doc_id
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[rows].view(np.int64)), pa.array([hashes[bounds[r] : bounds[r + 1]].tobytes() for r in rows], pa.binary())],
                    ["point", "shingles"],
                )

    with_text = documents.join(candidates, "doc_id").select("text", "point")
    sets = stored(with_text.mapInArrow(collect_sets, "point bigint, shingles binary").dropDuplicates(["point"]), "sets")

    def set_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                lists = [np.frombuffer(x.as_buffer(), "<u8") for x in rows.column("shingles")]
                entries = np.empty(sum(map(len, lists)), _ENTRY)
                entries["key"] = np.concatenate(lists)
                sizes = np.array([len(x) for x in lists])
                entries["point"] = np.repeat(rows.column("point").to_numpy().view(np.uint64), sizes)
                entries["size"], entries["points"] = np.repeat(sizes, sizes), 1
                yield pack((mix(entries["key"]) % np.uint64(buckets)).astype(np.int32), entries)

    def count_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each point its shared shingles, with the number of points that have them."""
        entries = unpack(batches, _ENTRY)
        entries = entries[np.argsort(entries["key"], kind="stable")]
        starts, ends = runs_of(entries["key"])
        entries["points"] = np.repeat(ends - starts, ends - starts)
        entries = entries[entries["points"] > 1]
        yield pack((mix(entries["point"]) % np.uint64(buckets)).astype(np.int32), entries)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles among which any near set has one too: the rarest, in one order for all sets."""
        entries = unpack(batches, _ENTRY)
        entries = entries[np.lexsort((entries["key"], entries["points"], entries["point"]))]
        starts, ends = runs_of(entries["point"])
        sizes = entries["size"][starts].astype(np.int64)
        # Shingles that no other point has come first in the order, and aren't listed.
        few = np.maximum(sizes - _needed(sizes, percent) + 1 - (sizes - (ends - starts)), 0)
        chosen = entries[np.arange(len(entries)) - np.repeat(starts, ends - starts) < np.repeat(few, ends - starts)]
        columns = [np.ascontiguousarray(chosen[name]).view(np.int64) for name in ("point", "key")]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["point", "shingle"])

    counted = exchange(exchange(sets.mapInArrow(set_entries, PACKED)).mapInArrow(count_points, PACKED))
    rare = stored(counted.mapInArrow(rarest, "point bigint, shingle bigint"), "rare")
    first = rare.groupBy("shingle").agg(F.min("point").alias("b"))
    regions = components(rare.join(first, "shingle").selectExpr("point AS a", "b").distinct())

    blocks = regions.groupBy("root").agg(F.expr(f"CAST(ceil(count(*) / {REGION_POINTS}) AS int)").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = regions.join(blocks, "root").select(
        F.col("node").alias("point"), "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.selectExpr("point", "root", "least(own, other) AS low", "greatest(own, other) AS high")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        points = table.column("point").to_numpy()
        lists = [np.frombuffer(x.as_buffer(), "<u8") for x in table.column("shingles")]
        component = _link_region(np.array([len(x) for x in lists]), np.concatenate(lists), percent)
        least = np.full(len(points), np.iinfo(np.int64).max)
        np.minimum.at(least, component, points)
        return pa.table({"a": points, "b": least[component]})

    links = dealt.join(sets, "point").groupBy("root", "low", "high").applyInArrow(link, "a bigint, b bigint")
    groups = components(links)
    named = described.join(groups.select(F.col("node").alias("point"), "root"), "point", "left")
    named = stored(named.selectExpr("doc_id", "n_shingles", "CASE WHEN n_shingles > 0 AND doc_id IS NOT NULL THEN coalesce(root, point) END AS root"), "grouped")
    names = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _common(sizes):
    """Shingles that must be among the smallest ones of both sets, for a set of this size."""
    return -(-sizes // 4)
