"""Merkle manifest of a table: hash trees whose nodes are labelled with the rows that they cover.

Every row is a leaf. The leaves of each group form a tree, and the groups' roots form one
more. A node is labelled with the interval of leaf ranks below it, so relations between nodes
are questions about intervals: an ancestor's interval contains a node's own, and what is left
of a parent's interval without the node's own holds the siblings. Ancestors are attached by
joins that are bucketed by level, one level at a time, so no join meets a common key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardstat.llm.storage import stored

#: Consecutive nodes that one parent covers.
FANOUT = 16


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined_hash(nodes: Column) -> Column:
    return F.sha2(F.array_join(F.transform(nodes, lambda node: node["hash"]), ""), 256)


def _ranked(rows: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Number the rows of each group in order, without bringing a group into one task.

    Returns ``tree`` (the rank of the group's first row in the whole table), ``n`` (the group's
    rows), ``low`` (the row's place in its group, from 0), ``hash`` and ``item`` of each row, and the
    largest ``n``. The driver gets one number for each partition.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(partitions, group, *order).sortWithinPartitions(group, *order)
    place = F.monotonically_increasing_id()
    placed = stored(dealt.withColumn("_place", place), "leaves").withColumn("_part", F.shiftright("_place", 33))
    sizes = sorted((row[0], row[1]) for row in placed.groupBy("_part").count().collect())
    before, total = [], 0
    for part, size in sizes:
        before.append((part, total - (part << 33)))
        total += size
    offsets = spark.createDataFrame(before, "_part bigint, _offset bigint")
    whole = Window.partitionBy("_group")
    stretches = (
        placed.groupBy(F.col(group).alias("_group"), "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
        .join(offsets, "_part")
        .select("_group", F.col("_part").alias("_of"), "_offset", F.min(F.col("_first") + F.col("_offset")).over(whole).alias("tree"), F.sum("_rows").over(whole).alias("n"))
    )
    stretches = stored(stretches, "stretches")
    numbered = placed.join(stretches, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    low = F.col("_place") + F.col("_offset") - F.col("tree")
    return numbered.select("tree", "n", low.alias("low"), "hash", "item"), stretches.agg(F.max("n")).first()[0] or 1


@dataclass
class Trees:
    """Hash trees of a table. ``levels[k]`` has the nodes of level k + 1, each with the nodes below it as ``members``."""

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """``tree``, ``height`` (levels above the leaves) and ``hash`` of each tree's root."""
        tops = [
            nodes.where(F.col("n") <= FANOUT**level).select("tree", F.lit(level).alias("height"), "hash")
            for level, nodes in enumerate(self.levels, 1)
        ]
        found = tops[0]
        for top in tops[1:]:
            found = found.unionAll(top)
        return found

    def leaves_below(self, above: DataFrame) -> DataFrame:
        """Lead what ``above`` has for each root down to the leaves.

        ``above`` has ``tree``, ``height``, ``path`` and ``about``. Returns ``hash`` and ``item`` of each
        leaf, its tree's ``about``, and its ``path``: for each level from the leaf up, the hashes of
        the siblings ``before`` and ``after``.
        """
        carried = None
        for level in range(len(self.levels), 0, -1):
            here = above.where(F.col("height") == level).select("tree", F.lit(0).cast("bigint").alias("bucket"), "path", "about")
            here = here if carried is None else here.unionAll(carried)
            nodes = self.levels[level - 1].select("tree", "bucket", "n", "members")
            hashes = lambda some: F.array_join(F.transform(some, lambda node: node["hash"]), "")
            siblings = F.transform("members", lambda own: F.struct(
                own.alias("own"),
                hashes(F.filter("members", lambda other: other["high"] < own["low"])).alias("before"),
                hashes(F.filter("members", lambda other: other["low"] > own["high"])).alias("after")))
            opened = here.join(nodes, ["tree", "bucket"]).select("tree", "n", "path", "about", F.explode(siblings).alias("node"))
            step = F.array(F.struct("node.before", "node.after"))
            path = F.when(F.col("n") > 1, F.concat(step, "path")).otherwise(F.col("path"))  # a lone leaf is its tree's root
            if level == 1:
                return opened.select("node.own.hash", "node.own.item", path.alias("path"), "about")
            carried = opened.select("tree", F.expr(f"node.own.low div {FANOUT ** (level - 1)}").alias("bucket"), path.alias("path"), "about")


def grow_trees(rows: DataFrame, group: str, order: Sequence[str]) -> Trees:
    """Build a tree over the rows of each group, level by level, from their ``hash`` and ``item``."""
    leaves, largest = _ranked(rows, group, order)
    nodes, members, levels = leaves.withColumn("high", F.col("low")), ["low", "high", "hash", "item"], []
    while True:
        width = FANOUT ** (len(levels) + 1)
        above = nodes.groupBy("tree", "n", F.expr(f"low div {width}").alias("bucket")).agg(F.array_sort(F.collect_list(F.struct(*members))).alias("members"))
        label = F.when(F.col("n") == 1, F.col("members")[0]["hash"]).otherwise(_joined_hash(F.col("members")))
        above = above.select("tree", "n", "bucket", F.col("members")[0]["low"].alias("low"), F.element_at("members", -1)["high"].alias("high"), label.alias("hash"), "members")
        levels.append(stored(above, f"nodes-{len(levels) + 1}"))
        if width >= largest:
            return Trees(levels)
        nodes, members = levels[-1].where(F.col("n") > width), ["low", "high", "hash"]


@dataclass
class Manifest:
    """The trees of all groups, and the tree over their roots."""

    groups: Trees
    top: Trees

    def nodes(self) -> DataFrame:
        """Every node above the leaves: ``tree`` (NULL for the tree over the groups), ``level``, the leaf ranks ``low`` to ``high``, and ``hash``."""
        found = None
        for trees, name in ((self.groups, F.col("tree")), (self.top, F.lit(None).cast("bigint"))):
            for level, nodes in enumerate(trees.levels, 1):
                part = nodes.select(name.alias("tree"), F.lit(level).alias("level"), "low", "high", "hash")
                found = part if found is None else found.unionAll(part)
        return found

    def proofs(self) -> DataFrame:
        """For each row its ``item``, its ``leaf`` hash, the ``subroot`` of its group, the ``root`` and the ``path`` between them.

        ``path`` lists, from the leaf to the root, the hashes of the siblings ``before`` and ``after`` each node.
        """
        empty = F.array().cast("array<struct<before:string,after:string>>")
        above = self.top.roots().select("tree", "height", empty.alias("path"), F.struct(F.col("hash").alias("root")).alias("about"))
        groups = self.top.leaves_below(above)
        about = F.struct(F.col("hash").alias("subroot"), "about.root")
        above = stored(groups.select("item.tree", "item.height", "path", about.alias("about")), "subroots")
        return self.groups.leaves_below(above).select("item", F.col("hash").alias("leaf"), "about.subroot", "about.root", "path")


def build_manifest(rows: DataFrame, group: str, order: str, keep: Sequence[str] = ()) -> Manifest:
    """Build the manifest of a table that has each row's hash as ``leaf``.

    The leaves of each value of ``group`` (NULL is one too) ascend by ``order``, NULL first, and
    rows that are equal there by their hash. Groups ascend by their value, text by its bytes.
    Columns in ``keep`` come back as ``item`` of each proof; others are left out. An empty
    table has no tree.
    """
    kept = F.struct(order, *keep).alias("item")
    rows = rows.select(F.col(group).alias("_by"), F.col(order).alias("_order"), F.col("leaf").alias("hash"), kept)
    groups = grow_trees(rows, "_by", ["_order", "hash"])
    roots = groups.roots().select(F.lit(0).alias("_by"), F.col("tree").alias("_order"), "hash", F.struct("tree", "height").alias("item"))
    return Manifest(groups, grow_trees(roots, "_by", ["_order"]))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all sibling hashes, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
