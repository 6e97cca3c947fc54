"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardstat.llm.storage import stored


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first())


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as ``node`` and ``root``, its smallest node.

    ``edges`` has two bigint columns ``a`` and ``b``. Each round links every node to the
    smallest of its neighbours, first those above it, then those below, until only stars
    are left; the rounds grow with the logarithm of the longest path. Nothing but a count
    and a checksum reaches the driver.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    before = _digest(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        upper = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").where("b <> m").selectExpr("b AS a", "m AS b").unionAll(least.selectExpr("a", "m AS b"))
        edges = stored(lower.distinct(), "edges")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().selectExpr("node", "node AS root")
    return edges.selectExpr("a AS node", "b AS root").unionAll(roots)
