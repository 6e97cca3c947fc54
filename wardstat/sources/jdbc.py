"""Relational sources over JDBC.

A table is read in concurrent slices of a numeric key: Spark's column
partitioning turns the bounds into ranges where the first slice also takes
NULL keys and the last takes everything above, so no row is lost or doubled
at a slice edge. The bounds themselves are read from the source with one
pushed-down MIN/MAX query. Credentials come from the caller's properties.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, or the result of a SQL statement run by the source database."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties=None) -> tuple[int | None, int | None]:
    """MIN and MAX of the slicing key, computed by the source database."""
    row = jdbc_source(spark, url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", properties=properties).first()
    return (row[0], row[1]) if row is not None else (None, None)


def partitioned_extract(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` concurrent slices of the numeric ``key``."""
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is None:
        return jdbc_source(spark, url, table=table, properties=properties, fetch_size=fetch_size)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .option("partitionColumn", key)
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1)
        .option("numPartitions", max(1, num_partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
