"""Report targets: Parquet folders partitioned by their report keys.

A run replaces exactly its own partitions, so a rerun leaves no duplicates and
a rerun with no rows leaves the partition empty.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstat.schemas import struct


def _value(v) -> str:
    return v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else str(v)


def partition_path(target: str, spec: Mapping[str, object]) -> str:
    return target.rstrip("/") + "".join(f"/{k}={_value(v)}" for k, v in spec.items())


def replace_partition(df: DataFrame, target: str, spec: Mapping[str, object]) -> int:
    """Replace one partition (static spec) with the rows of ``df``; returns the rows written.

    The rows go through a dynamic partition overwrite, which stages the new
    files and swaps the partition in only when the job commits, so a failed
    run leaves the old partition in place. A run with no rows empties the
    partition with a static overwrite instead.
    """
    observed = Observation(f"rows-{uuid.uuid4().hex}")
    keyed = df
    for key, value in spec.items():
        keyed = keyed.withColumn(key, F.lit(value))
    (
        keyed.observe(observed, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*spec.keys())
        .parquet(target)
    )
    rows = int(observed.get["rows"])
    if rows == 0:
        df.limit(0).drop(*spec.keys()).write.mode("overwrite").parquet(partition_path(target, spec))
    return rows


def empty_day_partitions(like: DataFrame, target: str, key: str, days: Iterable[dt.date]) -> None:
    """Empty the partitions of ``days`` (static overwrite with no rows)."""
    empty = like.limit(0).drop(key)
    for day in days:
        empty.write.mode("overwrite").parquet(partition_path(target, {key: day}))


def replace_all_partitions(spark: SparkSession, df: DataFrame, target: str, ddl: str, key: str) -> None:
    """Make a target partitioned by ``key`` hold exactly the rows of ``df``.

    Partitions with rows are swapped in when the write commits (a failed run
    keeps the old ones); partitions that now have no rows are emptied.
    """
    tasks = spark.sparkContext.defaultParallelism
    (
        df.repartition(tasks, key)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(target)
    )
    held = read_target(spark, target, ddl).select(key).distinct()
    stale = [r[0] for r in held.join(df.select(key).distinct(), key, "left_anti").collect()]
    empty_day_partitions(df, target, key, stale)


def read_target(spark: SparkSession, target: str, ddl: str) -> DataFrame:
    """Read a target with its declared schema and column order; a missing target reads as empty."""
    schema = struct(ddl)
    try:
        return spark.read.schema(schema).option("basePath", target).parquet(target).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_partition(spark: SparkSession, target: str, ddl: str, spec: Mapping[str, object]) -> DataFrame:
    out = read_target(spark, target, ddl)
    for k, v in spec.items():
        out = out.where(F.col(k) == F.lit(v))
    return out
