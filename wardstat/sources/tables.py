"""Source tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.schemas import SOURCE_DDL


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table; Catalyst prunes columns and pushes filters into the scan."""
    if name not in SOURCE_DDL:
        raise KeyError(f"unknown source table {name!r}")
    return spark.read.parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).episodes`` reads episodes.parquet."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_DDL:
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
