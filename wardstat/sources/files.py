"""File sources: staged CSV and landed JSON response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.sinks.files import csv_source

__all__ = ["csv_source", "json_payload_source"]


def json_payload_source(spark: SparkSession, path: str, one_per_file: bool = False) -> DataFrame:
    """Landed response bodies as a ``body`` text column, left unparsed.

    Bodies are one per line (JSON Lines) unless ``one_per_file``, in which case
    each file is one body. Parsing happens in the ingest plan, so a malformed
    body becomes a rejected row instead of failing the read.
    """
    raw = spark.read.option("wholetext", str(one_per_file).lower()).text(path)
    return raw.select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("source_file"))
