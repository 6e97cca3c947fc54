"""Staged CSV, bulk loads and load-time constraints.

CSV is written and read so that every value comes back: NULL is the unquoted marker
``\\N``, text that looks like it gets one more backslash, while an empty string is ``""``, surrounding spaces
are kept, and embedded quotes, commas, backslashes and line breaks are
quoted. Timestamps carry all six fraction digits. A malformed staged line
fails the read instead of being skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.schemas import struct

# Marker written for NULL in staged CSV (as in PostgreSQL COPY text).
CSV_NULL = "\\N"

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # Otherwise NUL would act as the escape of the escape and vanish next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "maxRecordsPerFile": "1000000"}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


class NullConstraintError(ValueError):
    """A required column holds NULL; the load is refused."""


def _map_text(df: DataFrame, pattern: str, change) -> DataFrame:
    """Apply ``change`` to string values that match ``pattern``."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[
        F.when(F.col(f"`{c}`").rlike(pattern), change(F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")).alias(c) if c in text else F.col(f"`{c}`")
        for c in df.columns
    ])


def _guarded(df: DataFrame) -> DataFrame:
    """Put a backslash before text made of backslashes and an N, so that none equals the NULL marker."""
    return _map_text(df, r"\A\\+N\z", lambda c: F.concat(F.lit("\\"), c))


def csv_sink_header(df: DataFrame, path: str) -> None:
    """Replace the staging folder with the rows as CSV, with a header line."""
    _guarded(df).write.mode("overwrite").options(**WRITE_OPTIONS).option("header", "true").csv(path)


def csv_sink_headerless(df: DataFrame, path: str) -> None:
    """Replace the folder with the rows as headerless CSV (bulk export)."""
    _guarded(df).write.mode("overwrite").options(**WRITE_OPTIONS).option("header", "false").csv(path)


def csv_source(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Read staged CSV with a declared schema, by position; the header is never data."""
    schema = struct(schema) if isinstance(schema, str) else schema
    staged = spark.read.schema(schema).options(**READ_OPTIONS).option("header", str(header).lower()).csv(path)
    return _map_text(staged, r"\A\\\\+N\z", lambda c: F.substring(c, 2, 2**31 - 1))


def column_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill columns that the load omitted; columns present (NULL or not) stay as they are."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    if not missing:
        return df
    from wardstat.operators.relational import stamp_run

    for name, value in missing.items():
        df = stamp_run(df, name, value)
    return df


def not_null_check(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Refuse the whole load when a required column holds NULL.

    One aggregate counts the NULLs of every column; the frame is returned
    unchanged when there are none.
    """
    if not columns:
        return df
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        raise NullConstraintError(f"NULL in required columns: {bad}")
    return df


def bulk_load_csv(
    spark: SparkSession,
    path: str,
    target_ddl: str,
    columns: Sequence[str] | None = None,
    defaults: Mapping[str, object] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read headerless CSV into the listed target columns (all when None), by column order.

    Omitted columns get their defaults; required columns are checked for NULL.
    Returns the rows in target column order, ready to write.
    """
    target = struct(target_ddl)
    by_name = {f.name: f for f in target.fields}
    names = list(columns) if columns is not None else [f.name for f in target.fields]
    staged = csv_source(spark, path, T.StructType([by_name[n] for n in names]), header=False)
    filled = column_defaults(staged, defaults or {})
    for f in target.fields:
        if f.name not in filled.columns:
            filled = filled.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = filled.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    return not_null_check(out, required)


def create_table_if_absent(spark: SparkSession, path: str, ddl: str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty Parquet table at ``path`` unless something is already there."""
    empty = spark.createDataFrame([], struct(ddl))
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
