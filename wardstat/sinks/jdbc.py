"""Relational targets over JDBC.

Spark's JDBC writer commits once per task. ``jdbc_append`` is the bulk path:
many tasks, batched inserts, each task its own transaction. ``atomic_jdbc_load``
is for report-sized frames that must load all-or-nothing: it writes through a
single task, so the load is one transaction that either commits whole or rolls
back (a retried task starts a fresh transaction). Reports are aggregates, so
one task is enough; a large frame should use the bulk path instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def _writer(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None, batch_size: int):
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    return writer


def create_jdbc_table_if_absent(df: DataFrame, url: str, table: str, properties=None) -> None:
    """Create the table from the frame's schema unless it already exists."""
    _writer(df.limit(0), url, table, properties, 1).mode("ignore").save()


def jdbc_append(df: DataFrame, url: str, table: str, properties=None, batch_size: int = 10_000) -> None:
    """Append rows in batches; each writing task commits once."""
    _writer(df, url, table, properties, batch_size).mode("append").save()


def atomic_jdbc_load(df: DataFrame, url: str, table: str, properties=None, batch_size: int = 10_000) -> None:
    """Append a report-sized frame as one transaction (one writing task)."""
    _writer(df.coalesce(1), url, table, properties, batch_size).option("isolationLevel", "READ_COMMITTED").mode(
        "append"
    ).save()
