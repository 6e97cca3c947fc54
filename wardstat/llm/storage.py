"""Intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wardstat.session import shared_root


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Cuts its lineage, so a lost executor costs later stages only their own tasks. The
    files stay for as long as results may read them; they lie under ``scratch`` in the
    folder of :func:`wardstat.session.shared_root`. ``options`` are those of Spark's Parquet writer.
    """
    path = f"{shared_root(df.sparkSession)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
