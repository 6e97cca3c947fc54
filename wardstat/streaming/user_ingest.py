"""Continuous user-profile ingest over landed payload files.

Each newly landed payload row is flattened once: the loaded users and the
rejected payloads go to two append-only file sinks, each with its own
checkpoint, so a stop and restart resumes where it left off without loss or
duplicates. ``loaded_at`` is the time of the micro-batch that handled the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.plans.ingest import user_profiles


def stream_user_profiles(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) streams of a payload stream."""
    loaded, rejected = user_profiles(payloads, F.current_timestamp().cast("timestamp_ntz"))
    return loaded, rejected
