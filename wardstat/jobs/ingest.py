"""User-profile ingest jobs: parse landed payloads and load the loadable ones.

The users table and the quarantine are written per load batch (keyed by the
load time), so repeating a batch replaces it instead of loading it twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wardstat.context import DEFAULT_RUN_DATE
from wardstat.jobs.store import Store
from wardstat.plans.ingest import parse_payloads, payload_summary, split_profiles
from wardstat.schemas import OUTPUT_DDL
from wardstat.sinks.files import create_table_if_absent
from wardstat.sinks.partitions import read_partition, replace_partition
from wardstat.sources.tables import Tables


def _default_loaded_at() -> dt.datetime:
    return dt.datetime.combine(DEFAULT_RUN_DATE, dt.time())


def _batch(loaded_at: dt.datetime) -> str:
    return loaded_at.strftime("%Y%m%dT%H%M%S%f")


def _ingest(spark, source_dir, loaded_at, keep_password, root) -> tuple[DataFrame, DataFrame]:
    store = Store.of(spark, root)
    loaded_at = loaded_at or _default_loaded_at()
    table = "users_with_password" if keep_password else "users"
    schema_name = "user_profiles_with_password" if keep_password else "user_profiles"
    ddl = OUTPUT_DDL[schema_name] + ", batch string"
    # Parse once; both outputs come from the cached parse, without the raw bodies.
    parsed = parse_payloads(Tables(spark, source_dir).user_payloads).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded, rejected = split_profiles(parsed, loaded_at, keep_password)
        spec = {"batch": _batch(loaded_at)}
        create_table_if_absent(spark, store.target(table), ddl, ["batch"])
        replace_partition(loaded, store.target(table), spec)
        reject_path = store.target(f"{table}_quarantine")
        replace_partition(rejected, reject_path, spec)
    finally:
        parsed.unpersist()
    out = read_partition(spark, store.target(table), ddl, spec).drop("batch")
    quarantine = read_partition(spark, reject_path, OUTPUT_DDL["user_payload_rejects"] + ", batch string", spec).drop("batch")
    return out, quarantine


def user_profile_ingest(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None, root=None):
    """Load the first user of each loadable payload (no password); rejects go to quarantine."""
    return _ingest(spark, source_dir, loaded_at, False, root)[0]


def user_profile_ingest_keep_password(spark: SparkSession, source_dir: str, loaded_at=None, root=None):
    """As the user ingest, for targets that still store the login password."""
    return _ingest(spark, source_dir, loaded_at, True, root)[0]


def user_payload_quarantine(spark: SparkSession, source_dir: str, loaded_at=None, root=None):
    """The payload rows the user ingest rejects, each with the first reason that applies."""
    return _ingest(spark, source_dir, loaded_at, False, root)[1]


def user_payload_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed payload: JSON object or not, and the number of results."""
    return payload_summary(Tables(spark, source_dir).user_payloads)
