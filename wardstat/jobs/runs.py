"""Jobs over the task-run table: ledger, reconciliation, logs, alerts, health.

Log appends are idempotent per run_id: rows already in the shared log are not
appended again, so a task attempt is never logged twice.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.jobs.store import Store
from wardstat.operators import audit as A
from wardstat.schemas import OUTPUT_DDL
from wardstat.sinks.partitions import read_target
from wardstat.sources.tables import Tables


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: str = "run_id") -> None:
    try:
        existing = spark.read.parquet(path).select(key)
        rows = rows.join(existing, key, "left_anti")
    except AnalysisException:
        pass
    rows.write.mode("append").parquet(path)


def _record(spark: SparkSession, rows: DataFrame, counts: DataFrame, target: str) -> DataFrame:
    """Put ledger rows into the one ledger table and return those of ``counts`` as it holds them now.

    A row whose job and run date are there already replaces the old one. The months concerned are
    written anew and swapped in when the write commits; no file is edited in place.
    """
    key = ["job_id", "run_date"]
    rows = rows.select(*key, "source_rows", "destination_rows").withColumn("run_month", F.trunc("run_date", "month"))
    held = read_target(spark, target, f"{OUTPUT_DDL['ledger']}, run_month date")
    others = held.join(rows.select("run_month").distinct(), "run_month", "left_semi").join(rows.select(*key), key, "left_anti")
    merged = rows.unionByName(others).repartition("run_month")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_month").parquet(target)
    written = read_target(spark, target, f"{OUTPUT_DDL['ledger']}, run_month date")
    return written.join(counts.select(*key), key, "left_semi").select(*key, "source_rows", "destination_rows")


def ledger_source_counts(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """Per job and run date, the latest export attempt's row count, put into the ledger of task runs."""
    counts = A.ledger_source_counts(Tables(spark, source_dir).task_runs)
    return _record(spark, counts, counts, Store.of(spark, root).target("task_ledger"))


def ledger_update(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """Fill the destination counts of the latest comparison into the rows that the ledger has."""
    store = Store.of(spark, root)
    ledger = ledger_source_counts(spark, source_dir, store.root)
    task_runs = Tables(spark, source_dir).task_runs
    updated = A.ledger_update(ledger, A.destination_counts(task_runs))
    return _record(spark, updated, A.ledger_source_counts(task_runs), store.target("task_ledger"))


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source beside destination count per job and run date, with a match verdict."""
    runs = Tables(spark, source_dir).task_runs
    return A.reconcile_counts(A.ledger_source_counts(runs), A.destination_counts(runs), ["job_id", "run_date"])


def success_log(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """Success messages of attempts without error or mismatch, appended to the shared log."""
    rows = A.success_log(Tables(spark, source_dir).task_runs)
    _append_new(spark, rows, Store.of(spark, root).log("success_log"))
    return rows


def failure_log(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """Failure rows of errors and mismatches, appended to the shared log once each."""
    rows = A.failure_log(Tables(spark, source_dir).task_runs)
    _append_new(spark, rows, Store.of(spark, root).log("failure_log"))
    return rows


def alert_outbox(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """One alert message per failed attempt, appended to the outbox once each."""
    rows = A.alert_outbox(Tables(spark, source_dir).task_runs)
    _append_new(spark, rows, Store.of(spark, root).log("alert_outbox"))
    return rows


def run_time_local_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's time in the hospitals' zone as ISO 8601 with offset, and its local date."""
    return A.run_time_local_iso(Tables(spark, source_dir).task_runs)


def job_health_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job: attempts, errors, mismatches, last run and last problem."""
    return A.job_health_summary(Tables(spark, source_dir).task_runs)


