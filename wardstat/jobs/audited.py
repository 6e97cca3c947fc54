"""Audited load of one report run: create, load, reconcile, log, alert.

The run is recorded as task-run rows (create_table, export_data, load_data,
compare_counts) and the shared success/failure logs and alert outbox are
derived from those rows with the same operators that audit any task table.
The source count is observed while the partition is written (see
``replace_partition``), so the report is computed once; the destination count
is read back from the partition.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import zoneinfo
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardstat.context import RunContext
from wardstat.jobs.store import Store
from wardstat.operators.audit import alert_outbox, failure_log, success_log
from wardstat.schemas import OUTPUT_DDL, SOURCE_DDL, struct
from wardstat.sinks.files import create_table_if_absent
from wardstat.sinks.partitions import read_partition, replace_partition


@dataclass
class LoadOutcome:
    job_id: str
    run_date: dt.date
    source_rows: int | None
    destination_rows: int | None
    error: str | None = None

    @property
    def matched(self) -> bool:
        return self.error is None and self.source_rows == self.destination_rows


def utc_run_ts(ctx: RunContext) -> dt.datetime:
    """The logical run time as a UTC wall-clock value (midnight in the hospitals' zone)."""
    local = ctx.logical_ts.replace(tzinfo=zoneinfo.ZoneInfo(ctx.zone))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _run_id(offset: int) -> int:
    return time.time_ns() // 1000 * 10 + offset


def task_rows(spark: SparkSession, ctx: RunContext, tasks: list[tuple], facility_name: str | None = None) -> DataFrame:
    """Task-run rows of this run: (task_id, error, source_rows, destination_rows) each."""
    ts = utc_run_ts(ctx)
    rows = [
        (_run_id(i), ctx.job_id, task, ts, err, ctx.retries, ctx.retry_delay_s, facility_name, src, dst)
        for i, (task, err, src, dst) in enumerate(tasks)
    ]
    return spark.createDataFrame(rows, struct(SOURCE_DDL["task_runs"]))


def write_outcome_logs(spark: SparkSession, store: Store, runs: DataFrame, any_failed: bool = True) -> None:
    """Append the success and failure rows and the alerts of these task runs.

    ``any_failed=False`` (known from the run itself) skips the two failure tables.
    """
    success_log(runs).write.mode("append").parquet(store.log("success_log"))
    if any_failed:
        failure_log(runs).write.mode("append").parquet(store.log("failure_log"))
        alert_outbox(runs).write.mode("append").parquet(store.log("alert_outbox"))


def write_ledger_row(spark: SparkSession, store: Store, outcome: LoadOutcome) -> None:
    """One ledger row per (job, run date), replaced when the run is repeated."""
    row = spark.createDataFrame(
        [(outcome.source_rows, outcome.destination_rows)], "source_rows bigint, destination_rows bigint"
    )
    replace_partition(row, store.ledger, {"job_id": outcome.job_id, "run_date": outcome.run_date})


def read_ledger(spark: SparkSession, store: Store) -> DataFrame:
    from wardstat.sinks.partitions import read_target

    return read_target(spark, store.ledger, OUTPUT_DDL["ledger"]).select(
        "job_id", "run_date", "source_rows", "destination_rows"
    )


def error_text(exc: BaseException) -> str:
    """The exception as one log message: its type and text."""
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


def audited_load(
    spark: SparkSession,
    report: DataFrame,
    ctx: RunContext,
    target: str,
    ddl: str,
    partition: Mapping[str, object],
    store: Store,
    facility_name: str | None = None,
    raise_errors: bool = True,
) -> LoadOutcome:
    """Replace the run's partition of ``target`` with ``report`` and audit it.

    A count mismatch is logged and alerted but does not raise; an error in any
    step is logged against that step and re-raised (unless ``raise_errors`` is off).
    """
    partition_cols = list(partition.keys())
    tasks: list[tuple] = []
    outcome = LoadOutcome(ctx.job_id, ctx.run_date, None, None)
    step = "create_table"
    try:
        create_table_if_absent(spark, target, ddl, partition_cols)
        tasks.append((step, None, None, None))
        step = "export_data"
        outcome.source_rows = replace_partition(report, target, partition)
        tasks.append((step, None, outcome.source_rows, None))
        step = "load_data"
        outcome.destination_rows = read_partition(spark, target, ddl, partition).count()
        tasks.append((step, None, None, outcome.destination_rows))
        step = "compare_counts"
        write_ledger_row(spark, store, outcome)
        tasks.append((step, None, outcome.source_rows, outcome.destination_rows))
    except Exception as exc:  # the failing step is logged, then the error propagates
        outcome.error = error_text(exc)
        tasks.append((step, outcome.error, outcome.source_rows, outcome.destination_rows))
        write_outcome_logs(spark, store, task_rows(spark, ctx, tasks, facility_name))
        if raise_errors:
            raise
        return outcome
    write_outcome_logs(spark, store, task_rows(spark, ctx, tasks, facility_name), not outcome.matched)
    return outcome


def log_rejected_run(spark: SparkSession, store: Store, ctx: RunContext, task: str, error: str) -> None:
    """Record a run that refused to load: one failure row and its alert."""
    write_outcome_logs(spark, store, task_rows(spark, ctx, [(task, error, None, None)]))
