"""Transfers between stores with reconciliation.

* The visit-history copy exports the full recount as headerless CSV, bulk
  loads it by column order into a fresh target (the load time defaulted),
  then compares exported and loaded counts and logs the outcome.
* CSV staging writes a table with a header to a per-job, per-run folder and
  reads it back with the declared schema, losslessly.
* The table count check compares a table with its loaded copy, the content check
  their rows.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstat.context import DEFAULT_RUN_DATE, RunContext
from wardstat.jobs.audited import LoadOutcome, error_text, task_rows, write_ledger_row, write_outcome_logs
from wardstat.jobs.store import Store
from wardstat.operators.audit import destination_count
from wardstat.plans import quality
from wardstat.plans import reports as R
from wardstat.schemas import OUTPUT_DDL, SOURCE_DDL
from wardstat.sinks.files import bulk_load_csv, create_table_if_absent, csv_sink_header, csv_sink_headerless, csv_source
from wardstat.sinks.partitions import read_target, replace_all_partitions
from wardstat.sources.tables import Tables

HISTORY_LOADS_DDL = "load_id bigint, source_dir string"
HISTORY_EXPORT_COLUMNS = ["report_date", "facility_id", "visit_count"]


def load_outpatient_visit_history(
    spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None, run_date=DEFAULT_RUN_DATE, root=None
) -> DataFrame:
    """Recount valid visits per facility and day over all history and replace the target with it.

    The target is partitioned by report_date; the reloaded days are swapped in
    when the write commits and days that no longer have rows are emptied, so a
    failed run leaves the previous target intact, and logs a failure and an alert.
    """
    store = Store.of(spark, root)
    ctx = RunContext(job_id="outpatient_visit_history", run_date=run_date, loaded_at=loaded_at)
    ddl = OUTPUT_DDL["outpatient_visit_history"]
    target = store.target("outpatient_visit_history")
    outcome = LoadOutcome(ctx.job_id, run_date, None, None)
    tasks: list[tuple] = []
    step = "create_table"
    try:
        create_table_if_absent(spark, target, ddl, ["report_date"])
        tasks.append((step, None, None, None))
        step = "export_data"
        recount = R.outpatient_visit_history(Tables(spark, source_dir).episodes, ctx.load_ts).select(*HISTORY_EXPORT_COLUMNS)
        staged = store.staging(ctx.job_id, run_date, "export")
        observed = Observation(f"history-{id(recount)}")
        csv_sink_headerless(recount.observe(observed, F.count(F.lit(1)).alias("rows")), staged)
        outcome.source_rows = int(observed.get["rows"])
        tasks.append((step, None, outcome.source_rows, None))
        step = "load_data"
        loaded = bulk_load_csv(
            spark, staged, ddl, HISTORY_EXPORT_COLUMNS, defaults={"loaded_at": ctx.load_ts},
            required=["report_date", "visit_count"],
        )
        replace_all_partitions(spark, loaded, target, ddl, "report_date")
        dest = read_target(spark, target, ddl)
        outcome.destination_rows = dest.count()
        tasks.append((step, None, None, outcome.destination_rows))
        step = "compare_counts"
        write_ledger_row(spark, store, outcome)
        tasks.append((step, None, outcome.source_rows, outcome.destination_rows))
    except Exception as exc:  # the failing step is logged, then the error propagates
        tasks.append((step, error_text(exc), outcome.source_rows, outcome.destination_rows))
        write_outcome_logs(spark, store, task_rows(spark, ctx, tasks))
        raise
    write_outcome_logs(spark, store, task_rows(spark, ctx, tasks), not outcome.matched)
    load = spark.createDataFrame([(time.time_ns(), source_dir)], HISTORY_LOADS_DDL)
    load.coalesce(1).write.mode("append").parquet(store.log("visit_history_loads"))
    return dest


def destination_day_counts(
    spark: SparkSession, source_dir: str, start_date=dt.date(2025, 1, 1), end_date=dt.date(2025, 12, 31), root=None
) -> DataFrame:
    """Rows the loaded visit-history target holds per day of the range, zero for empty days.

    The history is loaded first only if the target doesn't hold that of ``source_dir``.
    """
    store = Store.of(spark, root)
    last = read_target(spark, store.log("visit_history_loads"), HISTORY_LOADS_DDL).agg(F.max_by("source_dir", "load_id")).first()[0]
    if last == source_dir:
        target = read_target(spark, store.target("outpatient_visit_history"), OUTPUT_DDL["outpatient_visit_history"])
    else:
        target = load_outpatient_visit_history(spark, source_dir, root=root)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 DAY"))).alias("report_date")
    )
    return destination_count(target, "report_date", days)


def csv_staging_roundtrip(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE, root=None) -> DataFrame:
    """Stage task_runs as CSV with a header and read it back with its declared types."""
    store = Store.of(spark, root)
    path = store.staging("csv_staging_roundtrip", run_date, "task_runs")
    csv_sink_header(Tables(spark, source_dir).task_runs, path)
    return csv_source(spark, path, SOURCE_DDL["task_runs"], header=True)


def table_count_check(
    spark: SparkSession, source_dir: str, source_table: str = "episodes", run_date=DEFAULT_RUN_DATE, root=None
) -> DataFrame:
    """Copy a source table to the target store, count both, and alert when they differ.

    The source is counted while it is copied (one scan); the copy is counted
    from its own files.
    """
    store = Store.of(spark, root)
    source = getattr(Tables(spark, source_dir), source_table)
    copy_path = store.target(f"copy_of_{source_table}")
    observed = Observation(f"copy-{source_table}-{id(source)}")
    source.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(copy_path)
    src_rows = int(observed.get["rows"])
    dst_rows = spark.read.parquet(copy_path).count()
    ctx = RunContext(job_id="table_count_check", run_date=run_date)
    write_outcome_logs(
        spark, store, task_rows(spark, ctx, [("compare_counts", None, src_rows, dst_rows)]), src_rows != dst_rows
    )
    return spark.createDataFrame(
        [(source_table, f"copy_of_{source_table}", src_rows, dst_rows, src_rows == dst_rows)],
        "source_table string, destination_table string, source_rows bigint, destination_rows bigint, matched boolean",
    )


def check_transfer_content(spark: SparkSession, source: DataFrame, target: DataFrame, key: str, run_date=DEFAULT_RUN_DATE, root=None) -> DataFrame:
    """Compare a table with its loaded copy row by row, keep the findings, and alert when there are any."""
    store = Store.of(spark, root)
    found = quality.content_differences(source, target, key)
    path = store.target("transfer_findings")
    found.write.mode("overwrite").parquet(path)
    findings = spark.read.schema(found.schema).parquet(path)
    counts = dict(findings.groupBy("finding").count().collect())
    error = f"Keys that differ: {', '.join(f'{n} {finding}' for finding, n in sorted(counts.items()))}." if counts else None
    ctx = RunContext(job_id="transfer_content_check", run_date=run_date)
    write_outcome_logs(spark, store, task_rows(spark, ctx, [("compare_content", error, None, None)]), bool(counts))
    return findings
