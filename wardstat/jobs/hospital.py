"""Repairing one hospital's night inside reports that are loaded for all hospitals."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.context import DEFAULT_RUN_DATE, RunContext
from wardstat.jobs.audited import LoadOutcome, error_text, task_rows, write_ledger_row, write_outcome_logs
from wardstat.jobs.nightly import DAILY_REPORTS
from wardstat.jobs.store import Store
from wardstat.schemas import OUTPUT_DDL, output_columns
from wardstat.sinks.files import create_table_if_absent
from wardstat.sinks.partitions import read_partition, replace_partition
from wardstat.sources.tables import Tables

LOAD_DDL = (
    "job_id string, run_date date, facility_id bigint, facility_name string, source_rows bigint, destination_rows bigint, "
    "other_rows bigint, matched boolean"
)


def _replace_rows(spark: SparkSession, report: DataFrame, target: str, ddl: str, spec: dict, facility_id: int) -> tuple[int, int, int]:
    """Replace one hospital's rows of a partition; returns the counts (recomputed, loaded, of other hospitals)."""
    key = "facility_id" if "facility_id" in report.columns else "facility_code"
    ours = F.coalesce(F.col(key).cast("string") == str(facility_id), F.lit(False))
    report = report.persist(StorageLevel.MEMORY_AND_DISK)  # one hospital's rows of one day
    try:
        source_rows = report.count()
        others = read_partition(spark, target, ddl, spec).where(~ours)
        replace_partition(report.unionByName(others.select(*report.columns)), target, spec)
    finally:
        report.unpersist()
    held = dict(read_partition(spark, target, ddl, spec).groupBy(ours).count().collect())
    return source_rows, held.get(True, 0), held.get(False, 0)


def load_hospital_night(
    spark: SparkSession, source_dir: str, facility_id: int, run_date: dt.date = DEFAULT_RUN_DATE, root: str | None = None
) -> DataFrame:
    """Recompute every nightly report of ``run_date`` for one hospital and replace only its rows.

    The rows of other hospitals stay as they are, also where this hospital's report is now empty. Each report
    has a ledger row of its own for this hospital, so the night's own ledger and its marks aren't touched.
    A report that fails is logged, and the others still run.
    """
    store, tables = Store.of(spark, root), Tables(spark, source_dir)
    named = tables.facilities.where(F.col("facility_id") == facility_id).select("facility_name").first()
    facility_name = named and named[0]
    rows = []
    for job_id, (build, schema_name) in DAILY_REPORTS.items():
        ctx = RunContext(job_id=job_id, run_date=run_date, facilities=(facility_id,))
        ddl, target, spec = OUTPUT_DDL[schema_name], store.target(job_id), {"report_date": ctx.report_date}
        outcome, others, error = LoadOutcome(f"{job_id}-{facility_id}", run_date, None, None), None, None
        try:
            create_table_if_absent(spark, target, ddl, list(spec))
            report = build(tables, run_date, [facility_id]).select(*output_columns(schema_name))
            outcome.source_rows, outcome.destination_rows, others = _replace_rows(spark, report, target, ddl, spec, facility_id)
            write_ledger_row(spark, store, outcome)
        except Exception as exc:  # logged below
            outcome.error = error = error_text(exc)
        task = ("compare_counts", error, outcome.source_rows, outcome.destination_rows)
        write_outcome_logs(spark, store, task_rows(spark, ctx, [task], facility_name or str(facility_id)), not outcome.matched)
        rows.append((job_id, run_date, facility_id, facility_name, outcome.source_rows, outcome.destination_rows, others, outcome.matched))
    return spark.createDataFrame(rows, LOAD_DDL)
