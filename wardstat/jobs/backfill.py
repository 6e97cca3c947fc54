"""Backfills: rebuild a report for every day (or month) of a range in one pass.

The range plan groups by day, so the union over days costs one scan and one
shuffle per aggregate, not one job per day. Loaded backfills replace exactly
the report_date partitions of the range (days without rows become empty) and
write one ledger row per report date.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.dates import next_month
from wardstat.jobs.store import Store
from wardstat.plans import reports as R
from wardstat.plans.quality import data_day_range
from wardstat.schemas import OUTPUT_DDL, output_columns
from wardstat.sinks.files import create_table_if_absent
from wardstat.sinks.partitions import empty_day_partitions, read_target
from wardstat.sources.tables import Tables


def _columns(schema_name: str) -> list[str]:
    return output_columns(schema_name)


def _range(df: DataFrame, start, end, *ts_cols) -> tuple[dt.date, dt.date]:
    if start is None or end is None:
        low, high = data_day_range(df, *ts_cols)
        start = start or low
        end = end or high
    return start, end


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _write_tasks(spark: SparkSession, start: dt.date, end: dt.date) -> int:
    """Writer tasks for a range of day partitions: one day per task at most, all cores busy."""
    return max(1, min((end - start).days + 1, spark.sparkContext.defaultParallelism))


def load_day_range(
    spark: SparkSession, report: DataFrame, job_id: str, schema_name: str, start: dt.date, end: dt.date, root=None
) -> DataFrame:
    """Replace the report_date partitions start..end of the job's target; ledger row per date.

    Days with rows are replaced by one dynamic overwrite (each partition swapped
    in at commit). A day of the range that still holds rows from an earlier run
    but has none now is emptied; a day that never had a partition needs
    nothing, since it already reads empty. The report is cached once, so its
    per-day source counts do not recompute it. The ledger (source beside loaded
    rows for every day of the range) is a join of DataFrames written in one job.
    """
    store = Store.of(spark, root)
    ddl = OUTPUT_DDL[schema_name]
    target = store.target(job_id)
    create_table_if_absent(spark, target, ddl, ["report_date"])
    in_range = F.col("report_date").between(F.lit(start), F.lit(end))
    report = report.select(*_columns(schema_name)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            report.repartition(_write_tasks(spark, start, end), "report_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(target)
        )
        new_days = report.select("report_date").distinct()
        held = read_target(spark, target, ddl).where(in_range).select("report_date").distinct()
        stale = [r.report_date for r in held.join(new_days, "report_date", "left_anti").collect()]
        empty_day_partitions(report, target, "report_date", sorted(stale))
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("report_date")
        )
        source_counts = report.groupBy("report_date").agg(F.count(F.lit(1)).alias("source_rows"))
        loaded = read_target(spark, target, ddl).where(in_range)
        dest_counts = loaded.groupBy("report_date").agg(F.count(F.lit(1)).alias("destination_rows"))
        ledger = days.join(source_counts, "report_date", "left").join(dest_counts, "report_date", "left").select(
            F.lit(job_id).alias("job_id"),
            F.date_add("report_date", 1).alias("run_date"),
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce("destination_rows", F.lit(0)).cast("bigint").alias("destination_rows"),
        )
        (
            ledger.repartition(_write_tasks(spark, start, end), "run_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("job_id", "run_date")
            .parquet(store.ledger)
        )
    finally:
        report.unpersist()
    return read_target(spark, target, ddl).where(in_range).select(*_columns(schema_name))


def outpatient_visits_backfill(spark, source_dir, start_date=None, end_date=None, root=None) -> DataFrame:
    """Rebuild daily outpatient visits for every day of the range, all facilities."""
    t = Tables(spark, source_dir)
    start, end = _range(t.episodes, start_date, end_date, "entry_ts")
    report = R.outpatient_visits(t.episodes, t.facilities, start, end)
    return load_day_range(spark, report, "daily_outpatient_visits", "daily_outpatient_visits", start, end, root)


def prescriptions_backfill(spark, source_dir, start_date=None, end_date=None, root=None) -> DataFrame:
    """Rebuild daily prescriptions for every day of the range, all facilities."""
    t = Tables(spark, source_dir)
    start, end = _range(t.prescriptions, start_date, end_date, "entry_ts")
    report = R.prescriptions(t.prescriptions, start, end)
    return load_day_range(spark, report, "daily_prescriptions", "daily_prescriptions", start, end, root)


def lab_tests_backfill(spark, source_dir, start_date=None, end_date=None, root=None) -> DataFrame:
    """Rebuild the daily lab test report for every day of the range, all facilities."""
    t = Tables(spark, source_dir)
    start, end = _range(t.lab_requisitions, start_date, end_date, "entry_ts")
    report = R.lab_tests_by_day(t.lab_requisitions, t.lab_tests, start, end)
    return load_day_range(spark, report, "daily_lab_tests", "daily_lab_tests", start, end, root)


def admissions_discharges_backfill(spark, source_dir, start_date=None, end_date=None, root=None) -> DataFrame:
    """Rebuild daily admissions and discharges for every day of the range, all facilities."""
    t = Tables(spark, source_dir)
    start, end = _range(t.admissions, start_date, end_date, "admit_ts", "discharge_ts")
    report = R.admissions_discharges(t.admissions, start, end)
    return load_day_range(spark, report, "daily_admissions_discharges", "daily_admissions_discharges", start, end, root)


def billing_by_mode_backfill(spark, source_dir, start_date=None, end_date=None, root=None) -> DataFrame:
    """Rebuild daily billing by mode for every day of the range, all facilities."""
    t = Tables(spark, source_dir)
    start, end = _range(t.payments, start_date, end_date, "receipt_ts")
    report = R.billing_by_mode(t.payments, t.payment_modes, start, end)
    return load_day_range(spark, report, "daily_billing_by_mode", "daily_billing_by_mode", start, end, root)


def average_bill_by_mode_backfill(spark, source_dir, start_date=None, end_date=None) -> DataFrame:
    """Average bill by mode for every day of the range, each night with its own divisor."""
    t = Tables(spark, source_dir)
    start, end = _range(t.payments, start_date, end_date, "receipt_ts")
    return R.average_bill_by_mode(t.payments, t.payment_modes, start, end)


def health_exchange_backfill(spark, source_dir, start_date=None, end_date=None) -> DataFrame:
    """Linked records beside tokens for every day of the range and every facility code."""
    t = Tables(spark, source_dir)
    care, share = t.care_context_log, t.profile_share_log
    if start_date is None or end_date is None:
        lows, highs = zip(data_day_range(care, "entry_ts"), data_day_range(share, "entry_ts"))
        lows = [v for v in lows if v is not None]
        highs = [v for v in highs if v is not None]
        start_date = start_date or min(lows)
        end_date = end_date or max(highs)
    return R.health_exchange(care, share, start_date, end_date)


def monthly_average_visits_backfill(spark, source_dir, first_month=None, last_month=None, run_ts=None) -> DataFrame:
    """Monthly average visits for every month of the range, as if run on the 1st of the next month."""
    t = Tables(spark, source_dir)
    if first_month is None or last_month is None:
        low, high = data_day_range(t.episodes, "entry_ts")
        first_month = first_month or low
        last_month = last_month or high
    first_month, last_month = first_month.replace(day=1), last_month.replace(day=1)
    run_ts = run_ts or dt.datetime.combine(next_month(last_month), dt.time())
    return R.monthly_average_visits(t.episodes, first_month, last_month, run_ts)
