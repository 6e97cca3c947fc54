"""Nightly and monthly report jobs, each loaded as its own report partition.

A nightly job for ``run_date`` reports the day before and replaces exactly
that ``report_date`` partition of its target; a monthly job replaces its
(year, month) partition. Each run writes its ledger row, one success or
failure row per task and an alert on a mismatch (see ``audited_load``).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.context import DEFAULT_RUN_DATE, RunContext
from wardstat.functions.dates import previous_month
from wardstat.jobs.audited import audited_load, error_text, log_rejected_run, read_ledger
from wardstat.jobs.store import Store
from wardstat.plans import reports as R
from wardstat.schemas import OUTPUT_DDL, output_columns
from wardstat.sinks.partitions import read_partition, read_target
from wardstat.sources.tables import Tables

Builder = Callable[[Tables, dt.date, object], DataFrame]

# Report name -> (plan of the night, target schema name).
DAILY_REPORTS: dict[str, tuple[Builder, str]] = {
    "daily_outpatient_visits": (
        lambda t, d, f: R.daily_outpatient_visits(t.episodes, t.facilities, d, f), "daily_outpatient_visits"),
    "daily_prescriptions": (lambda t, d, f: R.daily_prescriptions(t.prescriptions, d, f), "daily_prescriptions"),
    "daily_lab_tests": (lambda t, d, f: R.daily_lab_tests(t.lab_requisitions, t.lab_tests, d, f), "daily_lab_tests"),
    "daily_admissions_discharges": (
        lambda t, d, f: R.daily_admissions_discharges(t.admissions, d, f), "daily_admissions_discharges"),
    "daily_billing_by_mode": (
        lambda t, d, f: R.daily_billing_by_mode(t.payments, t.payment_modes, d, f), "daily_billing_by_mode"),
    "average_bill_by_mode": (
        lambda t, d, f: R.average_bill_by_mode_for_run(t.payments, t.payment_modes, d, f), "average_bill_by_mode"),
    "daily_health_exchange": (
        lambda t, d, f: R.daily_health_exchange(t.care_context_log, t.profile_share_log, d, f), "daily_health_exchange"),
}


def _ordered(df: DataFrame, schema_name: str) -> DataFrame:
    return df.select(*output_columns(schema_name))


def _with_other_facilities(spark, report: DataFrame, target: str, ddl: str, spec: dict, facilities) -> DataFrame:
    """A run for some facilities keeps what the partition already has of the others."""
    if facilities is None:
        return report
    key = "facility_id" if "facility_id" in report.columns else "facility_code"
    codes = [str(code).strip() for code in facilities]
    ours = F.coalesce(F.col(key).cast("string").isin(codes), F.lit(False))
    return report.unionByName(read_partition(spark, target, ddl, spec).where(~ours).select(*report.columns))


def _facility_name(tables: Tables, facilities) -> str | None:
    """The hospital's name for the logs of a run for one facility."""
    if facilities is None or len(facilities) != 1:
        return None
    row = tables.facilities.where(F.col("facility_id").cast("string") == str(list(facilities)[0]).strip()).select("facility_name").first()
    return row and row[0]


def run_daily_report(
    spark: SparkSession,
    source_dir: str,
    name: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    facilities=None,
    root: str | None = None,
    raise_errors: bool = True,
) -> DataFrame:
    """Run one nightly report for ``run_date`` and return the rows its partition now holds."""
    build, schema_name = DAILY_REPORTS[name]
    store = Store.of(spark, root)
    ctx = RunContext(job_id=name, run_date=run_date)
    try:
        report = _ordered(build(Tables(spark, source_dir), run_date, facilities), schema_name)
    except Exception as exc:  # a report that cannot even be planned still logs its failure
        log_rejected_run(spark, store, ctx, "export_data", error_text(exc))
        raise
    spec = {"report_date": ctx.report_date}
    target = store.target(name)
    report = _with_other_facilities(spark, report, target, OUTPUT_DDL[schema_name], spec, facilities)
    facility_name = _facility_name(Tables(spark, source_dir), facilities)
    audited_load(spark, report, ctx, target, OUTPUT_DDL[schema_name], spec, store, facility_name, raise_errors)
    return _ordered(read_partition(spark, target, OUTPUT_DDL[schema_name], spec), schema_name)


def load_daily_outpatient_visits(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Yesterday's valid outpatient visits per valid facility, loaded and reconciled."""
    return run_daily_report(spark, source_dir, "daily_outpatient_visits", run_date, facilities)


def load_daily_prescriptions(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Yesterday's saved (not autosaved) prescriptions per facility, loaded and reconciled."""
    return run_daily_report(spark, source_dir, "daily_prescriptions", run_date, facilities)


def load_daily_lab_tests(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Yesterday's valid requisitions per facility and valid test, loaded with its date."""
    return run_daily_report(spark, source_dir, "daily_lab_tests", run_date, facilities)


def load_daily_admissions_discharges(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Yesterday's admissions beside status-16 discharges, where both sides have rows."""
    return run_daily_report(spark, source_dir, "daily_admissions_discharges", run_date, facilities)


def load_daily_billing_by_mode(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Yesterday's valid paid receipts summed per facility and valid mode name."""
    return run_daily_report(spark, source_dir, "daily_billing_by_mode", run_date, facilities)


def load_average_bill_by_mode(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Yesterday's receipts per facility and mode over the days of the run date's month."""
    return run_daily_report(spark, source_dir, "average_bill_by_mode", run_date, facilities)


def load_daily_health_exchange(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Yesterday's linked health records beside issued tokens, per facility code."""
    return run_daily_report(spark, source_dir, "daily_health_exchange", run_date, facilities)


def load_daily_health_exchange_strict(
    spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None, root=None, raise_on_reject: bool = False
):
    """The health-exchange job that refuses the night when a linking response is not JSON.

    A refused night writes no partition; it logs a failure row and an alert
    and returns no rows (or raises, with ``raise_on_reject``).
    """
    name, schema_name = "daily_health_exchange", "daily_health_exchange"
    t = Tables(spark, source_dir)
    day = run_date - dt.timedelta(days=1)
    bad = R.malformed_record_candidates(t.care_context_log, day, day, facilities).count()
    if bad:
        store = Store.of(spark, root)
        ctx = RunContext(job_id=f"{name}_strict", run_date=run_date)
        message = f"ValueError: {bad} linking response bodies of {day.isoformat()} are not valid JSON"
        log_rejected_run(spark, store, ctx, "export_data", message)
        if raise_on_reject:
            raise ValueError(message)
        return spark.createDataFrame([], OUTPUT_DDL[schema_name])
    return run_daily_report(spark, source_dir, name, run_date, facilities, root)


def _run_monthly(spark, source_dir, name, plan, run_date, schema_name, facilities=None, root=None) -> DataFrame:
    store = Store.of(spark, root)
    month = previous_month(run_date)
    ctx = RunContext(job_id=name, run_date=run_date)
    spec = {"year": month.year, "month": month.month}
    target = store.target(name)
    try:
        report = _ordered(plan(Tables(spark, source_dir)), schema_name)
    except Exception as exc:  # a report that cannot even be planned still logs its failure
        log_rejected_run(spark, store, ctx, "export_data", error_text(exc))
        raise
    report = _with_other_facilities(spark, report, target, OUTPUT_DDL[schema_name], spec, facilities)
    facility_name = _facility_name(Tables(spark, source_dir), facilities)
    audited_load(spark, report, ctx, target, OUTPUT_DDL[schema_name], spec, store, facility_name)
    return _ordered(read_partition(spark, target, OUTPUT_DDL[schema_name], spec), schema_name)


def load_monthly_average_visits(spark, source_dir, run_date=DEFAULT_RUN_DATE, run_ts=None, facilities=None):
    """Last month's valid non-Sunday visits per facility over the month's days, stamped with run_ts."""
    run_ts = run_ts or dt.datetime(run_date.year, run_date.month, run_date.day)

    def plan(t: Tables) -> DataFrame:
        return R.monthly_average_visits_for_run(t.episodes, run_date, run_ts, facilities)

    return _run_monthly(spark, source_dir, "monthly_average_visits", plan, run_date, "monthly_average_visits", facilities)


def load_monthly_lab_test_counts(spark, source_dir, run_date=DEFAULT_RUN_DATE, facilities=None):
    """Last month's valid requisitions per facility and valid test, loaded per month."""

    def plan(t: Tables) -> DataFrame:
        return R.monthly_lab_test_counts(t.lab_requisitions, t.lab_tests, run_date, facilities)

    return _run_monthly(spark, source_dir, "monthly_lab_test_counts", plan, run_date, "monthly_lab_test_counts", facilities)


NIGHT_DDL = "run_date date, batch bigint, job_id string"
_WHOLE_NIGHT = "*"


def _mark(spark: SparkSession, store: Store, run_date: dt.date, batch: int, job_id: str) -> None:
    spark.createDataFrame([(run_date, batch, job_id)], NIGHT_DDL).coalesce(1).write.mode("append").parquet(store.log("nights"))


def nightly_report_batch(spark, source_dir, run_date=DEFAULT_RUN_DATE, root=None) -> DataFrame:
    """Run every nightly report for ``run_date`` and return the night's reconciliation ledger.

    A night that was stopped goes on with the reports that it hadn't loaded; a finished
    night is loaded anew. A failing report is logged and the others still run.
    """
    store = Store.of(spark, root)
    names = list(DAILY_REPORTS)
    marks = read_target(spark, store.log("nights"), NIGHT_DDL).where(F.col("run_date") == F.lit(run_date))
    last = marks.groupBy("batch").agg(F.collect_set("job_id").alias("jobs")).orderBy(F.desc("batch")).first()
    if last is None or _WHOLE_NIGHT in last.jobs:
        batch, done = time.time_ns(), set()
    else:
        batch, done = last.batch, set(last.jobs)
    for name in names:
        if name in done:
            continue
        try:
            run_daily_report(spark, source_dir, name, run_date, None, store.root)
        except Exception:  # logged by the audited load; the night goes on
            continue
        _mark(spark, store, run_date, batch, name)
    _mark(spark, store, run_date, batch, _WHOLE_NIGHT)
    ledger = read_ledger(spark, store).where((F.col("run_date") == F.lit(run_date)) & F.col("job_id").isin(names))
    matched = F.coalesce(F.col("source_rows") == F.col("destination_rows"), F.lit(False))
    return ledger.select("job_id", "run_date", "source_rows", "destination_rows", matched.alias("matched"))
