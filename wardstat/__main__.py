"""Command line: run one job against a folder of source tables.

    spark-submit --py-files wardstat.zip wardstat/__main__.py run daily_billing_by_mode \
        --source /data/hospital --run-date 2025-03-01
    python -m wardstat run nightly_report_batch --source /data/hospital --root /shared/wardstat
    python -m wardstat list

The job's result is shown (``--show N`` rows) or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from wardstat.jobs import backfill, ingest, late, nightly, queries, runs, transfer

JOBS = {
    "daily_outpatient_visits": nightly.load_daily_outpatient_visits,
    "daily_prescriptions": nightly.load_daily_prescriptions,
    "daily_lab_tests": nightly.load_daily_lab_tests,
    "daily_admissions_discharges": nightly.load_daily_admissions_discharges,
    "daily_billing_by_mode": nightly.load_daily_billing_by_mode,
    "average_bill_by_mode": nightly.load_average_bill_by_mode,
    "daily_health_exchange": nightly.load_daily_health_exchange,
    "daily_health_exchange_strict": nightly.load_daily_health_exchange_strict,
    "monthly_average_visits": nightly.load_monthly_average_visits,
    "monthly_lab_test_counts": nightly.load_monthly_lab_test_counts,
    "nightly_report_batch": nightly.nightly_report_batch,
    "late_day_reload": late.late_day_reload,
    "outpatient_visit_history": transfer.load_outpatient_visit_history,
    "destination_day_counts": transfer.destination_day_counts,
    "csv_staging_roundtrip": transfer.csv_staging_roundtrip,
    "table_count_check": transfer.table_count_check,
    "outpatient_visits_backfill": backfill.outpatient_visits_backfill,
    "prescriptions_backfill": backfill.prescriptions_backfill,
    "lab_tests_backfill": backfill.lab_tests_backfill,
    "admissions_discharges_backfill": backfill.admissions_discharges_backfill,
    "billing_by_mode_backfill": backfill.billing_by_mode_backfill,
    "average_bill_by_mode_backfill": backfill.average_bill_by_mode_backfill,
    "health_exchange_backfill": backfill.health_exchange_backfill,
    "monthly_average_visits_backfill": backfill.monthly_average_visits_backfill,
    "monthly_average_visits_full_last_day": queries.monthly_average_visits_full_last_day,
    "monthly_average_visits_working_days": queries.monthly_average_visits_working_days,
    "average_bill_by_mode_whole_month": queries.average_bill_by_mode_whole_month,
    "monthly_billing_by_mode": queries.monthly_billing_by_mode,
    "daily_admissions_discharges_one_sided": queries.daily_admissions_discharges_one_sided,
    "daily_health_exchange_one_sided": queries.daily_health_exchange_one_sided,
    "care_context_response_quarantine": queries.care_context_response_quarantine,
    "facility_daily_activity": queries.facility_daily_activity,
    "facility_monthly_activity": queries.facility_monthly_activity,
    "master_join_orphans": queries.master_join_orphans,
    "late_rows_missed": queries.late_rows_missed,
    "repeated_row_audit": queries.repeated_row_audit,
    "ledger_source_counts": runs.ledger_source_counts,
    "ledger_update": runs.ledger_update,
    "reconcile_counts": runs.reconcile_counts,
    "success_log": runs.success_log,
    "failure_log": runs.failure_log,
    "alert_outbox": runs.alert_outbox,
    "run_time_local_iso": runs.run_time_local_iso,
    "job_health_summary": runs.job_health_summary,
    "user_profile_ingest": ingest.user_profile_ingest,
    "user_profile_ingest_keep_password": ingest.user_profile_ingest_keep_password,
    "user_payload_quarantine": ingest.user_payload_quarantine,
    "user_payload_parse": ingest.user_payload_parse,
}

DATE_PARAMS = ("run_date", "start_date", "end_date", "first_month", "last_month")
TIME_PARAMS = ("run_ts", "loaded_at")


def job_kwargs(fn, args: argparse.Namespace) -> dict:
    """Keyword arguments the job accepts, taken from the parsed options that were given."""
    accepted = inspect.signature(fn).parameters
    out = {}
    for name in DATE_PARAMS:
        value = getattr(args, name)
        if value is not None and name in accepted:
            out[name] = dt.date.fromisoformat(value)
    for name in TIME_PARAMS:
        value = getattr(args, name)
        if value is not None and name in accepted:
            out[name] = dt.datetime.fromisoformat(value)
    if args.facilities and "facilities" in accepted:
        out["facilities"] = [int(f) for f in args.facilities.split(",")]
    return out


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wardstat", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True, help="folder with one Parquet dataset per source table")
    run.add_argument("--root", help="shared folder for targets, ledger and logs (default: spark.checkpoint.dir)")
    for name in DATE_PARAMS:
        run.add_argument(f"--{name.replace('_', '-')}", dest=name, help="yyyy-mm-dd")
    for name in TIME_PARAMS:
        run.add_argument(f"--{name.replace('_', '-')}", dest=name, help="yyyy-mm-ddTHH:MM:SS")
    run.add_argument("--facilities", help="comma-separated facility ids (default: all)")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    from pyspark.sql import SparkSession

    from wardstat.session import ROOT_CONF, session_settings

    builder = SparkSession.builder.appName(f"wardstat-{args.job}")
    for key, value in session_settings().items():
        if key != "spark.sql.shuffle.partitions":
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.root:
        spark.conf.set(ROOT_CONF, args.root)
    fn = JOBS[args.job]
    result = fn(spark, args.source, **job_kwargs(fn, args))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
