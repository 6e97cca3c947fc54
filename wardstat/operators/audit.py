"""Reconciliation and audit over tables of task runs.

A task run row (see the ``task_runs`` schema) records one attempt of one task
of one job. These operators work on whole tables of them, so one Spark job
reconciles and logs every job and date at once. "Latest attempt" is taken with
``max_by`` over (run_ts, run_id), a plain aggregate that combines partially on
the map side, instead of a ranking window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.context import HOSPITAL_ZONE
from wardstat.functions.dates import local_date, to_zone_iso, utc_iso_micros
from wardstat.functions.text import html_text, optional_line

MISMATCH_NOTE = "Row count mismatch detected."
EXPORT_TASK = "export_data"
COMPARE_TASK = "compare_counts"


def is_error() -> Column:
    """The attempt raised: any non-NULL error text, the empty string included."""
    return F.col("error").isNotNull()


def is_mismatch() -> Column:
    """Both counts known and different."""
    src, dst = F.col("source_rows"), F.col("destination_rows")
    return F.coalesce(src.isNotNull() & dst.isNotNull() & (src != dst), F.lit(False))


def is_failure() -> Column:
    return is_error() | is_mismatch()


def success_log(runs: DataFrame) -> DataFrame:
    """One message row per attempt with no error and no count mismatch."""
    message = F.concat(
        F.lit("Task "), F.col("task_id"), F.lit(" in DAG "), F.col("job_id"),
        F.lit(" succeeded on "), utc_iso_micros("run_ts"), F.lit("."),
    )
    return runs.where(~is_failure()).select(
        "run_id", "job_id", "task_id", "run_ts", message.alias("message"), "facility_name"
    )


def failure_message() -> Column:
    return F.coalesce(F.col("error"), F.lit(MISMATCH_NOTE))


def failure_log(runs: DataFrame) -> DataFrame:
    """One row per failed attempt: the error text as stored, else a mismatch note."""
    return runs.where(is_failure()).select(
        "run_id", "job_id", "task_id", "run_ts", failure_message().alias("message"), "facility_name",
        F.col("retries").cast("int").alias("retry_count"),
    )


def alert_outbox(runs: DataFrame) -> DataFrame:
    """One alert (subject and HTML body) per failed attempt; delivery is someone else's job."""
    both_counts = F.col("source_rows").isNotNull() & F.col("destination_rows").isNotNull()
    lines = [
        F.lit("<h3>Task Failure or Row Mismatch</h3>\n"),
        F.concat(F.lit("<p>Task: "), html_text(F.col("task_id")), F.lit("<br>\n")),
        F.concat(F.lit("DAG: "), html_text(F.col("job_id")), F.lit("<br>\n")),
        F.concat(F.lit("Run time: "), utc_iso_micros("run_ts"), F.lit("<br>\n")),
        F.concat(F.lit("Retries: "), F.col("retries").cast("string"), F.lit("<br>\n")),
        F.concat(F.lit("Retry delay: "), F.col("retry_delay_s").cast("string"), F.lit(" seconds<br>\n")),
        F.concat(F.lit("Error: "), html_text(failure_message()), F.lit("<br>\n")),
        optional_line(
            both_counts,
            F.concat(
                F.lit("Source rows: "), F.col("source_rows").cast("string"), F.lit("<br>\n"),
                F.lit("Destination rows: "), F.col("destination_rows").cast("string"), F.lit("<br>\n"),
            ),
        ),
        F.lit("</p>"),
    ]
    return runs.where(is_failure()).select(
        "run_id", "job_id", "task_id", "run_ts",
        F.concat(F.lit("Alert: Task Failure or Row Mismatch in "), F.col("job_id")).alias("subject"),
        F.concat(*lines).alias("html_body"),
    )


def with_run_date(runs: DataFrame, zone: str = HOSPITAL_ZONE) -> DataFrame:
    """Add run_date: the calendar date of the UTC run time seen in the hospitals' zone."""
    return runs.withColumn("run_date", local_date("run_ts", zone))


def _latest(runs: DataFrame, task_id: str, value: str, zone: str) -> DataFrame:
    picked = with_run_date(runs.where((F.col("task_id") == task_id) & F.col(value).isNotNull()), zone)
    return picked.groupBy("job_id", "run_date").agg(
        F.max_by(value, F.struct("run_ts", "run_id")).alias(value)
    )


def ledger_source_counts(runs: DataFrame, zone: str = HOSPITAL_ZONE) -> DataFrame:
    """Ledger rows: per job and run date, the extract count of the latest export attempt."""
    latest = _latest(runs, EXPORT_TASK, "source_rows", zone)
    return latest.select(
        "job_id", "run_date", F.col("source_rows").cast("bigint"), F.lit(None).cast("bigint").alias("destination_rows")
    )


def destination_counts(runs: DataFrame, zone: str = HOSPITAL_ZONE) -> DataFrame:
    """Per job and run date, the loaded count of the latest count-comparison attempt."""
    return _latest(runs, COMPARE_TASK, "destination_rows", zone)


def ledger_update(ledger: DataFrame, counts: DataFrame) -> DataFrame:
    """Set destination_rows on matching ledger rows; never adds a row."""
    new = counts.select("job_id", "run_date", F.col("destination_rows").alias("_new_destination"))
    joined = ledger.join(new, ["job_id", "run_date"], "left")
    return joined.select(
        "job_id", "run_date", "source_rows",
        F.coalesce(F.col("_new_destination"), F.col("destination_rows")).cast("bigint").alias("destination_rows"),
    )


def reconcile_counts(source: DataFrame, destination: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Both counts per key present on either side, with a match verdict (NULL never matches)."""
    src = source.select(*keys, "source_rows")
    dst = destination.select(*keys, "destination_rows")
    out = src.join(dst, list(keys), "full")
    matched = F.coalesce(F.col("source_rows") == F.col("destination_rows"), F.lit(False))
    return out.select(*keys, "source_rows", "destination_rows", matched.alias("matched"))


def destination_count(target: DataFrame, date_col: str, days: DataFrame) -> DataFrame:
    """Rows the target holds per reporting day of ``days`` (column report_date); 0 when none."""
    counts = target.groupBy(F.col(date_col).alias("report_date")).agg(F.count(F.lit(1)).alias("row_count"))
    out = days.join(counts, "report_date", "left")
    return out.select("report_date", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def job_health_summary(runs: DataFrame) -> DataFrame:
    """Per job: attempts, errors, mismatches, last run and last problem."""
    problem = is_failure()
    return runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_error()).cast("bigint").alias("errors"),
        F.count_if(is_mismatch()).cast("bigint").alias("mismatches"),
        F.max("run_ts").alias("last_run_ts"),
        F.max(F.when(problem, F.col("run_ts"))).alias("last_problem_ts"),
    )


def run_time_local_iso(runs: DataFrame, zone: str = HOSPITAL_ZONE) -> DataFrame:
    """Each run's UTC time rendered in ``zone`` as ISO 8601 with offset, plus the local date."""
    return runs.select(
        "run_id", "run_ts", to_zone_iso("run_ts", zone).alias("run_local"), local_date("run_ts", zone).alias("run_local_date")
    )
