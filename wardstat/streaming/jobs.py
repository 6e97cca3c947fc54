"""Runnable streaming jobs: landed files in, append-only Parquet target out.

A micro-batch takes all files that have landed since the one before, so rows that land
together are judged by one clock, however many files and tables they are spread over. Each job writes through a checkpoint, so it can be stopped and started
again and resumes without loss or duplicates; with ``available_now`` it
processes everything landed so far and stops. Every job returns the target as
it stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.schemas import OUTPUT_DDL, source_schema
from wardstat.sources.tables import read_table
from wardstat.streaming import daily_counts as D
from wardstat.streaming.user_ingest import stream_user_profiles


def read_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """A stream of the Parquet files landed for ``table``."""
    return (
        spark.readStream.schema(source_schema(table))
        .option("recursiveFileLookup", "true")
        .parquet(f"{landing_dir.rstrip('/')}/{table}")
    )


def write_appends(df: DataFrame, target: str, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Append a stream to a Parquet target through a checkpoint; wait when draining what has landed."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(target)
    if available_now:
        query.awaitTermination()
    return query


def _finish(spark: SparkSession, target: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(target)


def run_stream_daily_visits(spark, landing_dir, target, checkpoint, lateness=D.DEFAULT_LATENESS, available_now=True):
    out = D.stream_daily_visits(read_landed(spark, landing_dir, "episodes"), lateness)
    write_appends(out, target, checkpoint, available_now)
    return _finish(spark, target, "report_date date, facility_id bigint, visit_count bigint")


def run_stream_daily_prescriptions(spark, landing_dir, target, checkpoint, lateness=D.DEFAULT_LATENESS, available_now=True):
    out = D.stream_daily_prescriptions(read_landed(spark, landing_dir, "prescriptions"), lateness)
    write_appends(out, target, checkpoint, available_now)
    return _finish(spark, target, "report_date date, facility_id bigint, prescription_count bigint")


def run_stream_billing_by_mode(
    spark, source_dir, landing_dir, target, checkpoint, lateness=D.DEFAULT_LATENESS, available_now=True
):
    modes = read_table(spark, source_dir, "payment_modes")
    out = D.stream_billing_by_mode(read_landed(spark, landing_dir, "payments"), modes, lateness)
    write_appends(out, target, checkpoint, available_now)
    return _finish(spark, target, OUTPUT_DDL["daily_billing_by_mode"])


def run_stream_lab_tests(spark, source_dir, landing_dir, target, checkpoint, lateness=D.DEFAULT_LATENESS, available_now=True):
    tests = read_table(spark, source_dir, "lab_tests")
    out = D.stream_lab_tests(read_landed(spark, landing_dir, "lab_requisitions"), tests, lateness)
    write_appends(out, target, checkpoint, available_now)
    return _finish(spark, target, OUTPUT_DDL["daily_lab_tests"])


def run_stream_health_exchange(spark, landing_dir, target, checkpoint, lateness=D.DEFAULT_LATENESS, available_now=True):
    care = read_landed(spark, landing_dir, "care_context_log")
    share = read_landed(spark, landing_dir, "profile_share_log")
    out = D.stream_health_exchange(care, share, lateness)
    write_appends(out, target, checkpoint, available_now)
    return _finish(spark, target, OUTPUT_DDL["daily_health_exchange"])


def run_stream_user_ingest(spark, landing_dir, target, quarantine, checkpoint, available_now=True) -> DataFrame:
    """Flatten newly landed payloads into the users target; rejected rows go to the quarantine."""
    payloads = read_landed(spark, landing_dir, "user_payloads")
    loaded, rejected = stream_user_profiles(payloads)
    write_appends(loaded, target, f"{checkpoint.rstrip('/')}/users", available_now)
    write_appends(rejected, quarantine, f"{checkpoint.rstrip('/')}/quarantine", available_now)
    return _finish(spark, target, OUTPUT_DDL["user_profiles"])
