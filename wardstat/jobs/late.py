"""Catch-up loads for late arrivals.

A nightly report counts only the rows that had arrived by midnight. This job
finds, per report, the days that have qualifying rows recorded after their
night's run started, recomputes only those days in one grouped pass, swaps
their partitions in (dynamic overwrite, so other days are untouched) and writes
a ledger row per reloaded day. Each run logs how far it has read the tables by
their recording time, so the next one looks only at rows recorded since.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.jobs.store import Store
from wardstat.plans import quality
from wardstat.plans import reports as R
from wardstat.schemas import OUTPUT_DDL, output_columns
from wardstat.sinks.files import create_table_if_absent
from wardstat.sinks.partitions import empty_day_partitions, read_target
from wardstat.sources.tables import Tables

# Report job -> (source table whose late rows it misses, plan over a day range).
LATE_RELOADS = {
    "daily_outpatient_visits": ("episodes", lambda t, s, e: R.outpatient_visits(t.episodes, t.facilities, s, e)),
    "daily_prescriptions": ("prescriptions", lambda t, s, e: R.prescriptions(t.prescriptions, s, e)),
    "daily_billing_by_mode": ("payments", lambda t, s, e: R.billing_by_mode(t.payments, t.payment_modes, s, e)),
    "average_bill_by_mode": ("payments", lambda t, s, e: R.average_bill_by_mode(t.payments, t.payment_modes, s, e)),
}

# One row per run and source table: the latest recording time it has read, and the days it reloaded.
LATE_RELOADS_DDL = "load_id bigint, source_dir string, source_table string, seen_ts timestamp_ntz, report_dates array<date>"


def reload_days(spark: SparkSession, report: DataFrame, job_id: str, days: DataFrame, root=None) -> DataFrame:
    """Swap in the partitions of ``days`` (column report_date) from ``report``; ledger row per day.

    A day that has no report rows any more is emptied. Returns the ledger rows of those days as written.
    """
    store = Store.of(spark, root)
    ddl = OUTPUT_DDL[job_id]
    target = store.target(job_id)
    create_table_if_absent(spark, target, ddl, ["report_date"])
    chosen = report.join(days, "report_date", "left_semi").select(*output_columns(job_id))
    chosen = chosen.repartition(spark.sparkContext.defaultParallelism, "report_date").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(target)
        held = read_target(spark, target, ddl).select("report_date").distinct().join(days, "report_date", "left_semi")
        without_rows = held.join(chosen.select("report_date").distinct(), "report_date", "left_anti")
        empty_day_partitions(chosen, target, "report_date", [day for (day,) in without_rows.collect()])
        source = chosen.groupBy("report_date").agg(F.count(F.lit(1)).alias("source_rows"))
        loaded = read_target(spark, target, ddl).join(days, "report_date", "left_semi")
        dest = loaded.groupBy("report_date").agg(F.count(F.lit(1)).alias("destination_rows"))
        ledger = days.join(source, "report_date", "left").join(dest, "report_date", "left").select(
            F.lit(job_id).alias("job_id"),
            F.date_add("report_date", 1).alias("run_date"),
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce("destination_rows", F.lit(0)).cast("bigint").alias("destination_rows"),
        )
        ledger.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "job_id", "run_date"
        ).parquet(store.ledger)
    finally:
        chosen.unpersist()
    run_dates = days.select(F.date_add("report_date", 1).alias("run_date"))
    written = read_target(spark, store.ledger, OUTPUT_DDL["ledger"]).where(F.col("job_id") == job_id)
    return written.join(run_dates, "run_date", "left_semi").select(
        "job_id", F.date_sub("run_date", 1).alias("report_date"), "source_rows", "destination_rows"
    )


def late_day_reload(spark: SparkSession, source_dir: str, root=None) -> DataFrame:
    """Reload every report day that has qualifying rows recorded after its night ran.

    Returns the ledger rows of all days reloaded so far. Only rows recorded since the last
    run over the same ``source_dir`` are read for it, so a run without new ones reloads
    nothing; a run over another folder starts anew. Rows must become visible in the order
    of ``recorded_ts``; one without it reloads its day in every run.
    """
    store = Store.of(spark, root)
    t = Tables(spark, source_dir)
    log = store.log("late_reloads")
    earlier = read_target(spark, log, LATE_RELOADS_DDL)
    others = earlier.where(F.col("source_dir") != source_dir).agg(F.coalesce(F.max("load_id"), F.lit(0))).first()[0]
    seen = dict(earlier.where(F.col("load_id") > others).groupBy("source_table").agg(F.max("seen_ts")).collect())
    new, latest = {}, {}
    for name in ("episodes", "prescriptions", "payments"):
        rows = getattr(t, name)
        if seen.get(name) is not None:
            rows = rows.where(F.col("recorded_ts").isNull() | (F.col("recorded_ts") > F.lit(seen[name]).cast("timestamp_ntz")))
        latest[name] = rows.agg(F.max("recorded_ts")).first()[0] or seen.get(name)
        new[name] = rows.where(F.col("recorded_ts").isNull() | (F.col("recorded_ts") <= F.lit(latest[name]).cast("timestamp_ntz")))
    late = quality.late_rows_missed(**new).groupBy("source_table").agg(F.collect_set("report_date"))
    late = dict(late.collect())
    for job_id, (table, plan) in LATE_RELOADS.items():
        if table in late:
            days = spark.createDataFrame([(day,) for day in late[table]], "report_date date")
            reload_days(spark, plan(t, min(late[table]), max(late[table])), job_id, days, root)
    run = time.time_ns()
    done = [(run, source_dir, name, latest[name], late.get(name, [])) for name in new]
    spark.createDataFrame(done, LATE_RELOADS_DDL).coalesce(1).write.mode("append").parquet(log)
    reloaded = read_target(spark, log, LATE_RELOADS_DDL).where(F.col("load_id") > others)
    reloaded = reloaded.select("source_table", F.explode("report_dates").alias("report_date")).distinct()
    tables = F.create_map(*(F.lit(text) for job_id, (table, _) in LATE_RELOADS.items() for text in (job_id, table)))
    ledger = read_target(spark, store.ledger, OUTPUT_DDL["ledger"]).where(F.col("job_id").isin(*LATE_RELOADS))
    ledger = ledger.withColumns({"source_table": tables[F.col("job_id")], "report_date": F.date_sub("run_date", 1)})
    return ledger.join(reloaded, ["source_table", "report_date"], "left_semi").select(
        "job_id", "report_date", "source_rows", "destination_rows"
    )
