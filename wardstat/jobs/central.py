"""The nightly refresh of the central copies of all clinical and billing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.context import DEFAULT_RUN_DATE, RunContext
from wardstat.jobs.audited import LoadOutcome, error_text, task_rows, write_ledger_row, write_outcome_logs
from wardstat.jobs.store import Store
from wardstat.schemas import source_schema
from wardstat.sinks.partitions import partition_path, replace_partition
from wardstat.sources.tables import Tables

CENTRAL_TABLES = ("episodes", "prescriptions", "lab_requisitions", "admissions", "payments")
LOADED = "loaded"


def _known(rows: DataFrame, key: str, master: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether the master lists the row's key."""
    listed = master.select(F.col(key).alias("_listed")).distinct()
    joined = rows.join(listed, rows[key] == F.col("_listed"), "left")
    return joined.withColumn(flag, F.col("_listed").isNotNull()).drop("_listed")


def with_outcome(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``outcome``: the first fault of a row, or ``loaded``."""
    judged = _known(rows, "facility_id", tables.facilities, "_hospital")
    faults: list[tuple[Column, str]] = [(~F.col("_hospital"), "no_hospital")]
    for key, master in (("test_code", "lab_tests"), ("mode_id", "payment_modes")):
        if key in rows.columns:
            judged = _known(judged, key, getattr(tables, master), "_code")
            faults.append((~F.col("_code"), "unknown_code"))
    if "discharge_ts" in rows.columns:
        faults.append((F.col("discharge_ts") < F.col("admit_ts"), "bad_period"))
    outcome = F.coalesce(*(F.when(fault, F.lit(name)) for fault, name in faults), F.lit(LOADED))
    return judged.select(*rows.columns, outcome.alias("outcome"))


def central_path(store: Store, table: str) -> str:
    """Folder of a central table; it has the source's columns."""
    return partition_path(store.target("central"), {"source_table": table})


def _refresh(spark: SparkSession, tables: Tables, table: str, store: Store, outcome: LoadOutcome) -> tuple[dict[str, int], int]:
    """Replace one central table and its quarantine; returns the rows per outcome, and how many the central table holds."""
    source = getattr(tables, table).select(*source_schema(table).fieldNames())
    judged = with_outcome(source, tables)
    spec = {"source_table": table}
    outcome.source_rows = source.count()
    # The condition moves below the removal of copies, so the second pass only shuffles faulty rows.
    loaded = replace_partition(judged.where(F.col("outcome") == LOADED).drop("outcome").distinct(), store.target("central"), spec)
    quarantine = store.target("central_quarantine")
    replace_partition(judged.where(F.col("outcome") != LOADED).distinct(), quarantine, spec)
    outcome.destination_rows = spark.read.schema(source.schema).parquet(central_path(store, table)).count()
    aside = spark.read.schema(judged.schema).parquet(partition_path(quarantine, spec)).groupBy("outcome").count()
    counts = {LOADED: loaded, **dict(aside.collect())}
    counts["repeated"] = outcome.source_rows - sum(counts.values())
    return counts, loaded


def central_tables_refresh(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, root=None) -> DataFrame:
    """Copy the clinical and billing tables to the central store, and say what became of every source row.

    Of equal rows one is kept and the others count as ``repeated``. Rows of unknown hospitals (``no_hospital``), with
    codes that no master lists (``unknown_code``) or with a discharge before admission (``bad_period``) go to a
    quarantine with that outcome. New files are swapped in when their write commits, so a failed
    run leaves the earlier copy. A table that fails is logged, the others are still refreshed, and
    the first error is raised at the end.
    """
    store, tables = Store.of(spark, root), Tables(spark, source_dir)
    rows, errors = [], []
    for table in CENTRAL_TABLES:
        ctx = RunContext(job_id=f"central_{table}", run_date=run_date)
        outcome, loaded, error = LoadOutcome(ctx.job_id, run_date, None, None), None, None
        try:
            counts, loaded = _refresh(spark, tables, table, store, outcome)
            write_ledger_row(spark, store, outcome)
            rows += [(table, name, count) for name, count in counts.items() if count]
        except Exception as exc:  # raised after the other tables
            errors.append(exc)
            error = error_text(exc)
        task = ("compare_counts", error, loaded, outcome.destination_rows)
        write_outcome_logs(spark, store, task_rows(spark, ctx, [task]), error is not None or loaded != outcome.destination_rows)
    if errors:
        raise errors[0]
    return spark.createDataFrame(rows, "source_table string, outcome string, row_count bigint")
