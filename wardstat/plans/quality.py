"""Data-quality audits over the source tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _orphans(source_table: str, facts: DataFrame, key: str, master: DataFrame) -> DataFrame:
    """Fact keys the master join would drop: NULL, unknown, or only invalid in the master."""
    per_key = facts.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("orphan_rows"))
    flags = master.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.max(F.coalesce(F.col("is_valid") == 1, F.lit(False))).alias("any_valid")
    )
    joined = per_key.join(flags, "key_value", "left")
    reason = (
        F.when(F.col("key_value").isNull(), F.lit("null_key"))
        .when(F.col("any_valid").isNull(), F.lit("unknown"))
        .when(~F.col("any_valid"), F.lit("invalid"))
    )
    return joined.select(
        F.lit(source_table).alias("source_table"), F.col("key_value").cast("bigint"), reason.alias("reason"),
        F.col("orphan_rows").cast("bigint"),
    ).where(F.col("reason").isNotNull())


def master_join_orphans(episodes, facilities, lab_requisitions, lab_tests, payments, payment_modes) -> DataFrame:
    """Candidate fact rows that the reports' master joins silently drop, per table and key."""
    parts = [
        _orphans("episodes", episodes.where(F.col("is_valid") == 1), "facility_id", facilities),
        _orphans("lab_requisitions", lab_requisitions.where(F.col("is_valid") == 1), "test_code", lab_tests),
        _orphans(
            "payments", payments.where((F.col("is_valid") == 1) & (F.col("payment_status") == 1)), "mode_id", payment_modes
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def late_rows_missed(episodes, prescriptions, payments) -> DataFrame:
    """Per table, facility and day: qualifying rows recorded after that night's run began."""

    def side(name: str, df: DataFrame, ts: str, cond) -> DataFrame:
        day = F.to_date(ts)
        run_start = F.date_add(day, 1).cast("timestamp_ntz")
        return df.where(cond & F.col("facility_id").isNotNull()).select(
            F.lit(name).alias("source_table"), "facility_id", day.alias("report_date"),
            (F.col("recorded_ts") < run_start).alias("on_time"),
        )

    rows = reduce(
        DataFrame.unionByName,
        [
            side("episodes", episodes, "entry_ts", F.col("is_valid") == 1),
            side("prescriptions", prescriptions, "entry_ts", (F.col("is_valid") == 1) & (F.col("is_autosave") == 0)),
            side("payments", payments, "receipt_ts", (F.col("is_valid") == 1) & (F.col("payment_status") == 1)),
        ],
    )
    out = rows.groupBy("source_table", "facility_id", "report_date").agg(
        F.count(F.lit(1)).alias("final_rows"), F.count_if("on_time").cast("bigint").alias("on_time_rows")
    )
    return out.withColumn("missed_rows", F.col("final_rows") - F.col("on_time_rows")).where(F.col("missed_rows") > 0)


def repeated_rows(table_name: str, df: DataFrame, copy_key: str | None = None) -> DataFrame:
    """total, distinct (NULL equal to NULL, text exact) and repeated row counts of one table.

    With a ``copy_key``, an id that tells almost all rows apart, rows are compared by that
    id and a hash of all columns, so that long text columns aren't shuffled. Rows with one
    id and different values still count as different.
    """
    # A hash passes over NULLs, so it also takes which columns are NULL.
    content = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns)).alias("_content")
    columns = [copy_key, content] if copy_key else df.columns
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def repeated_row_audit(tables: dict[str, DataFrame], copy_keys: dict[str, str] | None = None) -> DataFrame:
    keys = copy_keys or {}
    return reduce(DataFrame.unionByName, [repeated_rows(n, df, keys.get(n)) for n, df in tables.items()])


def data_day_range(df: DataFrame, *ts_cols: str) -> tuple[dt.date | None, dt.date | None]:
    """First and last calendar date found in any of the timestamp columns.

    MIN and MAX of the raw columns (no per-row date conversion), read from
    one narrow column each.
    """
    aggs = []
    for c in ts_cols:
        aggs += [F.min(c), F.max(c)]
    row = df.agg(*aggs).first()
    lows = [v.date() for v in row[0::2] if v is not None]
    highs = [v.date() for v in row[1::2] if v is not None]
    return (min(lows) if lows else None, max(highs) if highs else None)


def content_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two tables with the same columns, in content or in number.

    Rows are equal if every column is, NULL equalling NULL. ``finding`` is ``lost`` (no row in the target), ``extra``
    (none in the source), ``repeated`` (the same contents, in other numbers) or ``changed``, with the columns whose
    sets of values differ. Both tables are dealt by key once; every later step works inside those partitions.
    """
    columns = source.columns
    side = lambda rows, at_source: rows.select(*columns, F.lit(at_source).alias("_s"), F.lit(1 - at_source).alias("_t"))
    rows = side(source, 1).unionByName(side(target, 0)).repartition(key)
    contents = rows.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    differs = F.max(F.col("_s") != F.col("_t")).over(Window.partitionBy(key))
    differing = contents.withColumn("_differs", differs).where("_differs")
    values = lambda count, name: F.array_sort(F.collect_set(F.when(F.col(count) > 0, F.struct(name))))
    changed = F.concat_ws(",", *(F.when(values("_s", c) != values("_t", c), F.lit(c)) for c in columns if c != key))
    found = differing.groupBy(key).agg(
        F.sum("_s").alias("source_rows"), F.sum("_t").alias("target_rows"),
        F.min((F.col("_s") > 0) & (F.col("_t") > 0)).alias("_same"), changed.alias("_changed"))
    finding = (F.when(F.col("target_rows") == 0, "lost").when(F.col("source_rows") == 0, "extra")
               .when(F.col("_same"), "repeated").otherwise("changed"))
    return found.select(
        key, finding.alias("finding"), "source_rows", "target_rows",
        F.when(finding == "changed", F.col("_changed")).alias("changed_columns"))
