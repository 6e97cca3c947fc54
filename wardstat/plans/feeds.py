"""What stopped arriving, and what failed on the way: silent hospitals and record linking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.json import is_json_object, is_valid_json, json_text
from wardstat.plans.reports import RECORD_API_KEY


def silent_hospital_feeds(facilities: DataFrame, sources: Mapping[str, tuple[DataFrame, str]], min_days: int = 3) -> DataFrame:
    """Stretches of ``min_days`` days and more on which a valid facility sent nothing to a source.

    ``sources`` maps a table's name to its rows and their time column. A gap lies behind the facility's first
    day in that source and ends before its next one, or with the source's last day.
    """
    days = None
    for name, (rows, ts) in sources.items():
        part = rows.select(F.lit(name).alias("source_table"), "facility_id", F.to_date(ts).alias("day")).distinct()
        days = part if days is None else days.unionAll(part)
    ends = days.groupBy("source_table").agg(F.max("day").alias("end"))
    watched = days.join(facilities.where("is_valid = 1").select("facility_id").distinct(), "facility_id")
    following = F.lead("day").over(Window.partitionBy("source_table", "facility_id").orderBy("day"))
    gaps = watched.withColumn("next", following).join(ends, "source_table")
    gap_end = F.coalesce(F.date_sub("next", 1), F.col("end"))
    gaps = gaps.select("source_table", "facility_id", F.date_add("day", 1).alias("gap_start"), gap_end.alias("gap_end"), "end")
    gaps = gaps.withColumn("silent_days", (F.datediff("gap_end", "gap_start") + 1).cast("bigint")).where(F.col("silent_days") >= min_days)
    return gaps.select("source_table", "facility_id", "gap_start", "gap_end", "silent_days", (F.col("gap_end") == F.col("end")).alias("still_silent"))


def record_linking_failures(care_context_log: DataFrame) -> DataFrame:
    """Failed record-linking attempts per day, facility code and cause, beside all attempts of that day and code.

    The first cause that applies counts: no body, a body that isn't JSON, an error code in it, anything else.
    """
    body = F.col("response_body")
    linked = (F.col("status") == "1") & is_json_object(body) & (json_text(body, ["acknowledgement", "status"]) == "SUCCESS")
    code = json_text(body, ["error", "code"])
    reason = (
        F.when(F.coalesce(linked, F.lit(False)), F.lit(None)).when(body.isNull(), "no_body")
        .when(~is_valid_json(body), "malformed").when(code.isNotNull(), "error").otherwise("other"))
    attempts = care_context_log.where((F.col("api_key") == RECORD_API_KEY) & (F.col("is_valid") == 1)).select(
        F.to_date("entry_ts").alias("report_date"), "facility_code", reason.alias("reason"), code.alias("code"))
    error_code = F.when(F.col("reason") == "error", F.col("code"))
    counts = attempts.groupBy("report_date", "facility_code", "reason", error_code.alias("error_code")).agg(F.count(F.lit(1)).alias("failed_count"))
    every = F.sum("failed_count").over(Window.partitionBy("report_date", "facility_code"))
    return counts.withColumn("attempt_count", every).where("reason IS NOT NULL")
