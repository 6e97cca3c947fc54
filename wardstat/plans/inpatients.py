"""Reports on inpatient stays: who is in the hospital at midnight, who comes back, and how stays end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.dates import ntz
from wardstat.plans.reports import DISCHARGED_STATUS

STILL_ADMITTED_STATUS = 12
TRANSFERRED_STATUS, LEFT_STATUS, DIED_STATUS = 17, 19, 21


def inpatient_daily_census(admissions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Different inpatients per facility at the end of each day from ``start`` to ``end``.

    Every stay is an interval of nights. A patient's overlapping intervals are merged, so the
    census is a running sum of their starts and ends; days are only spread out at the very end.
    """
    ended = F.col("discharge_ts") >= F.col("admit_ts")
    still_there = F.col("discharge_ts").isNull() & (F.col("status_code") == STILL_ADMITTED_STATUS)
    stays = admissions.where((F.col("is_valid") == 1) & F.col("facility_id").isNotNull() & (ended | still_there))
    last = F.coalesce(F.date_sub(F.to_date("discharge_ts"), 1), F.lit(end))
    nights = stays.select(
        "facility_id", "patient_id",
        F.greatest(F.to_date("admit_ts"), F.lit(start)).alias("first"), F.least(last, F.lit(end)).alias("last"))
    nights = nights.where("first <= last").groupBy("facility_id", "patient_id", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("facility_id", "patient_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    new_stretch = F.coalesce(F.col("first") > F.date_add(F.max("last").over(earlier), 1), F.lit(True))
    upto = Window.partitionBy("facility_id", "patient_id").orderBy("first")
    merged = nights.withColumn("new", new_stretch.cast("int")).withColumn("stretch", F.sum("new").over(upto))
    merged = merged.groupBy("facility_id", "patient_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    changes = merged.select("facility_id", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy("facility_id", "c.day").agg(F.sum("c.change").alias("change"))
    days = Window.partitionBy("facility_id").orderBy("day")
    levels = changes.select(
        "facility_id", "day", F.sum("change").over(days).alias("inpatient_count"), F.lead("day").over(days).alias("until"))
    levels = levels.where("inpatient_count > 0")
    return levels.select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("report_date"), "facility_id", "inpatient_count")


def readmissions_within_30_days(admissions: DataFrame, last_admission: dt.datetime | None) -> DataFrame:
    """Per facility and month of discharge: discharges, and how many led to another admission anywhere within 30 days.

    ``last_admission`` is the latest admission known; months whose 30 days reach beyond it are
    marked as not yet followed up. One pass over each patient's events in falling time finds
    the next admission of every discharge, so no two stays are paired.
    """
    valid = admissions.where("is_valid = 1")
    discharged = valid.where(
        (F.col("status_code") == DISCHARGED_STATUS) & F.col("facility_id").isNotNull() & (F.col("discharge_ts") >= F.col("admit_ts")))
    nothing = F.lit(None).cast("timestamp_ntz")
    discharges = discharged.dropDuplicates().select(
        "patient_id", "facility_id", F.col("discharge_ts").alias("at"), F.lit(0).alias("kind"), nothing.alias("admitted"))
    admitted = valid.select("patient_id", F.col("admit_ts").alias("at")).distinct().select(
        "patient_id", F.lit(None).cast("bigint").alias("facility_id"), "at", F.lit(1).alias("kind"), F.col("at").alias("admitted"))
    # At equal times the discharge comes first, so it doesn't see that admission.
    later = Window.partitionBy("patient_id").orderBy(F.desc("at"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = discharges.unionAll(admitted).withColumn("next", F.min("admitted").over(later)).where("kind = 0")
    back = F.coalesce(F.col("next") <= F.col("at") + F.expr("INTERVAL 720 HOURS"), F.lit(False))
    counts = events.groupBy("facility_id", F.year("at").alias("year"), F.month("at").alias("month")).agg(
        F.count(F.lit(1)).alias("discharge_count"), F.count_if(back).alias("readmitted_count"))
    month_after = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    followed = F.lit(False) if last_admission is None else F.date_add(month_after, 30).cast("timestamp_ntz") <= ntz(last_admission)
    return counts.select(
        "facility_id", "year", "month", "discharge_count", "readmitted_count",
        (F.col("readmitted_count") / F.col("discharge_count")).alias("readmission_rate"), followed.alias("follow_up_complete"))


def inpatient_outcomes(admissions: DataFrame) -> DataFrame:
    """Per facility and month of discharge: how ended stays ended, and their mean and median length in days."""
    codes = {"discharged": DISCHARGED_STATUS, "transferred": TRANSFERRED_STATUS, "left": LEFT_STATUS, "died": DIED_STATUS}
    ended = admissions.where(
        (F.col("is_valid") == 1) & F.col("facility_id").isNotNull() & F.col("status_code").isin(*codes.values())
        & (F.col("discharge_ts") >= F.col("admit_ts"))).dropDuplicates()
    micros = F.timestamp_diff("MICROSECOND", F.col("admit_ts"), F.col("discharge_ts"))
    ended = ended.withColumn("days", micros / F.lit(86_400_000_000.0))
    return ended.groupBy("facility_id", F.year("discharge_ts").alias("year"), F.month("discharge_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("stay_count"),
        *(F.count_if(F.col("status_code") == code).alias(f"{name}_count") for name, code in codes.items()),
        F.mean("days").alias("mean_days"), F.median("days").alias("median_days"))
