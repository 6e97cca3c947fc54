"""Reports on outpatient visits over all history: new patients, waiting times, and a forecast of the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.dates import ntz

#: Weeks of history behind a forecast, and how many weeks' worth of trust the expected share of a weekday gets.
FORECAST_WEEKS = 8
PRIOR_WEEKS = 32


def _visits(episodes: DataFrame) -> DataFrame:
    return episodes.where("is_valid = 1 AND facility_id IS NOT NULL AND patient_id IS NOT NULL")


def new_and_returning_patients(episodes: DataFrame) -> DataFrame:
    """Per facility and month: different patients, and how many of them were never there before."""
    months = _visits(episodes).groupBy("facility_id", "patient_id").agg(F.collect_set(F.trunc(F.to_date("entry_ts"), "month")).alias("months"))
    seen = months.select("facility_id", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = seen.groupBy("facility_id", "month").agg(
        F.count(F.lit(1)).alias("patient_count"), F.count_if(F.col("month") == F.col("first")).alias("new_count"))
    return counts.select(
        "facility_id", F.year("month").alias("year"), F.month("month").alias("month"), "patient_count", "new_count",
        (F.col("patient_count") - F.col("new_count")).alias("returning_count"))


def outpatient_waiting_times(episodes: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per facility and month: how long patients wait from registration to the doctor's first prescription.

    A wait ends on the day it began. Midnight stands for an unknown time, so registrations
    at 00:00:00 are left out; copies of an episode count once. ``median_minutes`` and
    ``p90_minutes`` are waits that occurred, NULL where nobody was seen. Registrations and
    prescriptions of a patient's day meet by one shuffle and are not joined in pairs.
    """
    day = F.to_date("entry_ts").alias("day")
    registered = _visits(episodes).where(F.col("entry_ts") != F.to_date("entry_ts").cast("timestamp_ntz"))
    registered = registered.select("facility_id", "patient_id", day, "entry_ts", "episode_no")
    seen = prescriptions.where("is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL AND patient_id IS NOT NULL")
    seen = seen.select("facility_id", "patient_id", day, "entry_ts", F.lit(None).cast("bigint").alias("episode_no"))
    visit_day = ["facility_id", "patient_id", "day"]
    events = registered.unionByName(seen).repartition(*visit_day).distinct()
    # From the last event of the day back to each registration, those at the same moment included.
    onwards = Window.partitionBy(*visit_day).orderBy(F.desc("entry_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min(F.when(F.col("episode_no").isNull(), F.col("entry_ts"))).over(onwards)
    waits = events.withColumn("seen_ts", first).where("episode_no IS NOT NULL")
    minutes = "extract(HOUR FROM seen_ts - entry_ts) * 60 + extract(MINUTE FROM seen_ts - entry_ts) + extract(SECOND FROM seen_ts - entry_ts) / 60D"
    waits = waits.withColumn("minutes", F.expr(minutes))
    return waits.groupBy("facility_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("registration_count"), F.count("seen_ts").alias("seen_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").alias("median_minutes"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY minutes)").alias("p90_minutes"))


def outpatient_visit_forecast(episodes: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected visits of each facility on the seven days from ``as_of`` on.

    Learns only from rows that happened and had arrived before ``as_of``. A facility's own mean of
    a weekday over the last weeks is drawn towards its weekly level times the share that
    the weekday has in the whole network, which steadies small hospitals. The driver gets the
    network's seven weekday sums.
    """
    known = _visits(episodes).where((F.col("entry_ts") < ntz(as_of)) & (F.col("recorded_ts") < ntz(as_of)))
    since = as_of - dt.timedelta(weeks=FORECAST_WEEKS)
    recent = F.col("entry_ts") >= ntz(since)
    weekday = F.pmod(F.datediff(F.to_date("entry_ts"), F.lit(as_of)), F.lit(7))
    counts = known.groupBy("facility_id", weekday.alias("ahead")).agg(F.count_if(recent).alias("visits"))
    everywhere = dict.fromkeys(range(7), 0) | {row[0]: row[1] for row in counts.groupBy("ahead").agg(F.sum("visits")).collect()}
    shares = F.array(*(F.lit(everywhere[day] / max(1, sum(everywhere.values()))) for day in range(7)))
    facility = counts.groupBy("facility_id").agg(F.sum("visits").alias("total"), F.map_from_entries(F.collect_list(F.struct("ahead", "visits"))).alias("own"))
    ahead = facility.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(6))))
    own = F.coalesce(F.try_element_at("own", F.col("day")), F.lit(0))
    usual = F.col("total") / FORECAST_WEEKS * F.get(shares, F.col("day"))
    expected = (own + PRIOR_WEEKS * usual) / (FORECAST_WEEKS + PRIOR_WEEKS)
    return ahead.select("facility_id", F.date_add(F.lit(as_of), F.col("day")).alias("forecast_date"), expected.alias("expected_visits"))
