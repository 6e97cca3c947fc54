"""Daily report counts as streams: each day is emitted once, after it closes.

Two clocks occur in the sources:

* Tables with late arrivals (episodes, prescriptions, payments) arrive in
  ``recorded_ts`` order. Day D closes when the arrival clock reaches
  D + 1 day + lateness; a row counts only if it was recorded before its day
  closed. Every arriving row ticks the watermark with its arrival time, and
  Spark's own streaming aggregation keeps one partial count or sum per
  (day, keys) group, emitting it once when the clock passes the closing
  instant (see ``closed_day_totals``). No Python runs per row or per group.
* Logs written at their own event time (lab requisitions, exchange logs) never
  arrive late, so the event time is the arrival clock and Spark's windowed
  aggregation with a watermark of ``lateness`` closes each day exactly on time.

Clocks are turned into instants whose UTC value is the stored wall-clock time,
so day boundaries do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import ntz
from wardstat.functions.json import is_valid_json, json_text
from wardstat.operators.relational import valid_master
from wardstat.plans.reports import PLACEHOLDER_TOKEN_TEXT, RECORD_API_KEY, TOKEN_API_KEY

DEFAULT_LATENESS = dt.timedelta(hours=2)
# Clock ticks are placed this far ahead of their time. No date that Spark can parse from the
# sources lies beyond them, so only arrivals advance the clock, however a row is dated.
_CLOCK_LEAD = dt.timedelta(days=8000 * 365)
_FAR_FUTURE = "9999-12-31 00:00:00"


def wall_instant(col: str) -> Column:
    """An instant whose UTC reading equals the wall-clock NTZ value of ``col``."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(dt.datetime(1970, 1, 1)), F.col(col)))


def clock_gate(clock: str, keep: Column, until: Column | None = None) -> Column:
    """A row filter written against the watermarked clock column itself.

    Catalyst pushes filter conjuncts that do not mention the watermark column
    below the watermark, which would hide non-qualifying and late rows from the
    clock. One comparison with the clock on one side cannot be split or pushed,
    so every arriving row still advances the watermark. Keeps rows where
    ``keep`` holds and the clock is before ``until`` (no bound when None).
    """
    bound = until if until is not None else F.lit(_FAR_FUTURE).cast("timestamp")
    return F.col(clock) < F.when(keep, bound)


def _interval(lateness: dt.timedelta) -> Column:
    return F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")


def _day_instant(day: Column, offset: dt.timedelta = dt.timedelta(0)) -> Column:
    """Midnight of ``day`` shifted by ``offset``, as a wall-clock instant."""
    micros = F.unix_date(day).cast("long") * 86_400_000_000 + int(offset.total_seconds() * 1_000_000)
    return F.timestamp_micros(micros)


def _day_of_instant(col: Column, offset: dt.timedelta = dt.timedelta(0)) -> Column:
    return F.date_from_unix_date((F.unix_micros(col) / 86_400_000_000).cast("int") + offset.days)


def closed_day_totals(
    stream: DataFrame,
    *,
    clock: str,
    event_ts: str,
    qualifies: Column,
    keys: Sequence[str],
    value: Column,
    kind: str,
    value_name: str,
    lateness: dt.timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Per (report day, keys): count of non-NULL ``value`` (``kind='count'``) or its exact sum,
    emitted once the day has closed on the arrival clock ``clock``.

    Every arriving row yields a clock tick (event time = its arrival time); a
    qualifying row that arrived before its day closed also yields a data row
    keyed by its day. Ticks are placed ``_CLOCK_LEAD`` ahead, so a data row never
    advances the clock, even one dated in the future. With the watermark delay
    raised by the same lead, a data row is accepted exactly while the clock is before D + 1 day + lateness, and its
    group is emitted exactly when the clock reaches it. Ticks feed the
    watermark and are dropped before the aggregation, so only (day, keys)
    groups hold state; the counting itself is Spark's partial/final aggregate.
    """
    day = F.to_date(event_ts)
    closes_at = F.date_add(day, 1).cast("timestamp_ntz") + _interval(lateness)
    keep = F.coalesce(qualifies & (F.col(clock) < closes_at), F.lit(False))
    value_type = "bigint" if kind == "count" else "decimal(18,2)"
    tick = F.struct(
        F.timestamp_micros(F.unix_micros(wall_instant(clock)) + int(_CLOCK_LEAD.total_seconds()) * 1_000_000).alias("_event"),
        F.lit(False).alias("_data"),
        *[F.lit(None).cast(stream.schema[k].dataType).alias(k) for k in keys],
        F.lit(None).cast(value_type).alias("_v"),
    )
    data = F.struct(
        _day_instant(day).alias("_event"), F.lit(True).alias("_data"), *[F.col(k) for k in keys],
        value.cast(value_type).alias("_v"),
    )
    delay = dt.timedelta(days=1) + lateness + _CLOCK_LEAD
    rows = (
        stream.select(F.explode(F.when(keep, F.array(tick, data)).otherwise(F.array(tick))).alias("_r"))
        .select("_r.*")
        .withWatermark("_event", f"{int(delay.total_seconds())} seconds")
        .where(clock_gate("_event", F.col("_data"), F.lit(_FAR_FUTURE).cast("timestamp")))
    )
    measure = F.count("_v") if kind == "count" else F.sum("_v").cast("decimal(28,2)")
    totals = rows.groupBy("_event", *keys).agg(measure.alias(value_name))
    return totals.select(_day_of_instant(F.col("_event")).alias("report_date"), *keys, value_name)


def stream_daily_visits(episodes: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Valid visits with a patient per facility and closed day, late rows dropped."""
    return closed_day_totals(
        episodes, clock="recorded_ts", event_ts="entry_ts",
        qualifies=(F.col("is_valid") == 1) & F.col("facility_id").isNotNull(),
        keys=["facility_id"], value=F.col("patient_id"), kind="count", value_name="visit_count",
        lateness=lateness,
    )


def stream_daily_prescriptions(prescriptions: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Valid saved prescriptions with a patient per facility and closed day, late rows dropped."""
    return closed_day_totals(
        prescriptions, clock="recorded_ts", event_ts="entry_ts",
        qualifies=(F.col("is_valid") == 1) & (F.col("is_autosave") == 0) & F.col("facility_id").isNotNull(),
        keys=["facility_id"], value=F.col("patient_id"), kind="count", value_name="prescription_count",
        lateness=lateness,
    )


def stream_billing_by_mode(
    payments: DataFrame, payment_modes: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Valid paid receipts summed per facility, closed day and valid mode name; late receipts dropped."""
    # Receipts pair with every valid mode row of their id; the arrival clock must
    # still see the receipts that pair with none, so they stay with a NULL pairing.
    modes = valid_master(payment_modes, "mode_id", ["mode_name"]).withColumn("_paired", F.lit(True))
    named = payments.join(modes, "mode_id", "left")
    return closed_day_totals(
        named, clock="recorded_ts", event_ts="receipt_ts",
        qualifies=(F.col("is_valid") == 1) & (F.col("payment_status") == 1) & F.col("facility_id").isNotNull()
        & F.coalesce(F.col("_paired"), F.lit(False)),
        keys=["facility_id", "mode_name"], value=F.col("amount"), kind="sum", value_name="total_amount",
        lateness=lateness,
    )


def _day_of_window() -> Column:
    return F.date_from_unix_date((F.unix_micros(F.col("window.start")) / 86_400_000_000).cast("int"))


def stream_lab_tests(
    lab_requisitions: DataFrame, lab_tests: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Valid requisitions per facility, closed day and valid test (code, name)."""
    tests = valid_master(lab_tests, "test_code", ["test_name"])
    timed = lab_requisitions.withColumn("_event", wall_instant("entry_ts")).withWatermark(
        "_event", f"{int(lateness.total_seconds())} seconds"
    )
    paired = timed.join(tests.withColumn("_paired", F.lit(True)), "test_code", "left").where(
        clock_gate("_event", (F.col("is_valid") == 1) & F.col("facility_id").isNotNull() & F.col("_paired").isNotNull())
    )
    counts = paired.groupBy(F.window("_event", "1 day"), "facility_id", "test_code", "test_name").agg(
        F.count(F.lit(1)).alias("test_count")
    )
    return counts.select(_day_of_window().alias("report_date"), "facility_id", "test_code", "test_name", "test_count")


def stream_health_exchange(
    care_context_log: DataFrame, profile_share_log: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Linked records beside issued tokens per facility code and closed day, both present.

    Both logs feed one watermark, so a row of either log advances the clock.
    """
    record = (
        (F.col("api_key") == RECORD_API_KEY) & (F.col("status") == "1") & (F.col("is_valid") == 1)
        & (json_text("response_body", ["acknowledgement", "status"]) == "SUCCESS")
        & is_valid_json("response_body")
    )
    token = (
        (F.col("api_key") == TOKEN_API_KEY) & (F.col("status") == "1") & F.col("request_body").isNotNull()
        & ~F.col("request_body").contains(PLACEHOLDER_TOKEN_TEXT)
    )
    rec = care_context_log.select(
        "facility_code", "entry_ts", F.coalesce(record, F.lit(False)).cast("int").alias("is_record"),
        F.lit(0).alias("is_token"),
    )
    tok = profile_share_log.select(
        "facility_code", "entry_ts", F.lit(0).alias("is_record"), F.coalesce(token, F.lit(False)).cast("int").alias("is_token")
    )
    timed = rec.unionByName(tok).withColumn("_event", wall_instant("entry_ts")).withWatermark(
        "_event", f"{int(lateness.total_seconds())} seconds"
    )
    counted = (
        timed.where(
            clock_gate("_event", F.col("facility_code").isNotNull() & ((F.col("is_record") == 1) | (F.col("is_token") == 1)))
        )
        .groupBy(F.window("_event", "1 day"), "facility_code")
        .agg(F.sum("is_record").cast("bigint").alias("record_count"), F.sum("is_token").cast("bigint").alias("token_count"))
    )
    return counted.where((F.col("record_count") > 0) & (F.col("token_count") > 0)).select(
        _day_of_window().alias("report_date"), "facility_code", "record_count", "token_count"
    )
