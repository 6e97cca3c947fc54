"""The hospital activity reports as DataFrame plans.

Every report is written over a range of report days and groups by the day, so
a nightly run is the one-day case and a backfill is one pass over the whole
range: no per-day loop, one shuffle per aggregate. All facilities are served
in the same pass (``facilities=None``); a list of ids narrows it.

Facts are aggregated before they meet a master table, so the join sees one row
per (facility, day, key) and the master is broadcast only after a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import (
    days_in_month,
    in_day_range,
    month_end,
    next_month,
    non_sundays_in_month,
    ntz,
    previous_month,
)
from wardstat.functions.json import is_valid_json, json_text
from wardstat.operators.relational import (
    count_values_by,
    filter_facilities,
    filter_flags,
    join_aggregates,
    join_master,
    per_day_average,
    stamp_run,
)

RECORD_API_KEY = "on-add_care_context"
TOKEN_API_KEY = "ON_PROFILE_SHARE_HIP"
# Raw text that marks a placeholder token ("00..") in a profile-share request.
PLACEHOLDER_TOKEN_TEXT = '"tokenNumber":"00'
DISCHARGED_STATUS = 16


def _days(df: DataFrame, ts: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose ``ts`` falls on days start..end, tagged with that report_date."""
    return df.where(in_day_range(ts, start, end)).withColumn("report_date", F.to_date(ts))


def _codes(facilities: Iterable | None) -> list[str] | None:
    return None if facilities is None else [str(f) for f in facilities]


# -- outpatient visits ------------------------------------------------------


def outpatient_visits(
    episodes: DataFrame, facility_master: DataFrame, start: dt.date, end: dt.date, facilities=None
) -> DataFrame:
    """Per day and valid facility: valid episodes with a patient, named from the master."""
    facts = filter_facilities(_days(filter_flags(episodes, is_valid=1), "entry_ts", start, end), "facility_id", facilities)
    per_facility = count_values_by(facts, "patient_id", ["report_date", "facility_id"], "visit_count")
    named = join_master(per_facility, facility_master, "facility_id", ["facility_name"])
    return named.groupBy("report_date", "facility_id", "facility_name").agg(
        F.sum("visit_count").cast("bigint").alias("visit_count")
    )


def daily_outpatient_visits(episodes, facility_master, run_date: dt.date, facilities=None) -> DataFrame:
    day = run_date - dt.timedelta(days=1)
    return outpatient_visits(episodes, facility_master, day, day, facilities)


def outpatient_visit_history(episodes: DataFrame, loaded_at: dt.datetime, facilities=None) -> DataFrame:
    """Per facility and day over all history; no master join."""
    facts = filter_facilities(filter_flags(episodes, is_valid=1), "facility_id", facilities)
    counts = count_values_by(facts, "patient_id", [F.to_date("entry_ts").alias("report_date"), "facility_id"], "visit_count")
    return stamp_run(counts, "loaded_at", loaded_at).select("report_date", "facility_id", "visit_count", "loaded_at")


# -- monthly average visits -------------------------------------------------


def monthly_average_visits(
    episodes: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    run_ts: dt.datetime,
    facilities=None,
    full_last_day: bool = False,
    working_days: bool = False,
) -> DataFrame:
    """Valid non-Sunday visits of each month / days of that month, rounded.

    By default a month runs from its 1st at 00:00 to 00:00 on its last day, both
    inclusive; ``full_last_day`` counts the whole last day. Sundays leave the
    numerator but stay in the divisor unless ``working_days`` is set.
    """
    first_month = first_month.replace(day=1)
    last_month = last_month.replace(day=1)
    ts = F.col("entry_ts")
    if full_last_day:
        window = (ts >= ntz(first_month)) & (ts < ntz(next_month(last_month)))
    else:
        window = (ts >= ntz(first_month)) & (ts <= ntz(month_end(last_month)))
        window = window & ((F.to_date(ts) < F.last_day(ts)) | (ts == F.to_date(ts).cast("timestamp_ntz")))
    facts = filter_facilities(filter_flags(episodes, is_valid=1), "facility_id", facilities)
    facts = facts.where(window & (F.dayofweek(ts) != 1))
    counts = facts.groupBy(F.trunc(F.to_date(ts), "month").alias("month_start"), "facility_id").agg(
        F.count("patient_id").alias("visits")
    )
    divisor = non_sundays_in_month(F.col("month_start")) if working_days else days_in_month("month_start")
    out = counts.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "facility_id",
        per_day_average(F.col("visits"), divisor).cast("int").alias("average_visits"),
    )
    return stamp_run(out, "run_ts", run_ts)


def monthly_average_visits_for_run(episodes, run_date: dt.date, run_ts: dt.datetime, facilities=None, **options):
    month = previous_month(run_date)
    return monthly_average_visits(episodes, month, month, run_ts, facilities, **options)


# -- prescriptions ----------------------------------------------------------


def prescriptions(df: DataFrame, start: dt.date, end: dt.date, facilities=None) -> DataFrame:
    """Valid, deliberately saved prescriptions per day and facility, by patient entries."""
    facts = filter_facilities(_days(filter_flags(df, is_valid=1, is_autosave=0), "entry_ts", start, end), "facility_id", facilities)
    return count_values_by(facts, "patient_id", ["report_date", "facility_id"], "prescription_count")


def daily_prescriptions(df, run_date: dt.date, facilities=None) -> DataFrame:
    day = run_date - dt.timedelta(days=1)
    return prescriptions(df, day, day, facilities)


# -- lab tests --------------------------------------------------------------


def _lab_counts(facts: DataFrame, lab_tests: DataFrame, keys: list[Column | str], key_names: list[str]) -> DataFrame:
    per_code = facts.groupBy(*keys, "facility_id", "test_code").agg(F.count(F.lit(1)).alias("test_count"))
    named = join_master(per_code, lab_tests, "test_code", ["test_name"])
    return named.groupBy(*key_names, "facility_id", "test_code", "test_name").agg(
        F.sum("test_count").cast("bigint").alias("test_count")
    )


def lab_tests_by_day(reqs: DataFrame, lab_tests: DataFrame, start: dt.date, end: dt.date, facilities=None):
    """Valid requisitions per day, facility and (code, name) of a valid test."""
    facts = filter_facilities(_days(filter_flags(reqs, is_valid=1), "entry_ts", start, end), "facility_id", facilities)
    return _lab_counts(facts, lab_tests, ["report_date"], ["report_date"])


def daily_lab_tests(reqs, lab_tests, run_date: dt.date, facilities=None) -> DataFrame:
    day = run_date - dt.timedelta(days=1)
    return lab_tests_by_day(reqs, lab_tests, day, day, facilities)


def monthly_lab_test_counts(reqs: DataFrame, lab_tests: DataFrame, run_date: dt.date, facilities=None) -> DataFrame:
    """Last month's valid requisitions per facility and valid test."""
    month = previous_month(run_date)
    facts = filter_facilities(filter_flags(reqs, is_valid=1), "facility_id", facilities)
    facts = facts.where(in_day_range("entry_ts", month, month_end(month)))
    out = _lab_counts(facts, lab_tests, [F.year("entry_ts").alias("year"), F.month("entry_ts").alias("month")], ["year", "month"])
    return out.select("year", "month", "facility_id", "test_code", "test_name", "test_count")


def lab_workload_by_facility_name(reqs: DataFrame, lab_tests: DataFrame, facility_master: DataFrame) -> DataFrame:
    """Valid requisitions of valid tests per day and valid facility, over all history, named from the master."""
    keys = [F.to_date("entry_ts").alias("report_date"), "facility_id", "test_code"]
    per_code = filter_flags(reqs, is_valid=1).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    known = per_code.join(filter_flags(lab_tests, is_valid=1), "test_code", "left_semi")
    per_day = known.groupBy("report_date", "facility_id").agg(F.sum("n").alias("requisition_count"))
    named = join_master(per_day, facility_master, "facility_id", ["facility_name"])
    return named.select("report_date", "facility_id", "facility_name", "requisition_count")


# -- admissions and discharges ----------------------------------------------


def admissions_discharges(
    admissions: DataFrame, start: dt.date, end: dt.date, facilities=None, keep_one_sided: bool = False
) -> DataFrame:
    """Valid admissions beside valid status-16 discharges, per day and facility.

    By default only days where a facility has rows on both sides appear;
    ``keep_one_sided`` keeps the others with a zero on the missing side.
    """
    valid = filter_facilities(filter_flags(admissions, is_valid=1), "facility_id", facilities)
    admitted = count_values_by(_days(valid, "admit_ts", start, end), "admission_no", ["report_date", "facility_id"], "admission_count")
    discharged = _days(valid.where(F.col("status_code") == DISCHARGED_STATUS), "discharge_ts", start, end)
    discharged = count_values_by(discharged, "admission_no", ["report_date", "facility_id"], "discharge_count")
    if keep_one_sided:
        out = join_aggregates(admitted, discharged, ["report_date", "facility_id"], "full", {"admission_count": 0, "discharge_count": 0})
    else:
        out = join_aggregates(admitted, discharged, ["report_date", "facility_id"])
    return out.select("report_date", "facility_id", "admission_count", "discharge_count")


def daily_admissions_discharges(admissions, run_date: dt.date, facilities=None, keep_one_sided=False):
    day = run_date - dt.timedelta(days=1)
    return admissions_discharges(admissions, day, day, facilities, keep_one_sided)


# -- billing ----------------------------------------------------------------


def _paid(payments: DataFrame, facilities) -> DataFrame:
    return filter_facilities(filter_flags(payments, is_valid=1, payment_status=1), "facility_id", facilities)


def _by_mode_name(facts: DataFrame, modes: DataFrame, keys: list[str]) -> DataFrame:
    """Sum amounts per key and mode id, then per mode *name* of valid modes."""
    per_mode = facts.groupBy(*keys, "facility_id", "mode_id").agg(F.sum("amount").alias("total_amount"))
    named = join_master(per_mode, modes, "mode_id", ["mode_name"])
    return named.groupBy(*keys, "facility_id", "mode_name").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")
    )


def billing_by_mode(payments: DataFrame, modes: DataFrame, start: dt.date, end: dt.date, facilities=None):
    """Exact sum of valid paid receipts per day, facility and valid mode name."""
    out = _by_mode_name(_days(_paid(payments, facilities), "receipt_ts", start, end), modes, ["report_date"])
    return out.select("report_date", "facility_id", "mode_name", "total_amount")


def daily_billing_by_mode(payments, modes, run_date: dt.date, facilities=None) -> DataFrame:
    day = run_date - dt.timedelta(days=1)
    return billing_by_mode(payments, modes, day, day, facilities)


def average_bill_by_mode(payments: DataFrame, modes: DataFrame, start: dt.date, end: dt.date, facilities=None):
    """Each day's totals over the length of the month of the night that reports it.

    The night reporting day D runs on D + 1, so the divisor is the length of
    D + 1's month; year and month are D's.
    """
    totals = billing_by_mode(payments, modes, start, end, facilities)
    return totals.select(
        "report_date",
        "facility_id",
        "mode_name",
        per_day_average(F.col("total_amount"), days_in_month(F.date_add("report_date", 1))).alias("average_amount"),
        F.year("report_date").alias("year"),
        F.month("report_date").alias("month"),
    )


def average_bill_by_mode_for_run(payments, modes, run_date: dt.date, facilities=None) -> DataFrame:
    day = run_date - dt.timedelta(days=1)
    return average_bill_by_mode(payments, modes, day, day, facilities)


def average_bill_by_mode_whole_month(payments: DataFrame, modes: DataFrame, run_date: dt.date, facilities=None):
    """Month-to-date receipts (1st of yesterday's month .. yesterday) over that month's length."""
    day = run_date - dt.timedelta(days=1)
    first = day.replace(day=1)
    facts = _paid(payments, facilities).where(in_day_range("receipt_ts", first, day))
    totals = _by_mode_name(facts, modes, [])
    n_days = month_end(first).day
    return totals.select(
        F.lit(day).alias("report_date"),
        "facility_id",
        "mode_name",
        per_day_average(F.col("total_amount"), F.lit(n_days)).alias("average_amount"),
        F.lit(first.year).alias("year"),
        F.lit(first.month).alias("month"),
    )


# -- health exchange --------------------------------------------------------


def linked_records(care_context_log: DataFrame) -> DataFrame:
    """Successful record-linking callbacks (exact key, status '1', valid, ack SUCCESS)."""
    return care_context_log.where(
        (F.col("api_key") == RECORD_API_KEY)
        & (F.col("status") == "1")
        & (F.col("is_valid") == 1)
        & (json_text("response_body", ["acknowledgement", "status"]) == "SUCCESS")
        & is_valid_json("response_body")
    )


def issued_tokens(profile_share_log: DataFrame) -> DataFrame:
    """Profile shares that issued a real token (raw text test on the request)."""
    return profile_share_log.where(
        (F.col("api_key") == TOKEN_API_KEY)
        & (F.col("status") == "1")
        & F.col("request_body").isNotNull()
        & ~F.col("request_body").contains(PLACEHOLDER_TOKEN_TEXT)
    )


def health_exchange(
    care_context_log: DataFrame,
    profile_share_log: DataFrame,
    start: dt.date,
    end: dt.date,
    facilities=None,
    keep_one_sided: bool = False,
) -> DataFrame:
    """Linked records beside issued tokens per day and facility code (stored text)."""
    codes = _codes(facilities)
    records = filter_facilities(_days(linked_records(care_context_log), "entry_ts", start, end), "facility_code", codes)
    tokens = filter_facilities(_days(issued_tokens(profile_share_log), "entry_ts", start, end), "facility_code", codes)
    keys = ["report_date", "facility_code"]
    rec = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count"))
    tok = tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("token_count"))
    if keep_one_sided:
        out = join_aggregates(rec, tok, keys, "full", {"record_count": 0, "token_count": 0})
    else:
        out = join_aggregates(rec, tok, keys)
    return out.select("report_date", "facility_code", "record_count", "token_count")


def daily_health_exchange(care, share, run_date: dt.date, facilities=None, keep_one_sided=False) -> DataFrame:
    day = run_date - dt.timedelta(days=1)
    return health_exchange(care, share, day, day, facilities, keep_one_sided)


def malformed_record_candidates(care_context_log: DataFrame, start: dt.date, end: dt.date, facilities=None):
    """Linking candidates of the range whose response body is present but not JSON."""
    cand = care_context_log.where(
        (F.col("api_key") == RECORD_API_KEY) & (F.col("status") == "1") & (F.col("is_valid") == 1)
    )
    cand = filter_facilities(_days(cand, "entry_ts", start, end), "facility_code", _codes(facilities))
    return cand.where(F.col("response_body").isNotNull() & ~is_valid_json("response_body"))


def care_context_response_quarantine(care_context_log: DataFrame) -> DataFrame:
    """Linking callbacks whose response is NULL ('null') or not valid JSON ('malformed')."""
    body = F.col("response_body")
    reason = F.when(body.isNull(), F.lit("null")).when(~is_valid_json(body), F.lit("malformed"))
    return (
        care_context_log.where(F.col("api_key") == RECORD_API_KEY)
        .select("log_id", "facility_code", "entry_ts", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def monthly_billing_by_mode(payments: DataFrame, modes: DataFrame, run_date: dt.date, facilities=None) -> DataFrame:
    """Last month's valid paid receipts summed per facility and valid mode name."""
    month = previous_month(run_date)
    facts = _paid(payments, facilities).where(in_day_range("receipt_ts", month, month_end(month)))
    totals = _by_mode_name(facts, modes, [])
    return totals.select(
        F.lit(month.year).alias("year"), F.lit(month.month).alias("month"), "facility_id", "mode_name", "total_amount"
    )
