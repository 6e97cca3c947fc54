"""Report variants and audits that return rows without loading a target."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.context import DEFAULT_RUN_DATE
from wardstat.jobs.store import Store
from wardstat.plans import activity, documents, feeds, inpatients, outpatients, patients, quality
from wardstat.plans import reports as R
from wardstat.plans import release
from wardstat.sources.tables import Tables

AUDITED_TABLES = [
    "facilities", "lab_tests", "payment_modes", "episodes", "prescriptions", "lab_requisitions", "admissions",
    "payments", "care_context_log", "profile_share_log", "user_payloads", "task_runs",
]

# The id by which the audit groups the rows of a table, together with a hash of all columns.
COPY_KEYS = {
    "episodes": "episode_no",
    "prescriptions": "rx_id",
    "lab_requisitions": "req_no",
    "payments": "receipt_no",
    "care_context_log": "log_id",
    "profile_share_log": "log_id",
    "user_payloads": "payload_id",
    "task_runs": "run_id",
}


def _run_ts(run_date: dt.date, run_ts):
    return run_ts or dt.datetime.combine(run_date, dt.time())


def monthly_average_visits_full_last_day(spark, source_dir, run_date=DEFAULT_RUN_DATE, run_ts=None) -> DataFrame:
    """Monthly average visits counting every time of the previous month's last day."""
    t = Tables(spark, source_dir)
    return R.monthly_average_visits_for_run(t.episodes, run_date, _run_ts(run_date, run_ts), full_last_day=True)


def monthly_average_visits_working_days(spark, source_dir, run_date=DEFAULT_RUN_DATE, run_ts=None) -> DataFrame:
    """Monthly average visits over the previous month's non-Sunday days."""
    t = Tables(spark, source_dir)
    return R.monthly_average_visits_for_run(t.episodes, run_date, _run_ts(run_date, run_ts), working_days=True)


def average_bill_by_mode_whole_month(spark, source_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Month-to-date receipts per facility and mode over the length of yesterday's month."""
    t = Tables(spark, source_dir)
    return R.average_bill_by_mode_whole_month(t.payments, t.payment_modes, run_date)


def daily_admissions_discharges_one_sided(spark, source_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Yesterday's admissions and discharges, keeping facilities active on one side only."""
    return R.daily_admissions_discharges(Tables(spark, source_dir).admissions, run_date, keep_one_sided=True)


def daily_health_exchange_one_sided(spark, source_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Yesterday's records and tokens, keeping codes active on one side only."""
    t = Tables(spark, source_dir)
    return R.daily_health_exchange(t.care_context_log, t.profile_share_log, run_date, keep_one_sided=True)


def care_context_response_quarantine(spark, source_dir, root=None) -> DataFrame:
    """Record-linking callbacks with a NULL or non-JSON response body, as written to their side table."""
    rejected = R.care_context_response_quarantine(Tables(spark, source_dir).care_context_log)
    side_table = Store.of(spark, root).target("care_context_quarantine")
    rejected.write.mode("overwrite").parquet(side_table)
    return spark.read.schema(rejected.schema).parquet(side_table)


def facility_daily_activity(spark, source_dir) -> DataFrame:
    """Six activity measures per facility and day over all history."""
    t = Tables(spark, source_dir)
    return activity.facility_daily_activity(
        t.episodes, t.prescriptions, t.lab_requisitions, t.lab_tests, t.admissions, t.payments, t.payment_modes
    )


def facility_monthly_activity(spark, source_dir) -> DataFrame:
    """Six activity measures per facility and calendar month over all history."""
    t = Tables(spark, source_dir)
    return activity.facility_monthly_activity(
        t.episodes, t.prescriptions, t.lab_requisitions, t.lab_tests, t.admissions, t.payments, t.payment_modes
    )


def master_join_orphans(spark, source_dir) -> DataFrame:
    """Fact rows the master joins drop, per table and key, with the reason."""
    t = Tables(spark, source_dir)
    return quality.master_join_orphans(t.episodes, t.facilities, t.lab_requisitions, t.lab_tests, t.payments, t.payment_modes)


def late_rows_missed(spark, source_dir) -> DataFrame:
    """Qualifying rows recorded after the midnight run of their day, per table, facility and day."""
    t = Tables(spark, source_dir)
    return quality.late_rows_missed(t.episodes, t.prescriptions, t.payments)


def repeated_row_audit(spark, source_dir) -> DataFrame:
    """Total, distinct and repeated rows of every source table."""
    t = Tables(spark, source_dir)
    return quality.repeated_row_audit({name: getattr(t, name) for name in AUDITED_TABLES}, COPY_KEYS)


def monthly_billing_by_mode(spark, source_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Last month's valid paid receipts per facility and valid mode name."""
    t = Tables(spark, source_dir)
    return R.monthly_billing_by_mode(t.payments, t.payment_modes, run_date)


def inpatient_daily_census(spark, source_dir, start_date=None, end_date=None) -> DataFrame:
    """Inpatients of each facility at midnight, for every day on which it holds any."""
    admissions = Tables(spark, source_dir).admissions
    if start_date is None or end_date is None:
        low, high = quality.data_day_range(admissions, "admit_ts")
        if low is None:
            low = high = DEFAULT_RUN_DATE
        start_date, end_date = start_date or low, end_date or high
    return inpatients.inpatient_daily_census(admissions, start_date, end_date)


def readmissions_within_30_days(spark, source_dir) -> DataFrame:
    """Discharges per facility and month, and how many patients were admitted again within 30 days."""
    admissions = Tables(spark, source_dir).admissions
    return inpatients.readmissions_within_30_days(admissions, admissions.agg(F.max("admit_ts")).first()[0])


def inpatient_outcomes(spark, source_dir) -> DataFrame:
    """How inpatient stays end and how long they last, per facility and month."""
    return inpatients.inpatient_outcomes(Tables(spark, source_dir).admissions)


def silent_hospital_feeds(spark, source_dir, min_days: int = 3) -> DataFrame:
    """Stretches of days on which a valid facility sent no row to a source."""
    t = Tables(spark, source_dir)
    sources = {name: (getattr(t, name), "entry_ts") for name in ("episodes", "prescriptions", "lab_requisitions")}
    return feeds.silent_hospital_feeds(t.facilities, sources | {"payments": (t.payments, "receipt_ts")}, min_days)


def record_linking_failures(spark, source_dir) -> DataFrame:
    """Why record linking fails, per facility code and day."""
    return feeds.record_linking_failures(Tables(spark, source_dir).care_context_log)


def diagnosis_surge_alerts(spark, source_dir, min_cases: int = 3) -> DataFrame:
    """Facility days on which a diagnosis is far more frequent than in the days before."""
    prescriptions = Tables(spark, source_dir).prescriptions
    return documents.diagnosis_surge_alerts(prescriptions, quality.data_day_range(prescriptions, "entry_ts")[0], min_cases)


def monthly_drug_usage(spark, source_dir, root=None) -> DataFrame:
    """Drugs prescribed per facility and month; prescriptions with an unreadable document go to a side table."""
    prescriptions = Tables(spark, source_dir).prescriptions
    documents.unreadable_prescriptions(prescriptions).write.mode("overwrite").parquet(Store.of(spark, root).target("prescription_quarantine"))
    return documents.monthly_drug_usage(prescriptions)


def overlapping_drug_courses(spark, source_dir) -> DataFrame:
    """Dates on which a patient holds the same drug from several hospitals."""
    return documents.overlapping_drug_courses(Tables(spark, source_dir).prescriptions)


def new_and_returning_patients(spark, source_dir) -> DataFrame:
    """Outpatients per facility and month, split into new and returning ones."""
    return outpatients.new_and_returning_patients(Tables(spark, source_dir).episodes)


def outpatient_waiting_times(spark, source_dir) -> DataFrame:
    """Minutes from registration to the first prescription, per facility and month."""
    t = Tables(spark, source_dir)
    return outpatients.outpatient_waiting_times(t.episodes, t.prescriptions)


def outpatient_visit_forecast(spark, source_dir, as_of=None) -> DataFrame:
    """Expected visits of each facility in the week from ``as_of`` on, by default the last week of the table."""
    episodes = Tables(spark, source_dir).episodes
    if as_of is None:
        last = quality.data_day_range(episodes, "entry_ts")[1] or DEFAULT_RUN_DATE
        as_of = last - dt.timedelta(days=6)
    return outpatients.outpatient_visit_forecast(episodes, as_of)


def lab_workload_by_facility_name(spark, source_dir) -> DataFrame:
    """Lab requisitions per day and facility, named from the valid master."""
    t = Tables(spark, source_dir)
    return R.lab_workload_by_facility_name(t.lab_requisitions, t.lab_tests, t.facilities)


def patient_care_episodes(spark, source_dir, max_gap: int = 30) -> DataFrame:
    """Each patient's contacts with all hospitals, joined into care episodes."""
    t = Tables(spark, source_dir)
    return patients.patient_care_episodes(t.episodes, t.prescriptions, t.lab_requisitions, t.admissions, max_gap)


def patient_flows_between_hospitals(spark, source_dir, window_days: int = 30) -> DataFrame:
    """How many patients of one hospital turn up at another soon after."""
    t = Tables(spark, source_dir)
    return patients.patient_flows_between_hospitals(t.episodes, t.admissions, window_days)


def research_release(spark, source_dir, k: int = 5, secret: str | None = None, root=None) -> DataFrame:
    """Diagnoses under pseudonyms, as written to their table; without a ``secret``, each run draws a new one."""
    released = release.research_release(Tables(spark, source_dir).prescriptions, secret or secrets.token_hex(32), k)
    target = Store.of(spark, root).target("research_release")
    released.write.mode("overwrite").parquet(target)
    return spark.read.schema(released.schema).parquet(target)
