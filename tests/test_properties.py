"""Properties over the smallest given tables: reports agree with each other."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardstat.plans import activity, reports as R
from wardstat.sources.tables import Tables

RUN = dt.date(2025, 3, 1)
DAY = RUN - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_nightly_visits_equal_history_for_valid_facilities(t):
    nightly = {(r.facility_id, r.visit_count) for r in R.daily_outpatient_visits(t.episodes, t.facilities, RUN).collect()}
    valid = [r.facility_id for r in t.facilities.where("is_valid = 1").select("facility_id").collect()]
    history = R.outpatient_visit_history(t.episodes, dt.datetime(2025, 3, 1)).where(
        (F.col("report_date") == F.lit(DAY)) & F.col("facility_id").isin(valid)
    )
    assert nightly == {(r.facility_id, r.visit_count) for r in history.collect()}


def test_all_facilities_equal_union_of_single_facility_runs(t):
    everyone = R.daily_billing_by_mode(t.payments, t.payment_modes, RUN)
    ids = sorted({r.facility_id for r in everyone.collect()})[:5]
    union = []
    for f in ids:
        union += rows(R.daily_billing_by_mode(t.payments, t.payment_modes, RUN, [f]))
    assert sorted(union, key=repr) == rows(everyone.where(F.col("facility_id").isin(ids)))


def test_backfill_day_equals_nightly_run(t):
    start, end = dt.date(2025, 2, 20), dt.date(2025, 3, 3)
    ranged = R.lab_tests_by_day(t.lab_requisitions, t.lab_tests, start, end)
    for day in (start, DAY, end):
        nightly = rows(R.daily_lab_tests(t.lab_requisitions, t.lab_tests, day + dt.timedelta(days=1)))
        assert nightly == rows(ranged.where(F.col("report_date") == F.lit(day)))


def test_monthly_activity_is_sum_of_daily(t):
    tables = (t.episodes, t.prescriptions, t.lab_requisitions, t.lab_tests, t.admissions, t.payments, t.payment_modes)
    daily = activity.facility_daily_activity(*tables)
    summed = daily.groupBy("facility_id", F.year("activity_date").alias("year"), F.month("activity_date").alias("month")).agg(
        *[F.sum(c).alias(c) for c in activity.MEASURES], F.sum("receipt_total").cast("decimal(28,2)").alias("receipt_total")
    )
    assert rows(summed) == rows(activity.facility_monthly_activity(*tables))


def test_monthly_lab_counts_equal_sum_of_days(t):
    monthly = {(r.facility_id, r.test_code, r.test_name): r.test_count
               for r in R.monthly_lab_test_counts(t.lab_requisitions, t.lab_tests, RUN).collect()}
    days = R.lab_tests_by_day(t.lab_requisitions, t.lab_tests, dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    summed = days.groupBy("facility_id", "test_code", "test_name").agg(F.sum("test_count").alias("n"))
    assert monthly == {(r.facility_id, r.test_code, r.test_name): r.n for r in summed.collect()}


def test_one_sided_rows_contain_both_sided_rows(t):
    both = set(rows(R.daily_health_exchange(t.care_context_log, t.profile_share_log, RUN)))
    either = set(rows(R.daily_health_exchange(t.care_context_log, t.profile_share_log, RUN, keep_one_sided=True)))
    assert both <= either
    assert all(r[2] == 0 or r[3] == 0 for r in either - both)


def test_results_do_not_depend_on_session_time_zone(spark, t):
    from wardstat.operators.audit import run_time_local_iso, success_log

    def compute():
        return (
            rows(R.daily_outpatient_visits(t.episodes, t.facilities, RUN)),
            rows(run_time_local_iso(t.task_runs)),
            rows(success_log(t.task_runs)),
        )

    zone = spark.conf.get("spark.sql.session.timeZone")
    baseline = compute()
    try:
        for other in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert compute() == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
