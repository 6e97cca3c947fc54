"""Plan shape: day filters reach the scan, masters are broadcast, no Python in batch reports."""

import datetime as dt

from wardstat.plans import activity, reports as R
from wardstat.sources.tables import Tables

RUN = dt.date(2025, 3, 1)


def plan(df):
    df.createOrReplaceTempView("planned")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM planned").first()[0]


def test_billing_pushes_day_range_and_broadcasts_modes(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    text = plan(R.daily_billing_by_mode(t.payments, t.payment_modes, RUN))
    assert "GreaterThanOrEqual(receipt_ts,2025-02-28T00:00)" in text
    assert "LessThan(receipt_ts,2025-03-01T00:00)" in text
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    text = plan(R.daily_prescriptions(t.prescriptions, RUN))
    assert "ehr_json" not in text


def test_no_python_evaluation_in_batch_reports(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    frames = [
        R.daily_health_exchange(t.care_context_log, t.profile_share_log, RUN),
        R.daily_lab_tests(t.lab_requisitions, t.lab_tests, RUN),
        activity.facility_daily_activity(
            t.episodes, t.prescriptions, t.lab_requisitions, t.lab_tests, t.admissions, t.payments, t.payment_modes
        ),
    ]
    for df in frames:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text
