"""Ledger, reconciliation, outcome logs and time rendering on built task runs."""

import datetime as dt

from tests.conftest import make
from wardstat.operators import audit as A


def ts(text):
    return dt.datetime.fromisoformat(text)


def runs(spark):
    # Made-up task attempts, including an empty error text and a multi-line traceback.
    return make(spark, "task_runs", [
        {"run_id": 1, "job_id": "rx", "task_id": "export_data", "run_ts": ts("2025-02-28 18:30:00"), "retries": 1,
         "retry_delay_s": 60, "source_rows": 3},
        {"run_id": 2, "job_id": "rx", "task_id": "export_data", "run_ts": ts("2025-02-28 19:00:00"), "retries": 1,
         "retry_delay_s": 60, "source_rows": 4},
        {"run_id": 3, "job_id": "rx", "task_id": "compare_counts", "run_ts": ts("2025-02-28 19:00:00"), "retries": 1,
         "retry_delay_s": 60, "source_rows": 4, "destination_rows": 2},
        {"run_id": 4, "job_id": "rx", "task_id": "load_data", "run_ts": ts("2025-02-28 19:00:00.000512"), "retries": 2,
         "retry_delay_s": 60, "error": ""},
        {"run_id": 5, "job_id": "lab", "task_id": "load_data", "run_ts": ts("2025-02-27 10:00:00"), "retries": 1,
         "retry_delay_s": 30, "error": 'Traceback (most recent call last):\n  File "x", line 1\nValueError: bad, "q"'},
        {"run_id": 6, "job_id": "lab", "task_id": "compare_counts", "run_ts": ts("2025-02-27 10:00:00"), "retries": 1,
         "retry_delay_s": 30, "destination_rows": 0},
        {"run_id": 7, "job_id": "lab", "task_id": "export_data", "run_ts": ts("2025-02-27 10:00:00"), "retries": 1,
         "retry_delay_s": 30, "source_rows": 0},
    ])


def test_ledger_latest_export_in_local_date(spark):
    ledger = {(r.job_id, r.run_date): (r.source_rows, r.destination_rows)
              for r in A.ledger_source_counts(runs(spark)).collect()}
    # 18:30 UTC is midnight in Kolkata, so both rx exports fall on 2025-03-01 local.
    assert ledger == {("rx", dt.date(2025, 3, 1)): (4, None), ("lab", dt.date(2025, 2, 27)): (0, None)}


def test_ledger_update_adds_no_rows(spark):
    r = runs(spark)
    ledger = A.ledger_source_counts(r).where("job_id = 'lab'")
    updated = {(x.job_id, x.run_date): x.destination_rows for x in A.ledger_update(ledger, A.destination_counts(r)).collect()}
    assert updated == {("lab", dt.date(2025, 2, 27)): 0}


def test_reconcile_verdicts(spark):
    src = spark.createDataFrame([("a", 3), ("b", 3), ("c", 0), ("d", 3)], "job_id string, source_rows bigint")
    dst = spark.createDataFrame([("a", 3), ("b", 2), ("c", 0), ("e", 1)], "job_id string, destination_rows bigint")
    got = {r.job_id: r.matched for r in A.reconcile_counts(src, dst, ["job_id"]).collect()}
    assert got == {"a": True, "b": False, "c": True, "d": False, "e": False}


def test_every_attempt_in_exactly_one_log(spark):
    r = runs(spark)
    ok = {x.run_id: x.message for x in A.success_log(r).collect()}
    bad = {x.run_id: (x.message, x.retry_count) for x in A.failure_log(r).collect()}
    assert set(ok) | set(bad) == set(range(1, 8)) and not set(ok) & set(bad)
    assert bad[3] == ("Row count mismatch detected.", 1)
    assert bad[4] == ("", 2)
    assert bad[5][0].startswith("Traceback") and bad[5][0].endswith('"q"')
    assert ok[1] == "Task export_data in DAG rx succeeded on 2025-02-28T18:30:00.000000+00:00."


def test_alert_body_lines(spark):
    alerts = {x.run_id: x for x in A.alert_outbox(runs(spark)).collect()}
    assert set(alerts) == {3, 4, 5}
    body = alerts[3].html_body
    assert alerts[3].subject == "Alert: Task Failure or Row Mismatch in rx"
    for text in ("Task: compare_counts", "DAG: rx", "Retries: 1", "60 seconds", "Source rows: 4", "Destination rows: 2"):
        assert text in body
    assert "Source rows" not in alerts[4].html_body


def test_job_health(spark):
    got = {x.job_id: (x.attempts, x.errors, x.mismatches, x.last_problem_ts) for x in A.job_health_summary(runs(spark)).collect()}
    assert got["rx"] == (4, 1, 1, ts("2025-02-28 19:00:00.000512"))
    assert got["lab"] == (3, 1, 0, ts("2025-02-27 10:00:00"))


def test_local_iso_rendering(spark):
    df = make(spark, "task_runs", [
        {"run_id": 1, "run_ts": ts("2024-01-14 18:30:00")},
        {"run_id": 2, "run_ts": ts("2024-01-14 18:30:00.000250")},
    ])
    got = {x.run_id: (x.run_local, x.run_local_date) for x in A.run_time_local_iso(df).collect()}
    assert got[1] == ("2024-01-15T00:00:00+05:30", dt.date(2024, 1, 15))
    assert got[2] == ("2024-01-15T00:00:00.000250+05:30", dt.date(2024, 1, 15))


def test_destination_count_fills_empty_days(spark):
    target = spark.createDataFrame([(dt.date(2025, 1, 2), 1), (dt.date(2025, 1, 2), 2)], "report_date date, facility_id bigint")
    days = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (1, 2, 3)], "report_date date")
    got = {r.report_date.day: r.row_count for r in A.destination_count(target, "report_date", days).collect()}
    assert got == {1: 0, 2: 2, 3: 0}
