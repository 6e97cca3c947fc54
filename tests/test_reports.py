"""Hand-worked cases on small built tables.

Run date 2025-03-01 makes yesterday 2025-02-28, the last day of a 28-day month
with four Sundays (2, 9, 16, 23), while the run month has 31 days.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import make
from wardstat.plans import reports as R
from wardstat.plans.ingest import payload_summary, user_profiles

RUN = dt.date(2025, 3, 1)
DAY = dt.date(2025, 2, 28)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_outpatient_day_edges_and_null_patients(spark):
    episodes = make(spark, "episodes", [
        {"facility_id": 1, "patient_id": 7, "entry_ts": ts("2025-02-27 23:59:59"), "is_valid": 1},
        {"facility_id": 1, "patient_id": 7, "entry_ts": ts("2025-02-28 00:00:00"), "is_valid": 1},
        {"facility_id": 1, "patient_id": 7, "entry_ts": ts("2025-02-28 23:59:59.999999"), "is_valid": 1},
        {"facility_id": 1, "patient_id": 7, "entry_ts": ts("2025-03-01 00:00:00"), "is_valid": 1},
        {"facility_id": 1, "patient_id": None, "entry_ts": ts("2025-02-28 10:00:00"), "is_valid": 1},
        {"facility_id": 1, "patient_id": 8, "entry_ts": ts("2025-02-28 10:00:00"), "is_valid": 0},
        {"facility_id": 1, "patient_id": 9, "entry_ts": ts("2025-02-28 10:00:00"), "is_valid": None},
        {"facility_id": 2, "patient_id": None, "entry_ts": ts("2025-02-28 11:00:00"), "is_valid": 1},
        {"facility_id": 3, "patient_id": 5, "entry_ts": ts("2025-02-28 11:00:00"), "is_valid": 1},
        {"facility_id": None, "patient_id": 5, "entry_ts": ts("2025-02-28 11:00:00"), "is_valid": 1},
    ])
    facilities = make(spark, "facilities", [
        {"facility_id": 1, "facility_name": " Ward One ", "is_valid": 1},
        {"facility_id": 2, "facility_name": "TWO", "is_valid": 1},
        {"facility_id": 3, "facility_name": "Retired", "is_valid": 0},
    ])
    got = {(r.facility_id, r.facility_name): r.visit_count
           for r in R.daily_outpatient_visits(episodes, facilities, RUN).collect()}
    assert got == {(1, " Ward One "): 2, (2, "TWO"): 0}
    history = {(r.report_date, r.facility_id): r.visit_count
               for r in R.outpatient_visit_history(episodes, ts("2025-03-01 00:00:00")).collect()}
    assert history[(dt.date(2025, 2, 27), 1)] == 1
    assert history[(DAY, 1)] == 2
    assert history[(dt.date(2025, 3, 1), 1)] == 1
    assert history[(DAY, 3)] == 1


def test_monthly_average_visits_last_day_sundays_and_rounding(spark):
    rows = (
        [{"facility_id": 1, "patient_id": i, "entry_ts": ts("2025-02-03 09:00:00"), "is_valid": 1} for i in range(43)]
        + [{"facility_id": 1, "patient_id": i, "entry_ts": ts("2025-02-02 09:00:00"), "is_valid": 1} for i in range(10)]
        + [{"facility_id": 1, "patient_id": 1, "entry_ts": ts("2025-02-28 00:00:00"), "is_valid": 1}]
        + [{"facility_id": 1, "patient_id": i, "entry_ts": ts("2025-02-28 10:00:00"), "is_valid": 1} for i in range(29)]
    )
    episodes = make(spark, "episodes", rows)
    run_ts = ts("2025-03-01 00:00:00")

    def average(**options):
        [row] = R.monthly_average_visits_for_run(episodes, RUN, run_ts, **options).collect()
        assert (row.year, row.month, row.run_ts) == (2025, 2, run_ts)
        return row.average_visits

    assert average() == 2  # 44 / 28 = 1.57
    assert average(full_last_day=True) == 3  # 73 / 28 = 2.61
    assert average(working_days=True) == 2  # 44 / 24 = 1.83


def test_round_half_away_from_zero(spark):
    episodes = make(spark, "episodes", [
        {"facility_id": 1, "patient_id": 1, "entry_ts": ts("2025-02-03 09:00:00"), "is_valid": 1} for _ in range(14)
    ])
    [row] = R.monthly_average_visits_for_run(episodes, RUN, ts("2025-03-01 00:00:00")).collect()
    assert row.average_visits == 1  # 14 / 28 = 0.5 rounds up


def test_prescriptions_only_autosaved_give_no_row(spark):
    rx = make(spark, "prescriptions", [
        {"facility_id": 1, "patient_id": 1, "entry_ts": ts("2025-02-28 09:00:00"), "is_valid": 1, "is_autosave": 1},
        {"facility_id": 1, "patient_id": 1, "entry_ts": ts("2025-02-28 09:00:00"), "is_valid": 1, "is_autosave": None},
        {"facility_id": 2, "patient_id": None, "entry_ts": ts("2025-02-28 09:00:00"), "is_valid": 1, "is_autosave": 0},
    ])
    got = {r.facility_id: r.prescription_count for r in R.daily_prescriptions(rx, RUN).collect()}
    assert got == {2: 0}


def test_lab_tests_pairing_with_master(spark):
    reqs = make(spark, "lab_requisitions", [
        {"facility_id": 1, "patient_id": 1, "test_code": c, "entry_ts": ts("2025-02-28 09:00:00"), "is_valid": 1}
        for c in (10, 20, 30, 40, None)
    ])
    tests = make(spark, "lab_tests", [
        {"test_code": 10, "test_name": "CBC", "is_valid": 1},
        {"test_code": 20, "test_name": "Old", "is_valid": 0},
        {"test_code": 40, "test_name": "Lipid", "is_valid": 1},
        {"test_code": 40, "test_name": "Lipid", "is_valid": 1},
        {"test_code": 40, "test_name": None, "is_valid": 1},
    ])
    got = {(r.test_code, r.test_name): r.test_count for r in R.daily_lab_tests(reqs, tests, RUN).collect()}
    assert got == {(10, "CBC"): 1, (40, "Lipid"): 2, (40, None): 1}


def test_admissions_discharges_sides(spark):
    adm = make(spark, "admissions", [
        {"facility_id": 1, "admission_no": 1, "patient_id": 1, "admit_ts": ts("2025-02-28 08:00:00"), "is_valid": 1},
        {"facility_id": 1, "admission_no": 2, "patient_id": 2, "admit_ts": ts("2025-02-28 09:00:00"), "is_valid": 1},
        {"facility_id": 2, "admission_no": 3, "patient_id": 3, "admit_ts": ts("2025-02-28 08:00:00"),
         "discharge_ts": ts("2025-02-28 20:00:00"), "status_code": 16, "is_valid": 1},
        {"facility_id": 2, "admission_no": 4, "patient_id": 4, "admit_ts": ts("2025-02-28 08:00:00"),
         "discharge_ts": ts("2025-02-28 20:00:00"), "status_code": 12, "is_valid": 1},
        {"facility_id": 2, "admission_no": None, "patient_id": 5, "admit_ts": ts("2025-02-28 08:00:00"), "is_valid": 1},
    ])
    both = {r.facility_id: (r.admission_count, r.discharge_count) for r in R.daily_admissions_discharges(adm, RUN).collect()}
    assert both == {2: (2, 1)}
    either = {r.facility_id: (r.admission_count, r.discharge_count)
              for r in R.daily_admissions_discharges(adm, RUN, keep_one_sided=True).collect()}
    assert either == {1: (2, 0), 2: (2, 1)}


def test_billing_by_mode_name_and_average(spark):
    pays = make(spark, "payments", [
        {"receipt_no": 1, "facility_id": 1, "receipt_ts": ts("2025-02-28 09:00:00"), "amount": Decimal("100.00"),
         "mode_id": 1, "payment_status": 1, "is_valid": 1},
        {"receipt_no": 2, "facility_id": 1, "receipt_ts": ts("2025-02-28 10:00:00"), "amount": Decimal("55.00"),
         "mode_id": 2, "payment_status": 1, "is_valid": 1},
        {"receipt_no": 3, "facility_id": 1, "receipt_ts": ts("2025-02-28 11:00:00"), "amount": Decimal("77.50"),
         "mode_id": 3, "payment_status": 1, "is_valid": 1},
        {"receipt_no": 4, "facility_id": 1, "receipt_ts": ts("2025-02-28 12:00:00"), "amount": Decimal("999.00"),
         "mode_id": 1, "payment_status": 0, "is_valid": 1},
        {"receipt_no": 5, "facility_id": 1, "receipt_ts": ts("2025-02-28 12:00:00"), "amount": None,
         "mode_id": 4, "payment_status": 1, "is_valid": 1},
        {"receipt_no": 6, "facility_id": 1, "receipt_ts": ts("2025-02-28 12:00:00"), "amount": Decimal("-77.50"),
         "mode_id": 5, "payment_status": 1, "is_valid": 1},
    ])
    modes = make(spark, "payment_modes", [
        {"mode_id": 1, "mode_name": "Cash", "is_valid": 1},
        {"mode_id": 2, "mode_name": "Cash", "is_valid": 1},
        {"mode_id": 3, "mode_name": "Card", "is_valid": 1},
        {"mode_id": 4, "mode_name": "UPI", "is_valid": 1},
        {"mode_id": 5, "mode_name": "Card ", "is_valid": 1},
    ])
    totals = {r.mode_name: r.total_amount for r in R.daily_billing_by_mode(pays, modes, RUN).collect()}
    assert totals == {"Cash": Decimal("155.00"), "Card": Decimal("77.50"), "UPI": None, "Card ": Decimal("-77.50")}
    avg = {r.mode_name: (r.average_amount, r.year, r.month)
           for r in R.average_bill_by_mode_for_run(pays, modes, RUN).collect()}
    assert avg == {"Cash": (5, 2025, 2), "Card": (3, 2025, 2), "UPI": (None, 2025, 2), "Card ": (-3, 2025, 2)}


def test_health_exchange_json_and_token_rules(spark):
    bodies = [
        '{"acknowledgement":{"status":"SUCCESS"}}',
        '{"acknowledgement":{"status":"FAILED"}}',
        '{"other":1}',
        '{"acknowledgement":{"status":"SUC',
        None,
        '{"acknowledgement":{"status":"FAILED"},"acknowledgement":{"status":"SUCCESS"}}',
        '{"acknowledgement":{"status":"success"}}',
    ]
    care = make(spark, "care_context_log", [
        {"log_id": i, "facility_code": "41476", "entry_ts": ts("2025-02-28 09:00:00"), "api_key": "on-add_care_context",
         "status": "1", "response_body": b, "is_valid": 1}
        for i, b in enumerate(bodies)
    ])
    requests = ['{"tokenNumber":"0012"}', '{"tokenNumber":"0123"}', '{"tokenNumber": "0012"}', '{"x":1}', None]
    share = make(spark, "profile_share_log", [
        {"log_id": i, "facility_code": "41476", "entry_ts": ts("2025-02-28 10:00:00"), "api_key": "ON_PROFILE_SHARE_HIP",
         "status": "1", "request_body": b}
        for i, b in enumerate(requests)
    ])
    [row] = R.daily_health_exchange(care, share, RUN).collect()
    assert (row.facility_code, row.record_count, row.token_count) == ("41476", 2, 3)
    assert R.malformed_record_candidates(care, DAY, DAY).count() == 1
    reasons = sorted(r.reason for r in R.care_context_response_quarantine(care).collect())
    assert reasons == ["malformed", "null"]


def test_user_payloads_first_result_and_rejections(spark):
    # Made-up payloads for the test, shaped like a user-profile API response.
    good = '{"results":[{"name":{"first":" Ana ","last":"Ruiz"},"location":{"country":"Perú"},' \
           '"login":{"username":"ana","password":"x"},"email":"a@example.org"},{"name":5}]}'
    rows = [
        {"payload_id": 1, "landed_ts": ts("2025-02-28 09:00:00"), "body": good},
        {"payload_id": 2, "landed_ts": ts("2025-02-28 09:30:00"), "body": '{"results":[]}'},
        {"payload_id": 3, "landed_ts": ts("2025-02-28 10:00:00"),
         "body": '{"results":[{"name":{"first":"B","last":"C"},"location":{"country":"X"},"login":{"username":"b"}}]}'},
        {"payload_id": 4, "landed_ts": ts("2025-02-28 10:30:00"), "body": '{"results":[{"name":'},
        {"payload_id": 5, "landed_ts": ts("2025-02-28 11:00:00"), "body": None},
        {"payload_id": 6, "landed_ts": ts("2025-02-28 11:30:00"), "body": '{"error":"rate limited"}'},
        {"payload_id": 7, "landed_ts": ts("2025-02-28 12:00:00"), "body": '{"results":"none"}'},
    ]
    payloads = make(spark, "user_payloads", rows)
    loaded, rejected = user_profiles(payloads, ts("2025-03-01 00:00:00"))
    [user] = loaded.collect()
    assert (user.payload_id, user.first_name, user.country, user.email) == (1, " Ana ", "Perú", "a@example.org")
    assert "password" not in loaded.columns
    reasons = {r.payload_id: r.reason for r in rejected.collect()}
    assert reasons == {2: "no_result", 3: "missing_field", 4: "unparsable", 5: "unparsable", 6: "no_result", 7: "no_result"}
    summary = {r.payload_id: (r.is_object, r.result_count) for r in payload_summary(payloads).collect()}
    assert summary == {1: (True, 2), 2: (True, 0), 3: (True, 1), 4: (False, None), 5: (False, None),
                       6: (True, None), 7: (True, None)}
    with_password, _ = user_profiles(payloads, ts("2025-03-01 00:00:00"), keep_password=True)
    assert [r.password for r in with_password.collect()] == ["x"]


@pytest.mark.parametrize("facilities,expected", [(None, {1, 2}), ([2], {2})])
def test_facility_filter(spark, facilities, expected):
    rx = make(spark, "prescriptions", [
        {"facility_id": f, "patient_id": 1, "entry_ts": ts("2025-02-28 09:00:00"), "is_valid": 1, "is_autosave": 0}
        for f in (1, 2)
    ])
    assert {r.facility_id for r in R.daily_prescriptions(rx, RUN, facilities).collect()} == expected


def test_repeated_rows_whole_row_and_copy_key_agree(spark):
    from wardstat.plans.quality import repeated_rows

    # Made-up payload rows: exact repeats, a NULL body, and near-copies differing in case or spaces.
    rows = [
        {"payload_id": 1, "landed_ts": ts("2025-01-01 00:00:00"), "body": "a"},
        {"payload_id": 1, "landed_ts": ts("2025-01-01 00:00:00"), "body": "a"},
        {"payload_id": 2, "landed_ts": ts("2025-01-01 00:00:00"), "body": None},
        {"payload_id": 2, "landed_ts": ts("2025-01-01 00:00:00"), "body": None},
        {"payload_id": 3, "landed_ts": ts("2025-01-01 00:00:00"), "body": "A"},
        {"payload_id": 4, "landed_ts": ts("2025-01-01 00:00:00"), "body": "a "},
    ]
    df = make(spark, "user_payloads", rows)
    whole = repeated_rows("user_payloads", df).first()
    keyed = repeated_rows("user_payloads", df, "payload_id").first()
    assert (whole.total_rows, whole.distinct_rows, whole.repeated_rows) == (6, 4, 2)
    assert whole == keyed


def test_rows_with_one_id_and_different_values_are_not_repeats(spark):
    from wardstat.plans.quality import repeated_rows

    rows = [{"receipt_no": 1, "mode_id": 5}, {"receipt_no": 1, "mode_id": 6}, {"receipt_no": 1, "facility_id": 5}]
    found = repeated_rows("payments", make(spark, "payments", rows), "receipt_no").first()
    assert (found.total_rows, found.distinct_rows, found.repeated_rows) == (3, 3, 0)


def test_strict_cast_and_strict_json(spark):
    from pyspark.sql import functions as F

    from wardstat.functions.dates import cast_value
    from wardstat.functions.json import json_text

    good = spark.createDataFrame([("12",), (None,)], "v string")
    assert [r[0] for r in good.select(cast_value("v", "int")).collect()] == [12, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("1x",)], "v string").select(cast_value("v", "int")).collect()
    body = spark.createDataFrame([('{"a":{"b":"x"}}',), ('{"a":',)], "v string")
    assert [r[0] for r in body.select(json_text("v", ["a", "b"])).collect()] == ["x", None]
    with pytest.raises(Exception):
        body.select(json_text(F.col("v"), ["a", "b"], strict=True)).collect()
