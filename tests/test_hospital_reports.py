"""Hand-worked cases for stays, readmissions, silent feeds, surges, drugs, forecasts and repaired nights. All rows are made up."""

import datetime as dt
import re

from tests.conftest import make
from tests.test_plans import plan
from wardstat.jobs import nightly, queries as q, runs, transfer
from wardstat.jobs.hospital import load_hospital_night
from wardstat.jobs.store import Store
from wardstat.operators import relational
from wardstat.plans import documents, feeds, inpatients, outpatients
from wardstat.schemas import OUTPUT_DDL
from wardstat.sinks.partitions import read_target


def at(day, hour=0, month=3):
    return dt.datetime(2025, month, day, hour)


def stay(patient, admitted, discharged, status=16, facility=1, **more):
    return {"facility_id": facility, "patient_id": patient, "admit_ts": admitted, "discharge_ts": discharged, "status_code": status, "is_valid": 1} | more


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_census_merges_overlaps_and_keeps_open_stays(spark):
    stays = [stay(1, at(1, 9), at(4)), stay(1, at(1, 9), at(4)), stay(1, at(3, 8), at(5, 8)), stay(2, at(2, 8), at(2, 20)),
             stay(3, at(4, 8), None, status=12), stay(4, at(1), None, status=16), stay(5, at(3), at(1)), stay(6, at(1), at(9), is_valid=0)]
    got = inpatients.inpatient_daily_census(make(spark, "admissions", stays), dt.date(2025, 3, 2), dt.date(2025, 3, 6))
    assert rows(got) == [(dt.date(2025, 3, day), 1, n) for day, n in ((2, 1), (3, 1), (4, 2), (5, 1), (6, 1))]


def test_readmission_is_later_and_within_720_hours(spark):
    stays = [stay(1, at(1), at(2)), stay(1, at(1), at(2)), stay(1, at(2), at(3), status=19, facility=None),  # same moment: none
             stay(2, at(1), at(2)), stay(2, dt.datetime(2025, 4, 1), None, status=12, facility=7),  # exactly 30 days later
             stay(3, at(1), at(2)), stay(3, dt.datetime(2025, 4, 1, 0, 0, 1), None), stay(4, at(5), at(4))]
    got = inpatients.readmissions_within_30_days(make(spark, "admissions", stays), dt.datetime(2025, 5, 1))
    assert rows(got) == [(1, 2025, 3, 3, 1, 1 / 3, True)]
    assert not inpatients.readmissions_within_30_days(make(spark, "admissions", stays), dt.datetime(2025, 4, 30)).first().follow_up_complete


def test_gaps_end_with_the_next_row_or_the_source(spark):
    visits = [{"facility_id": f, "entry_ts": at(day)} for f, day in ((1, 1), (1, 1), (1, 5), (2, 2), (3, 1), (None, 8))]
    masters = make(spark, "facilities", [{"facility_id": f, "is_valid": int(f < 3)} for f in (1, 2, 3, 4)])
    got = feeds.silent_hospital_feeds(masters, {"episodes": (make(spark, "episodes", visits), "entry_ts")})
    day = lambda n: dt.date(2025, 3, n)
    assert rows(got) == [("episodes", 1, day(2), day(4), 3, False), ("episodes", 1, day(6), day(8), 3, True), ("episodes", 2, day(3), day(8), 6, True)]


def prescription(rx, patient, ts, document, facility=1):
    return {"rx_id": rx, "facility_id": facility, "patient_id": patient, "entry_ts": ts, "is_valid": 1, "is_autosave": 0, "ehr_json": document}


def test_drugs_count_prescriptions_once_and_days_always(spark):
    twice = '{"drugs":[{"name":"A","days":3},{"name":"A","days":4},{"name":"a"},{"name":7,"days":1},{"name":"B","days":2.5}]}'
    table = [prescription(1, 9, at(1), twice)] * 2 + [prescription(2, None, at(2), '{"drugs":[{"name":"A","days":"5"}]}'),
             prescription(3, 9, at(2), '{"drugs":'), prescription(4, 9, at(2), None), prescription(5, 9, at(2), '{"drugs":[{"name":"A","days":NaN}]}')]
    frame = make(spark, "prescriptions", table)
    assert rows(documents.monthly_drug_usage(frame)) == [(1, 2025, 3, "A", 2, 1, 7), (1, 2025, 3, "B", 1, 1, 0), (1, 2025, 3, "a", 1, 1, 0)]
    assert sorted(r.rx_id for r in documents.unreadable_prescriptions(frame).collect()) == [3, 4, 5]


def test_surge_needs_more_than_three_deviations(spark):
    case = lambda patient, day, code="X": prescription(1000 * day + patient, patient, at(day), f'{{"diagnosis":[{{"code":"{code}"}},{{"code":"{code}"}},{{"code":5}}]}}')
    table = [case(0, 1, "first")] + [case(p, day) for day in range(3, 10) for p in range(1 + day % 2)] + [case(p, 12) for p in range(4)] + [case(p, 13) for p in range(2)]
    got = {(r.report_date.day, r.diagnosis_code): r for r in documents.diagnosis_surge_alerts(make(spark, "prescriptions", table), dt.date(2025, 3, 1)).collect()}
    found = got[12, "X"]
    assert (found.case_count, round(found.baseline_mean, 6), found.alert) == (4, round(11 / 7, 6), True)
    assert got[9, "X"].baseline_mean is None and not got[9, "X"].alert and not got[13, "X"].alert


def test_forecast_learns_only_from_what_had_arrived(spark):
    visit = lambda ts, seen=None: {"facility_id": 1, "patient_id": 1, "entry_ts": ts, "recorded_ts": seen or ts, "is_valid": 1}
    weekly = [visit(dt.datetime(2025, 3, 3) + dt.timedelta(weeks=w, hours=h)) for w in range(-8, 0) for h in (1, 2)]
    later = [visit(dt.datetime(2025, 3, 3)), visit(dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 4))]
    first = rows(outpatients.outpatient_visit_forecast(make(spark, "episodes", weekly), dt.date(2025, 3, 3)))
    assert first == rows(outpatients.outpatient_visit_forecast(make(spark, "episodes", weekly + later), dt.date(2025, 3, 3)))
    assert [round(r[2], 6) for r in first] == [2, 0, 0, 0, 0, 0, 0]


def test_forecast_beats_last_four_weeks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    forecast = {(r.facility_id, r.forecast_date): r.expected_visits for r in q.outpatient_visit_forecast(spark, folder).collect()}
    as_of = min(day for _, day in forecast)
    visits = spark.read.parquet(f"{folder}/episodes.parquet").where("is_valid = 1 AND facility_id IS NOT NULL AND patient_id IS NOT NULL")
    real, guess = dict.fromkeys(forecast, 0), dict.fromkeys(forecast, 0)
    for r in visits.selectExpr("facility_id", "CAST(entry_ts AS date) AS day", "recorded_ts").collect():
        if (r.facility_id, r.day) in real:
            real[r.facility_id, r.day] += 1
        ahead = (as_of - r.day).days
        if 0 < ahead <= 28 and r.recorded_ts < dt.datetime.combine(as_of, dt.time()):
            guess[r.facility_id, as_of + dt.timedelta(days=-ahead % 7)] += 1 / 4
    error = lambda expected: sum((expected[key] - real[key]) ** 2 for key in real)
    assert error(forecast) < 0.95 * error(guess)


def test_one_hospital_is_repaired_and_others_stay(spark, root, data_root):
    folder = f"{data_root}/odd"
    nightly.run_daily_report(spark, folder, "daily_outpatient_visits")
    target = Store.of(spark).target("daily_outpatient_visits")
    before = rows(read_target(spark, target, OUTPUT_DDL["daily_outpatient_visits"]))
    facility = before[0][1]
    got = {r.job_id: r for r in load_hospital_night(spark, folder, facility).collect()}
    assert len(got) == len(nightly.DAILY_REPORTS) and all(r.matched for r in got.values())
    assert (got["daily_outpatient_visits"].source_rows, got["daily_outpatient_visits"].other_rows) == (1, len(before) - 1)
    assert rows(read_target(spark, target, OUTPUT_DDL["daily_outpatient_visits"])) == before
    unknown = load_hospital_night(spark, folder, -5).collect()
    assert {(r.facility_name, r.source_rows, r.destination_rows) for r in unknown} == {(None, 0, 0)}


def test_ledger_keeps_one_row_per_key(spark, root, tmp_path):
    run = lambda k, task, day, source, loaded: {"run_id": k, "job_id": "a", "task_id": task, "run_ts": at(day), "source_rows": source, "destination_rows": loaded}
    tables = {"first": [run(1, "export_data", 1, 5, None), run(2, "compare_counts", 1, None, 4), run(3, "compare_counts", 2, None, 9)],
              "second": [run(4, "export_data", 1, 6, None), run(5, "export_data", 3, 7, None)]}
    for name, table in tables.items():
        make(spark, "task_runs", table).write.parquet(f"{tmp_path}/{name}/task_runs.parquet")
    assert rows(runs.ledger_update(spark, f"{tmp_path}/first")) == [("a", dt.date(2025, 3, 1), 5, 4)]
    ledger = lambda: rows(spark.read.parquet(Store.of(spark).target("task_ledger")).select("run_date", "source_rows", "destination_rows"))
    assert ledger() == [(dt.date(2025, 3, 1), 5, 4)]
    runs.ledger_source_counts(spark, f"{tmp_path}/second")
    assert ledger() == [(dt.date(2025, 3, 1), 6, None), (dt.date(2025, 3, 3), 7, None)]


def test_alert_shows_marks_of_the_error(spark, root, tmp_path):
    run = {"run_id": 1, "job_id": "a&b", "task_id": "t", "run_ts": at(1), "error": "in <module> x && y", "retries": 1, "retry_delay_s": 5}
    make(spark, "task_runs", [run]).write.parquet(f"{tmp_path}/task_runs.parquet")
    assert "in &lt;module&gt; x &amp;&amp; y" in runs.alert_outbox(spark, str(tmp_path)).first().html_body


def test_day_counts_read_the_loaded_history(spark, root, data_root, monkeypatch):
    folder = f"{data_root}/odd"
    first = rows(transfer.destination_day_counts(spark, folder))
    monkeypatch.setattr(transfer, "load_outpatient_visit_history", None)
    assert rows(transfer.destination_day_counts(spark, folder)) == first


def test_waits_end_with_the_first_prescription_of_the_day(spark):
    visit = lambda n, patient, ts, facility=1: {"episode_no": n, "facility_id": facility, "patient_id": patient, "entry_ts": ts, "is_valid": 1}
    minute = lambda hour, minute, second=0: dt.datetime(2025, 3, 3, hour, minute, second)
    visits = [visit(1, 1, minute(9, 0)), visit(1, 1, minute(9, 0)), visit(2, 1, minute(9, 30)), visit(3, 2, minute(10, 0)),
              visit(4, 3, at(3)), visit(5, 4, minute(23, 50)), visit(6, None, minute(9, 0)), visit(7, 1, minute(9, 0), facility=2)]
    seen = [prescription(1, 1, minute(8, 0), None), prescription(2, 1, minute(10, 0, 30), None), prescription(3, 1, minute(11, 0), None),
            prescription(4, 2, minute(10, 0), None), prescription(5, 4, dt.datetime(2025, 3, 4, 0, 5), None), prescription(6, 3, at(3), None)]
    got = outpatients.outpatient_waiting_times(make(spark, "episodes", visits), make(spark, "prescriptions", seen))
    assert rows(got) == [(1, 2025, 3, 4, 3, 30.5, 60.5), (2, 2025, 3, 1, 0, None, None)]


def test_drug_courses_are_compared_by_their_first_and_last_dates(spark, monkeypatch):
    drug = lambda days: f'{{"drugs":[{{"name":"A","days":{days}}}]}}'
    courses = [(1, 1, 2), (1, 3, 10), (2, 5, 2), (3, 7, 1), (2, 8, 2),  # 5 to 9 without a break, twice with hospital 2
               (2, 12, 1), (3, 13, 1), (3, 20, 2), (1, 20, 2), (2, 22, 3)]  # 12 only, as 1 ends there; 22 has one hospital
    table = make(spark, "prescriptions", [prescription(k, 1, at(first), drug(days), facility=facility) for k, (facility, first, days) in enumerate(courses)])
    day = lambda n: dt.date(2025, 3, n)
    monkeypatch.setattr(relational, "TASK_ROWS", 1)
    found = documents.overlapping_drug_courses(table)
    assert rows(found) == [(1, "A", day(12), day(12), 1, 2), (1, "A", day(20), day(21), 2, 2), (1, "A", day(5), day(9), 5, 3)]
    text = plan(found)
    assert "sequence(" not in text and set(re.findall(r"hashpartitioning\(patient_id.*?, (\d+)\)", text)) == {"10"}


def test_drug_courses_overlap_across_hospitals_only(spark):
    drug = lambda name, days: f'{{"drugs":[{{"name":"{name}","days":{days}}}]}}'
    table = [prescription(1, 1, at(1), drug("A", 5)), prescription(2, 1, at(4, 23), drug("A", 3), facility=2), prescription(2, 1, at(4, 23), drug("A", 3), facility=2),
             prescription(3, 1, at(6), drug("A", 4), facility=3), prescription(4, 1, at(9), drug("A", 2), facility=2),  # doubled on 4, 5 and 6, then on 9
             prescription(5, 2, at(1), drug("A", 9)), prescription(6, 2, at(2), drug("A", 9)), prescription(7, 2, at(2), drug("a", 9), facility=2),
             prescription(8, 3, at(1), drug("B", 2)), prescription(9, 3, at(3), drug("B", 2), facility=2),
             prescription(10, 4, at(1), drug("C", 367)), prescription(11, 4, at(1), drug("C", '"4"')), prescription(12, 4, at(1), drug("C", 4), facility=2)]
    day = lambda n: dt.date(2025, 3, n)
    assert rows(documents.overlapping_drug_courses(make(spark, "prescriptions", table))) == [(1, "A", day(4), day(6), 3, 3), (1, "A", day(9), day(9), 1, 2)]
