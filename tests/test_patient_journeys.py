"""Hand-worked cases for care episodes, patient flows, the research release, content checks and central tables. All rows are made up."""

import datetime as dt
import glob
import hashlib
import hmac
import re

import pytest

from tests.conftest import make
from tests.test_plans import plan
from wardstat.jobs import central, queries as q, transfer
from wardstat.jobs.audited import read_ledger
from wardstat.jobs.store import Store
from wardstat.operators import relational
from wardstat.plans import patients, quality, release
from wardstat.schemas import SOURCE_DDL


def at(day, hour=9, month=3):
    return dt.datetime(2025, month, day, hour)


def day(number, month=3):
    return dt.date(2025, month, number)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def visit(number, patient, ts, facility=1, **more):
    return {"episode_no": number, "patient_id": patient, "facility_id": facility, "entry_ts": ts, "is_valid": 1} | more


def stay(patient, admitted, discharged, facility=1, **more):
    return {"patient_id": patient, "facility_id": facility, "admit_ts": admitted, "discharge_ts": discharged, "is_valid": 1} | more


def test_care_episode_ends_after_the_gap_and_stays_cover_their_dates(spark):
    visits = [visit(1, 7, at(1)), visit(1, 7, at(1)), visit(2, 7, at(31, month=3)),  # 30 days later: the same episode
              visit(3, 7, at(1, month=5)),  # 31 days later: the next
              visit(4, 8, at(1), facility=None), visit(5, None, at(1)), visit(6, 8, at(2), is_valid=0)]
    stays = [stay(7, at(2, month=5), at(20, month=6), facility=2), stay(7, at(3, month=5), at(1)),  # the second has no sound discharge
             stay(7, at(20, month=7), None, facility=3)]
    empty = {name: make(spark, name, []) for name in ("prescriptions", "lab_requisitions")}
    drafts = make(spark, "prescriptions", [{"rx_id": 1, "patient_id": 8, "entry_ts": at(3), "is_valid": 1, "is_autosave": auto} for auto in (1, None)])
    got = patients.patient_care_episodes(make(spark, "episodes", visits), drafts, empty["lab_requisitions"], make(spark, "admissions", stays))
    assert rows(got) == [(7, day(1), day(31), 2, 0, 0, 0, 1), (7, day(1, 5), day(20, 7), 1, 0, 0, 3, 3), (8, day(1), day(1), 1, 0, 0, 0, 0)]
    nothing = patients.patient_care_episodes(make(spark, "episodes", []), *empty.values(), make(spark, "admissions", []))
    assert rows(nothing) == []
    with pytest.raises(ValueError):
        patients.patient_care_episodes(make(spark, "episodes", []), *empty.values(), make(spark, "admissions", []), max_gap=0)


def test_flows_need_a_later_date_within_the_window(spark):
    visits = [visit(1, 1, at(1)), visit(2, 1, at(1, 20), facility=2),  # same date: no flow
              visit(3, 1, at(31), facility=3), visit(4, 1, at(31), facility=3),  # 30 days after both
              visit(5, 2, at(1)), visit(6, 2, at(1, month=4), facility=3),  # 31 days: too late
              visit(7, 3, at(5)), visit(8, 3, at(6), facility=None), visit(9, 3, at(7))]
    stays = [stay(3, at(6), None, facility=3), stay(1, at(1), None, facility=3)]
    got = patients.patient_flows_between_hospitals(make(spark, "episodes", visits), make(spark, "admissions", stays))
    # Patient 1 was admitted at 3 on the first date only, which is no flow; patient 3 went 1 -> 3 (admitted) -> 1.
    assert rows(got) == [(1, 3, 2, 1), (2, 3, 1, 0), (3, 1, 1, 0)]


def test_flows_of_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "TASK_ROWS", 1)
    visits = [visit(k, 1, at(1 + k), facility=1 + k % 3) for k in range(20)]
    found = patients.patient_flows_between_hospitals(make(spark, "episodes", visits), make(spark, "admissions", []), window_days=1)
    assert set(re.findall(r"hashpartitioning\(patient_id.*?, (\d+)\)", plan(found))) == {"20"}
    assert rows(found) == [(1, 2, 1, 0), (2, 3, 1, 0), (3, 1, 1, 0)]


def test_care_episodes_of_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "TASK_ROWS", 1)
    empty = [make(spark, name, []) for name in ("prescriptions", "lab_requisitions", "admissions")]
    found = patients.patient_care_episodes(make(spark, "episodes", [visit(k, 1, at(1 + k)) for k in range(20)]), *empty)
    assert set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan(found))) == {"20"}
    assert rows(found) == [(1, day(1), day(20), 20, 0, 0, 0, 1)]


def test_content_check_names_the_finding_and_the_columns(spark, root):
    paid = lambda number, amount=None, mode=1: {"receipt_no": number, "amount": amount, "mode_id": mode, "receipt_ts": at(1)}
    source = make(spark, "payments", [paid(1), paid(2), paid(3), paid(3), paid(4), paid(5, mode=None), paid(6, mode=1), paid(6, mode=2)])
    target = make(spark, "payments", [paid(1), paid(3), paid(4, mode=None), paid(5), paid(5), paid(6, mode=2), paid(6, mode=2), paid(9)])
    want = [(2, "lost", 1, 0, None), (3, "repeated", 2, 1, None), (4, "changed", 1, 1, "mode_id"), (5, "changed", 1, 2, "mode_id"),
            (6, "changed", 2, 2, "mode_id"), (9, "extra", 0, 1, None)]
    assert rows(transfer.check_transfer_content(spark, source, target, "receipt_no")) == want
    alerts = spark.read.parquet(Store.of(spark).log("alert_outbox"))
    assert [("1 lost" in a.html_body, a.job_id) for a in alerts.collect()] == [(True, "transfer_content_check")]
    assert rows(transfer.check_transfer_content(spark, source, source, "receipt_no")) == []
    assert spark.read.parquet(Store.of(spark).log("alert_outbox")).count() == 1


def test_content_differences_deal_the_tables_once(spark):
    empty = make(spark, "payments", [])
    plan = quality.content_differences(empty, empty, "receipt_no")._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert physical.count("Exchange hashpartitioning") == 1


def prescription(number, patient, code="J06.9", facility=1, **more):
    document = '{"diagnosis": [{"code": "%s"}, {"code": "%s"}, {"code": 7}]}' % (code, code)
    return {"rx_id": number, "patient_id": patient, "facility_id": facility, "entry_ts": at(1, month=6), "is_valid": 1, "is_autosave": 0,
            "ehr_json": document} | more


def test_release_withholds_rare_diagnoses_and_keeps_the_secret(spark, tmp_path):
    many = [prescription(n, n % 3) for n in range(9)]
    rare = [prescription(20 + n, n, "A90") for n in range(2)] + [prescription(30, 5, "A90", is_autosave=1), prescription(31, 6, "A90", ehr_json="{")]
    table = make(spark, "prescriptions", many + rare)
    secret = "a made-up secret"
    released = release.research_release(table, secret, k=3)
    key = lambda patient: hmac.new(secret.encode(), str(patient).encode(), hashlib.sha256).hexdigest()
    assert rows(released) == sorted((key(patient), 1, day(1, 4), "J06.9") for patient in range(3))
    assert secret not in released._jdf.queryExecution().toString()
    other = {r.patient_key for r in release.research_release(table, "another", k=3).collect()}
    assert len(other) == 3 and not other & {r.patient_key for r in released.collect()}


def test_each_release_draws_its_own_secret(spark, root, tmp_path):
    make(spark, "prescriptions", [prescription(n, n) for n in range(5)]).write.parquet(f"{tmp_path}/in/prescriptions.parquet")
    keys = [{r.patient_key for r in q.research_release(spark, f"{tmp_path}/in").collect()} for _ in range(2)]
    assert len(keys[0]) == len(keys[1]) == 5 and not keys[0] & keys[1]
    assert spark.read.parquet(Store.of(spark).target("research_release")).columns == ["patient_key", "facility_id", "quarter", "diagnosis_code"]


def test_central_tables_hold_every_sound_row_once(spark, root, tmp_path):
    tables = {name: [] for name in SOURCE_DDL} | {
        "facilities": [{"facility_id": 1, "facility_name": "a", "is_valid": 0}], "payment_modes": [{"mode_id": 1}],
        "episodes": [visit(1, None, at(1)), visit(1, None, at(1)), visit(2, 1, at(1), facility=9), visit(2, 1, at(1), facility=9), visit(3, 1, at(1), facility=None)],
        "admissions": [stay(1, at(5), at(4)), stay(1, at(5), at(6)), stay(1, at(5), at(4), facility=9)],
        "payments": [{"receipt_no": n, "facility_id": 1, "mode_id": mode} for n, mode in enumerate((1, 2, None))],
    }
    for name, given in tables.items():
        make(spark, name, given).write.parquet(f"{tmp_path}/in/{name}.parquet")
    want = [("admissions", "bad_period", 1), ("admissions", "loaded", 1), ("admissions", "no_hospital", 1), ("episodes", "loaded", 1),
            ("episodes", "no_hospital", 2), ("episodes", "repeated", 2), ("payments", "loaded", 1), ("payments", "unknown_code", 2)]
    store = Store.of(spark)
    for _ in range(2):
        assert rows(central.central_tables_refresh(spark, f"{tmp_path}/in")) == want
        assert rows(spark.read.parquet(central.central_path(store, "episodes"))) == [(1, 1, None, at(1), 1, None)]
        aside = spark.read.parquet(f"{store.target('central_quarantine')}/source_table=admissions")
        assert sorted(r.outcome for r in aside.collect()) == ["bad_period", "no_hospital"]
        ledger = {r.job_id: (r.source_rows, r.destination_rows) for r in read_ledger(spark, store).collect()}
        assert ledger["central_episodes"] == (5, 1) and len(ledger) == 5
    assert not glob.glob(f"{store.log('alert_outbox')}/*.parquet")


def test_one_broken_table_is_logged_and_the_others_are_refreshed(spark, root, tmp_path):
    for name in SOURCE_DDL:
        if name != "episodes":
            make(spark, name, []).write.parquet(f"{tmp_path}/in/{name}.parquet")
    with pytest.raises(Exception, match="episodes"):
        central.central_tables_refresh(spark, f"{tmp_path}/in")
    store = Store.of(spark)
    assert [r.job_id for r in spark.read.parquet(store.log("failure_log")).collect()] == ["central_episodes"]
    assert len({r.job_id for r in spark.read.parquet(store.log("success_log")).collect()}) == 4
