"""Streams equal a brute-force batch answer, and a restart from checkpoint loses and repeats nothing."""

import datetime as dt
from collections import Counter

from tests.conftest import make
from wardstat.streaming import jobs as S

L = dt.timedelta(hours=2)


def ts(text):
    return dt.datetime.fromisoformat(text)


def episode(no, fac, patient, entry, recorded, valid=1):
    return {"episode_no": no, "facility_id": fac, "patient_id": patient, "entry_ts": ts(entry),
            "is_valid": valid, "recorded_ts": ts(recorded)}


ROWS = [
    episode(12, 1, 19, "2026-06-01 08:00:00", "2025-01-01 09:30:00"),  # dated far ahead: its day stays open, others count on
    episode(1, 1, 10, "2025-01-01 09:00:00", "2025-01-01 09:01:00"),
    episode(2, 1, None, "2025-01-01 10:00:00", "2025-01-01 10:00:00"),
    episode(3, 2, 11, "2025-01-01 23:30:00", "2025-01-02 01:59:59"),   # recorded just in time
    episode(4, 2, 12, "2025-01-01 23:40:00", "2025-01-02 02:00:00"),   # recorded at closing: late
    episode(5, None, 13, "2025-01-01 12:00:00", "2025-01-01 12:00:00"),
    episode(6, 1, 14, "2025-01-02 08:00:00", "2025-01-02 08:00:00", valid=0),
    episode(7, 1, 15, "2025-01-02 09:00:00", "2025-01-02 09:00:00"),
    episode(8, 1, 15, "2025-01-02 09:00:00", "2025-01-02 09:00:00"),   # a repeated row counts again
    episode(9, 1, 16, "2025-01-01 11:00:00", "2025-01-03 05:00:00"),   # days late: dropped
    episode(10, 3, 17, "2025-01-03 08:00:00", "2025-01-03 08:00:00"),
    episode(11, 3, 18, "2025-01-04 01:00:00", "2025-01-04 02:30:00"),  # clock passes 2025-01-03 closing
]


def brute_force(rows):
    clock = max(r["recorded_ts"] for r in rows)
    out = Counter()
    groups = set()
    for r in rows:
        day = r["entry_ts"].date()
        closes = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) + L
        if r["is_valid"] == 1 and r["facility_id"] is not None and r["recorded_ts"] < closes and closes <= clock:
            groups.add((day, r["facility_id"]))
            out[(day, r["facility_id"])] += r["patient_id"] is not None
    return {g: out[g] for g in groups}


def land(spark, rows, folder, part):
    make(spark, "episodes", rows).coalesce(1).write.parquet(f"{folder}/episodes/part={part:04d}")


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    ordered = sorted(ROWS, key=lambda r: r["recorded_ts"])
    first, second = ordered[:6], ordered[6:]
    land(spark, first[:3], landing, 0)
    land(spark, first[3:], landing, 1)
    S.run_stream_daily_visits(spark, landing, target, ckpt)
    land(spark, second, landing, 2)
    out = S.run_stream_daily_visits(spark, landing, target, ckpt).collect()
    got = {(r.report_date, r.facility_id): r.visit_count for r in out}
    assert len(out) == len(got)
    assert got == brute_force(ROWS)
    assert got[(dt.date(2025, 1, 1), 2)] == 1
    assert got[(dt.date(2025, 1, 2), 1)] == 2
    assert (dt.date(2025, 1, 4), 3) not in got


def test_exchange_stream_closes_days_on_either_log_and_survives_restart(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))

    def care(i, code, entry, body='{"acknowledgement":{"status":"SUCCESS"}}', status="1"):
        return {"log_id": i, "facility_code": code, "entry_ts": ts(entry), "api_key": "on-add_care_context",
                "status": status, "response_body": body, "is_valid": 1}

    def share(i, code, entry, body='{"tokenNumber":"0123"}'):
        return {"log_id": i, "facility_code": code, "entry_ts": ts(entry), "api_key": "ON_PROFILE_SHARE_HIP",
                "status": "1", "request_body": body}

    care_1 = [care(1, "10", "2025-01-01 09:00:00"), care(2, "10", "2025-01-01 10:00:00"),
              care(3, "20", "2025-01-01 11:00:00"), care(4, "10", "2025-01-01 12:00:00", body="<html>")]
    share_1 = [share(1, "10", "2025-01-01 09:30:00"), share(2, "20", "2025-01-01 09:30:00", body='{"tokenNumber":"0012"}'),
               share(3, "30", "2025-01-01 13:00:00")]
    care_2 = [care(5, "10", "2025-01-02 08:00:00"), care(6, " 10", "2025-01-02 09:00:00")]
    share_2 = [share(4, "10", "2025-01-02 08:30:00"), share(5, " 10", "2025-01-02 09:30:00"),
               share(6, "10", "2025-01-03 02:00:00")]   # the last row closes 2025-01-02 on the token log alone
    make(spark, "care_context_log", care_1).coalesce(1).write.parquet(f"{landing}/care_context_log/part=0000")
    make(spark, "profile_share_log", share_1).coalesce(1).write.parquet(f"{landing}/profile_share_log/part=0000")
    first = S.run_stream_health_exchange(spark, landing, target, ckpt).collect()
    assert first == []  # 2025-01-01 is still open at 13:00
    make(spark, "care_context_log", care_2).coalesce(1).write.parquet(f"{landing}/care_context_log/part=0001")
    make(spark, "profile_share_log", share_2).coalesce(1).write.parquet(f"{landing}/profile_share_log/part=0001")
    out = S.run_stream_health_exchange(spark, landing, target, ckpt).collect()
    got = sorted((r.report_date.day, r.facility_code, r.record_count, r.token_count) for r in out)
    assert got == [(1, "10", 2, 1), (2, " 10", 1, 1), (2, "10", 1, 1)]


def test_exchange_logs_spread_over_different_numbers_of_files(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    days = [f"2025-01-0{d} 09:00:00" for d in range(1, 6)]
    care = [{"log_id": i, "facility_code": "10", "entry_ts": ts(day), "api_key": "on-add_care_context", "status": "1",
             "response_body": '{"acknowledgement":{"status":"SUCCESS"}}', "is_valid": 1} for i, day in enumerate(days)]
    share = [{"log_id": i, "facility_code": "10", "entry_ts": ts(day), "api_key": "ON_PROFILE_SHARE_HIP", "status": "1",
              "request_body": '{"tokenNumber":"0123"}'} for i, day in enumerate(days)]
    for i, row in enumerate(care):
        make(spark, "care_context_log", [row]).coalesce(1).write.parquet(f"{landing}/care_context_log/part={i:04d}")
    make(spark, "profile_share_log", share).coalesce(1).write.parquet(f"{landing}/profile_share_log/part=0000")
    out = S.run_stream_health_exchange(spark, landing, target, ckpt).collect()
    assert sorted((r.report_date.day, r.record_count, r.token_count) for r in out) == [(d, 1, 1) for d in range(1, 5)]
