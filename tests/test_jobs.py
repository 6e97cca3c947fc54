"""Audited loads: partition replacement, reruns, ledger, logs, and the nightly batch."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import make
from wardstat.jobs import backfill, late, nightly
from wardstat.jobs.audited import read_ledger
from wardstat.jobs.store import Store
from wardstat.schemas import SOURCE_DDL

RUN = dt.date(2025, 3, 1)


def ts(text):
    return dt.datetime.fromisoformat(text)


def write_sources(spark, folder, tables):
    for name in SOURCE_DDL:
        rows = tables.get(name, [])
        make(spark, name, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def payments_on(day, amounts):
    return [
        {"receipt_no": i, "facility_id": 1, "receipt_ts": ts(f"{day} 09:00:00"), "amount": Decimal(a), "mode_id": 1,
         "payment_status": 1, "is_valid": 1, "recorded_ts": ts(f"{day} 09:00:00")}
        for i, a in enumerate(amounts)
    ]


MODES = [{"mode_id": 1, "mode_name": "Cash", "is_valid": 1}]


def test_rerun_replaces_partition_and_empty_rerun_empties_it(spark, root, tmp_path):
    src = write_sources(spark, tmp_path / "v1", {"payments": payments_on("2025-02-28", ["1.00", "2.00"]), "payment_modes": MODES})
    first = nightly.load_daily_billing_by_mode(spark, src, RUN).collect()
    again = nightly.load_daily_billing_by_mode(spark, src, RUN).collect()
    assert first == again and [r.total_amount for r in first] == [Decimal("3.00")]
    store = Store.of(spark)
    target = spark.read.parquet(store.target("daily_billing_by_mode"))
    assert target.count() == 1
    empty = write_sources(spark, tmp_path / "v2", {"payments": [], "payment_modes": MODES})
    assert nightly.load_daily_billing_by_mode(spark, empty, RUN).count() == 0
    ledger = read_ledger(spark, store).where(F.col("job_id") == "daily_billing_by_mode").collect()
    assert [(r.run_date, r.source_rows, r.destination_rows) for r in ledger] == [(RUN, 0, 0)]
    success = spark.read.parquet(store.log("success_log")).where(F.col("job_id") == "daily_billing_by_mode")
    assert success.count() == 3 * 4


def test_strict_exchange_refuses_malformed_night(spark, root, tmp_path):
    care = [
        {"log_id": 1, "facility_code": "1", "entry_ts": ts("2025-02-28 09:00:00"), "api_key": "on-add_care_context",
         "status": "1", "response_body": "<html>502</html>", "is_valid": 1},
    ]
    src = write_sources(spark, tmp_path / "src", {"care_context_log": care})
    assert nightly.load_daily_health_exchange_strict(spark, src, RUN).count() == 0
    store = Store.of(spark)
    failures = spark.read.parquet(store.log("failure_log")).collect()
    assert len(failures) == 1 and "not valid JSON" in failures[0].message
    assert spark.read.parquet(store.log("alert_outbox")).count() == 1


def test_nightly_batch_ledger_and_restart(spark, root, tmp_path, monkeypatch):
    src = write_sources(spark, tmp_path / "src", {"payments": payments_on("2025-02-28", ["5.00"]), "payment_modes": MODES})
    ledger = {r.job_id: (r.source_rows, r.destination_rows, r.matched) for r in nightly.nightly_report_batch(spark, src, RUN).collect()}
    assert set(ledger) == set(nightly.DAILY_REPORTS)
    assert ledger["daily_billing_by_mode"] == (1, 1, True)
    assert ledger["daily_prescriptions"] == (0, 0, True)
    changed = write_sources(spark, tmp_path / "v2", {"payments": payments_on("2025-02-28", ["5.00"]) + [
        {**payments_on("2025-02-28", ["7.00"])[0], "receipt_no": 9, "facility_id": 2}], "payment_modes": MODES})
    again = {r.job_id: r.source_rows for r in nightly.nightly_report_batch(spark, changed, RUN).collect()}
    assert again["daily_billing_by_mode"] == 2  # a finished night is loaded anew

    load, loaded = nightly.run_daily_report, []

    def stopped(spark, source_dir, name, *rest):
        if name == "daily_lab_tests" and loaded.count("daily_prescriptions") == 1:
            loaded.append("stop")
            raise KeyboardInterrupt
        loaded.append(name)
        return load(spark, source_dir, name, *rest)

    monkeypatch.setattr(nightly, "run_daily_report", stopped)
    with pytest.raises(KeyboardInterrupt):
        nightly.nightly_report_batch(spark, changed, RUN)
    loaded.append("daily_prescriptions")  # lets the next call pass
    before = len(loaded)
    nightly.nightly_report_batch(spark, changed, RUN)
    assert loaded[before:] == list(nightly.DAILY_REPORTS)[2:]


def test_one_facility_run_keeps_the_others(spark, root, tmp_path):
    rows = payments_on("2025-02-28", ["5.00"]) + [{**payments_on("2025-02-28", ["7.00"])[0], "facility_id": 2}]
    names = [{"facility_id": 2, "facility_name": "Hill clinic", "is_valid": 1}]
    src = write_sources(spark, tmp_path / "v1", {"payments": rows, "payment_modes": MODES, "facilities": names})
    nightly.load_daily_billing_by_mode(spark, src, RUN)
    rows[0]["amount"], rows[1]["amount"] = Decimal("1.00"), Decimal("8.00")
    src = write_sources(spark, tmp_path / "v2", {"payments": rows, "payment_modes": MODES, "facilities": names})
    out = nightly.load_daily_billing_by_mode(spark, src, RUN, facilities=[2])
    assert {r.facility_id: r.total_amount for r in out.collect()} == {1: Decimal("5.00"), 2: Decimal("8.00")}
    assert "Hill clinic" in str(spark.read.parquet(Store.of(spark).log("success_log")).collect())


def test_backfill_replaces_only_its_range(spark, root, tmp_path):
    rows = payments_on("2025-02-26", ["1.00"]) + payments_on("2025-02-27", ["2.00"]) + payments_on("2025-02-28", ["4.00"])
    src = write_sources(spark, tmp_path / "v1", {"payments": rows, "payment_modes": MODES})
    out = backfill.billing_by_mode_backfill(spark, src)
    assert {r.report_date.day: r.total_amount for r in out.collect()} == {26: Decimal("1.00"), 27: Decimal("2.00"), 28: Decimal("4.00")}
    src2 = write_sources(spark, tmp_path / "v2", {"payments": payments_on("2025-02-28", ["9.00"]), "payment_modes": MODES})
    backfill.billing_by_mode_backfill(spark, src2, dt.date(2025, 2, 27), dt.date(2025, 2, 28))
    target = spark.read.parquet(Store.of(spark).target("daily_billing_by_mode"))
    assert {r.report_date.day: r.total_amount for r in target.collect()} == {26: Decimal("1.00"), 28: Decimal("9.00")}
    ledger = read_ledger(spark, Store.of(spark)).where(F.col("job_id") == "daily_billing_by_mode")
    assert {r.run_date.day: (r.source_rows, r.destination_rows) for r in ledger.collect()} == {27: (1, 1), 28: (0, 0), 1: (1, 1)}


def test_failed_write_keeps_the_old_partition(spark, tmp_path):
    from wardstat.sinks.partitions import read_target, replace_partition

    target = str(tmp_path / "target")
    ddl = "report_date date, facility_id bigint, n bigint"
    day = dt.date(2025, 2, 28)
    good = spark.createDataFrame([(day, 1, 5)], ddl)
    assert replace_partition(good, target, {"report_date": day}) == 1
    broken = good.withColumn("n", F.raise_error(F.lit("source went away")).cast("bigint"))
    with pytest.raises(Exception):
        replace_partition(broken, target, {"report_date": day})
    assert [tuple(r) for r in read_target(spark, target, ddl).collect()] == [(day, 1, 5)]
    assert replace_partition(good.limit(0), target, {"report_date": day}) == 0
    assert read_target(spark, target, ddl).count() == 0


def test_loaded_targets_are_queryable_by_sql(spark, root, tmp_path):
    from wardstat.jobs.views import register_targets

    src = write_sources(spark, tmp_path / "src", {"payments": payments_on("2025-02-28", ["2.50", "1.25"]), "payment_modes": MODES})
    nightly.load_daily_billing_by_mode(spark, src, RUN)
    views = register_targets(spark)
    assert {"daily_billing_by_mode", "ledger", "success_log"} <= set(views)
    [row] = spark.sql("SELECT mode_name, total_amount FROM daily_billing_by_mode").collect()
    assert (row.mode_name, row.total_amount) == ("Cash", Decimal("3.75"))
    [ledger] = spark.sql("SELECT source_rows, destination_rows FROM ledger WHERE job_id = 'daily_billing_by_mode'").collect()
    assert tuple(ledger) == (1, 1)


def test_nightly_batch_goes_on_after_a_failing_report(spark, root, tmp_path):
    src = write_sources(spark, tmp_path / "src", {"payments": payments_on("2025-02-28", ["5.00"]), "payment_modes": MODES})
    # Replace one source table with one that lacks a column the report needs.
    spark.createDataFrame([(1, "x")], "log_id bigint, facility_code string").write.mode("overwrite").parquet(
        f"{src}/care_context_log.parquet"
    )
    ledger = {r.job_id: r.matched for r in nightly.nightly_report_batch(spark, src, RUN).collect()}
    assert set(ledger) == set(nightly.DAILY_REPORTS) - {"daily_health_exchange"}
    store = Store.of(spark)
    failures = spark.read.parquet(store.log("failure_log")).collect()
    assert [f.job_id for f in failures] == ["daily_health_exchange"]
    assert spark.read.parquet(store.log("alert_outbox")).count() == 1


def test_history_copy_replaces_the_whole_target(spark, root, tmp_path):
    from wardstat.jobs import transfer

    def episodes(days):
        return [{"episode_no": i, "facility_id": 1, "patient_id": i, "entry_ts": ts(f"2025-02-{d:02d} 09:00:00"),
                 "is_valid": 1, "recorded_ts": ts(f"2025-02-{d:02d} 09:00:00")} for i, d in enumerate(days)]

    v1 = write_sources(spark, tmp_path / "v1", {"episodes": episodes([1, 2, 2, 3])})
    first = transfer.load_outpatient_visit_history(spark, v1)
    assert sorted((r.report_date.day, r.visit_count) for r in first.collect()) == [(1, 1), (2, 2), (3, 1)]
    v2 = write_sources(spark, tmp_path / "v2", {"episodes": episodes([2])})
    second = transfer.load_outpatient_visit_history(spark, v2)
    assert [(r.report_date.day, r.visit_count) for r in second.collect()] == [(2, 1)]
    ledger = read_ledger(spark, Store.of(spark)).where(F.col("job_id") == "outpatient_visit_history").collect()
    assert [(r.source_rows, r.destination_rows) for r in ledger] == [(1, 1)]


def test_failed_history_copy_is_logged_and_keeps_the_target(spark, root, tmp_path, monkeypatch):
    from wardstat.jobs import transfer

    row = {"episode_no": 1, "facility_id": 1, "patient_id": 1, "entry_ts": ts("2025-02-01 09:00:00"),
           "is_valid": 1, "recorded_ts": ts("2025-02-01 09:00:00")}
    source = write_sources(spark, tmp_path / "v1", {"episodes": [row]})
    target = transfer.load_outpatient_visit_history(spark, source)

    def refuse(*args, **kwargs):
        raise RuntimeError("bulk load refused")

    monkeypatch.setattr(transfer, "bulk_load_csv", refuse)
    with pytest.raises(RuntimeError):
        transfer.load_outpatient_visit_history(spark, source)
    store = Store.of(spark)
    assert target.count() == 1
    failures = spark.read.parquet(store.log("failure_log")).collect()
    assert [(f.job_id, f.task_id) for f in failures] == [("outpatient_visit_history", "load_data")]
    assert spark.read.parquet(store.log("alert_outbox")).count() == 1


def test_reloaded_day_without_rows_is_emptied(spark, root):
    columns = "report_date date, facility_id bigint, prescription_count bigint"
    days = spark.createDataFrame([(dt.date(2025, 2, 1),), (dt.date(2025, 2, 2),)], "report_date date")
    loaded = [(dt.date(2025, 2, 1), 1, 5), (dt.date(2025, 2, 2), 1, 6)]
    late.reload_days(spark, spark.createDataFrame(loaded, columns), "daily_prescriptions", days)
    ledger = late.reload_days(spark, spark.createDataFrame(loaded[1:], columns), "daily_prescriptions", days)
    assert sorted((r.report_date.day, r.source_rows, r.destination_rows) for r in ledger.collect()) == [(1, 0, 0), (2, 1, 1)]


def test_late_reload_reads_only_what_arrived_since(spark, root, tmp_path, monkeypatch):
    """Made-up receipts: one on time, one a day late, and one that is recorded after the first reload."""
    reloaded = []
    reload_days = late.reload_days
    monkeypatch.setattr(late, "reload_days", lambda s, report, job, days, root: (
        reloaded.append((job, sorted(d.day for (d,) in days.collect()))), reload_days(s, report, job, days, root)))
    receipts = payments_on("2025-02-03", ["1.00"]) + payments_on("2025-02-05", ["31.00"])
    receipts[1]["recorded_ts"] = ts("2025-02-06 10:00:00")
    src = write_sources(spark, tmp_path / "src", {"payments": receipts, "payment_modes": MODES})
    first = sorted(map(tuple, late.late_day_reload(spark, src).collect()))
    assert first == [(job, dt.date(2025, 2, 5), 1, 1) for job in ("average_bill_by_mode", "daily_billing_by_mode")]
    assert reloaded == [("daily_billing_by_mode", [5]), ("average_bill_by_mode", [5])]
    assert sorted(map(tuple, late.late_day_reload(spark, src).collect())) == first and len(reloaded) == 2
    more = payments_on("2025-02-03", ["55.00"])
    more[0]["recorded_ts"] = ts("2025-02-07 10:00:00")
    make(spark, "payments", more).write.mode("append").parquet(f"{src}/payments.parquet")
    assert late.late_day_reload(spark, src).count() == 4 and reloaded[2:] == [("daily_billing_by_mode", [3]), ("average_bill_by_mode", [3])]
    average = spark.read.parquet(Store.of(spark).target("average_bill_by_mode"))
    assert sorted((r.report_date.day, r.average_amount) for r in average.collect()) == [(3, 2), (5, 1)]
