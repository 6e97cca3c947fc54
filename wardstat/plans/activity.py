"""Operations dashboard: six activity measures per facility and day (or month).

All six streams are projected to one narrow shape (facility, date, six
measure columns) and unioned, so a single ``groupBy`` produces the dashboard:
each scan combines partially before the one shuffle, and there is no six-way
outer join. Tests and modes only need to exist as valid master rows, so they
enter as broadcast semi-joins on distinct valid keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MEASURES = ["visit_count", "prescription_count", "lab_test_count", "admission_count", "discharge_count"]


def _valid_keys(master: DataFrame, key: str) -> DataFrame:
    return master.where((F.col("is_valid") == 1) & F.col(key).isNotNull()).select(key).distinct()


def _side(df: DataFrame, day_col, measure: str | None, amount=None) -> DataFrame:
    cols = [F.col("facility_id"), F.to_date(day_col).alias("activity_date")]
    for m in MEASURES:
        cols.append((F.lit(1) if m == measure else F.lit(0)).cast("bigint").alias(m))
    cols.append((amount if amount is not None else F.lit(None)).cast("decimal(18,2)").alias("receipt_amount"))
    return df.where(F.col("facility_id").isNotNull()).select(*cols)


def activity_rows(episodes, prescriptions, lab_requisitions, lab_tests, admissions, payments, payment_modes) -> DataFrame:
    """One narrow row per qualifying fact row, tagged with its measure."""
    valid = F.col("is_valid") == 1
    visits = _side(episodes.where(valid & F.col("patient_id").isNotNull()), "entry_ts", "visit_count")
    rx = _side(
        prescriptions.where(valid & (F.col("is_autosave") == 0) & F.col("patient_id").isNotNull()),
        "entry_ts", "prescription_count",
    )
    labs = lab_requisitions.where(valid).join(_valid_keys(lab_tests, "test_code"), "test_code", "left_semi")
    labs = _side(labs, "entry_ts", "lab_test_count")
    adm = _side(admissions.where(valid & F.col("admission_no").isNotNull()), "admit_ts", "admission_count")
    dis = _side(
        admissions.where(valid & (F.col("status_code") == 16) & F.col("discharge_ts").isNotNull() & F.col("admission_no").isNotNull()),
        "discharge_ts", "discharge_count",
    )
    paid = payments.where(valid & (F.col("payment_status") == 1))
    paid = paid.join(_valid_keys(payment_modes, "mode_id"), "mode_id", "left_semi")
    receipts = _side(paid, "receipt_ts", None, F.col("amount"))
    return reduce(DataFrame.unionByName, [visits, rx, labs, adm, dis, receipts])


def _totals():
    return [F.sum(m).cast("bigint").alias(m) for m in MEASURES] + [
        F.coalesce(F.sum("receipt_amount"), F.lit(0)).cast("decimal(28,2)").alias("receipt_total")
    ]


def facility_daily_activity(*tables: DataFrame) -> DataFrame:
    rows = activity_rows(*tables)
    return rows.groupBy("facility_id", "activity_date").agg(*_totals())


def facility_monthly_activity(*tables: DataFrame) -> DataFrame:
    rows = activity_rows(*tables)
    out = rows.groupBy(
        "facility_id", F.year("activity_date").alias("year"), F.month("activity_date").alias("month")
    ).agg(*_totals())
    return out.select("facility_id", "year", "month", *MEASURES, "receipt_total")
