"""Relational building blocks and calendar functions on small built frames."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardstat.functions import dates as D
from wardstat.operators import relational as O


def ts(text):
    return dt.datetime.fromisoformat(text)


def frame(spark):
    # Made-up events spanning a month boundary, a Sunday and a NULL flag.
    return spark.createDataFrame(
        [
            (1, ts("2025-01-31 23:00:00"), 1, "a", Decimal("1.50")),
            (1, ts("2025-02-01 00:00:00"), 1, "b", Decimal("2.50")),
            (2, ts("2025-02-02 10:00:00"), 0, None, None),       # a Sunday
            (2, ts("2025-02-28 00:00:00"), None, "c", Decimal("3.00")),
            (2, ts("2025-02-28 09:00:00"), 1, "d", Decimal("4.00")),
        ],
        "k bigint, t timestamp_ntz, flag int, s string, amount decimal(18,2)",
    )


def test_result_count_on_every_row(spark):
    df = O.count_values_by(frame(spark), "s", ["k"], "texts")
    assert sorted(tuple(r) for r in O.with_result_count(df).collect()) == [(1, 2, 2), (2, 2, 2)]


def test_average_rounds_halves_away_from_zero(spark):
    avg = spark.range(1).select(O.per_day_average(F.lit(Decimal("77.50")), F.lit(31)).alias("a"),
                                O.per_day_average(F.lit(-15), F.lit(6)).alias("b")).first()
    assert (avg.a, avg.b) == (3, -3)


def test_a_null_flag_never_passes(spark):
    assert O.filter_flags(frame(spark), flag=1).count() == 3


def test_calendar_functions(spark):
    row = spark.range(1).select(
        D.days_in_month(F.lit(dt.date(2024, 2, 10))).alias("leap"),
        D.days_in_month(F.lit(dt.date(2025, 3, 1)), months=-1).alias("feb"),
        D.non_sundays_in_month(F.lit(dt.date(2024, 2, 1))).alias("working"),
        D.month_start(F.lit(dt.date(2025, 2, 17))).alias("first"),
    ).first()
    assert tuple(row) == (29, 28, 25, dt.date(2025, 2, 1))
