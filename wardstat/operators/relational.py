"""Relational building blocks shared by the reports.

Each one is a thin, named DataFrame step so report code reads like the
question it answers. Filters are plain column predicates (pushed into the
scan by Catalyst); aggregates are ``groupBy().agg()`` so Spark combines
partially on the map side before shuffling, which keeps a hot key cheap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import exact_ratio, ntz, round_whole


# -- projections and filters ------------------------------------------------


def stamp_run(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant run field (for example the logical run time) to every row."""
    if isinstance(value, dt.datetime):
        return df.withColumn(name, ntz(value))
    return df.withColumn(name, F.lit(value))


def filter_flags(df: DataFrame, **equals) -> DataFrame:
    """AND of column equalities; a NULL value never passes."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_facilities(df: DataFrame, col: str, codes: Iterable | None) -> DataFrame:
    """Keep the listed facility codes; ``None`` keeps all non-NULL codes."""
    if codes is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col).isin(list(codes)))


# -- joins ------------------------------------------------------------------


def valid_master(master: DataFrame, key: str, cols: Sequence[str], valid_col: str = "is_valid") -> DataFrame:
    """Rows of a master table flagged valid, reduced to the key and named columns."""
    return master.where(F.col(valid_col) == 1).select(key, *cols)


def join_master(fact: DataFrame, master: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Inner equi-join to the valid master rows; Spark broadcasts a master that is small in bytes.

    Unmatched and NULL keys drop; a key listed twice pairs twice.
    """
    return fact.join(valid_master(master, key, cols), key, "inner")


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", fill: Mapping | None = None
) -> DataFrame:
    """Join two aggregates on their keys; with an outer join, fill the missing side."""
    out = left.join(right, list(keys), how)
    return out.fillna(dict(fill)) if fill else out


# -- aggregations -----------------------------------------------------------


def count_values_by(df: DataFrame, col: str, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Non-NULL values per group, repeats included (not distinct)."""
    return df.groupBy(*keys).agg(F.count(col).alias(name))


def per_day_average(measure: Column, days: Column) -> Column:
    """A count or sum divided by a number of days, rounded half away from zero."""
    return round_whole(exact_ratio(measure, days)).cast("bigint")


# -- window -----------------------------------------------------------------


def with_result_count(df: DataFrame, name: str = "source_row_count") -> DataFrame:
    """Put the number of result rows on every row (``COUNT(*) OVER ()``).

    Computed as a distributed count joined back on a constant key, so the rows
    never funnel through one task as an empty-partition window would.
    """
    total = df.agg(F.count(F.lit(1)).alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


#: Rows that one task groups and sorts at a time, about.
TASK_ROWS = 1_000_000


def tasks_for(*sources: DataFrame) -> int:
    """Tasks among which rows of these tables are dealt, so that a task's memory doesn't grow with the tables."""
    usual = int(sources[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, sum(source.count() for source in sources) // TASK_ROWS)
