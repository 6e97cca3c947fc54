"""Bands of consecutive ids, so that a table can be worked on in id order without one global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Ids in a band, as long as there are no more than MOST_BANDS of them.
BAND_ROWS = 500
MOST_BANDS = 8192


def band_starts(df: DataFrame, column: str) -> list[int]:
    """The first id of each band: ids of the table, ascending, the smallest one first. Empty for an empty column."""
    low, rows = df.agg(F.min(column), F.count(column)).first()
    bands = min(MOST_BANDS, max(1, rows // BAND_ROWS))
    if low is None or bands == 1:
        return [] if low is None else [low]
    shares = [k / bands for k in range(1, bands)]
    return sorted({low, *df.agg(F.percentile_approx(column, shares, 10 * MOST_BANDS)).first()[0]})


def band_of(value: Column, starts: list[int]) -> Column:
    """The index of the band that holds an id, by binary search; ids below all bands have -1."""
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    bounds = F.array(*(F.lit(start).cast("bigint") for start in starts))
    jump = lambda at, step: F.when(F.get(bounds, at + step - 1) <= value, at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), jump) - 1
