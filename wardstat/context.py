"""Run parameters shared by every job.

A job never reads the wall clock: the logical run date and the stamps derived
from it are fixed up front, so a rerun or a backfill computes the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The hospitals' zone; run times in the task log are UTC instants.
HOSPITAL_ZONE = "Asia/Kolkata"

# Default logical run date of the nightly and monthly jobs when none is given.
DEFAULT_RUN_DATE = dt.date(2025, 3, 1)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


@dataclass(frozen=True)
class RunContext:
    """One run of one job: identity, logical time and retry settings."""

    job_id: str
    run_date: dt.date = DEFAULT_RUN_DATE
    run_ts: dt.datetime | None = None
    loaded_at: dt.datetime | None = None
    zone: str = HOSPITAL_ZONE
    retries: int = 1
    retry_delay_s: int = 60
    facilities: tuple[int, ...] | None = field(default=None)

    @property
    def report_date(self) -> dt.date:
        """The day a nightly run reports on: the day before the run date."""
        return self.run_date - dt.timedelta(days=1)

    @property
    def logical_ts(self) -> dt.datetime:
        return self.run_ts if self.run_ts is not None else _midnight(self.run_date)

    @property
    def load_ts(self) -> dt.datetime:
        return self.loaded_at if self.loaded_at is not None else self.logical_ts
