"""Where a job keeps its targets, staging files, ledger and logs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardstat.session import shared_root


@dataclass(frozen=True)
class Store:
    root: str

    @classmethod
    def of(cls, spark: SparkSession, root: str | None = None) -> "Store":
        return cls((root or shared_root(spark)).rstrip("/"))

    def target(self, name: str) -> str:
        return f"{self.root}/targets/{name}"

    def staging(self, job_id: str, run_date: dt.date, name: str = "data") -> str:
        return f"{self.root}/staging/{job_id}/{run_date.isoformat()}/{name}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/audit/ledger"

    def log(self, name: str) -> str:
        return f"{self.root}/audit/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"
