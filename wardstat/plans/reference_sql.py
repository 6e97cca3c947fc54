"""Reference SQL for DuckDB, one file per query in ``sql/``, with the run parameters filled in.

Each file states in plain SQL what its query returns, over the source tables
registered as views under their own names. Tests run both and compare rows.
Files starting with ``_`` hold shared WITH blocks; ``${q_NAME}`` inside a file
stands for the whole statement of query NAME.
"""

from __future__ import annotations

import calendar
import re
import datetime as dt
from pathlib import Path
from string import Template

from wardstat.context import DEFAULT_RUN_DATE
from wardstat.functions.dates import month_end, previous_month

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def _fill(text: str, params: dict[str, str]) -> str:
    out = Template(text).safe_substitute(params)
    if "${" in out:
        raise KeyError(f"unfilled parameter in: {out[out.index('${'):][:40]}")
    return out


def parameters(run_date: dt.date = DEFAULT_RUN_DATE) -> dict[str, str]:
    day = run_date - dt.timedelta(days=1)
    month = previous_month(run_date)
    last = month_end(month)
    working = sum(1 for i in range(last.day) if (month + dt.timedelta(days=i)).weekday() != 6)
    midnight = dt.datetime.combine(run_date, dt.time()).isoformat(sep=" ")
    return {
        "day": day.isoformat(),
        "day_year": str(day.year),
        "day_month": str(day.month),
        "day_month_first": day.replace(day=1).isoformat(),
        "day_month_days": str(calendar.monthrange(day.year, day.month)[1]),
        "run_month_days": str(calendar.monthrange(run_date.year, run_date.month)[1]),
        "run_month_first": run_date.replace(day=1).isoformat(),
        "month_first": month.isoformat(),
        "month_last": last.isoformat(),
        "month_year": str(month.year),
        "month_month": str(month.month),
        "month_days": str(last.day),
        "month_working_days": str(working),
        "run_ts": midnight,
        "run_date": run_date.isoformat(),
        "loaded_at": midnight,
    }


def reference_sql(name: str, run_date: dt.date = DEFAULT_RUN_DATE, **extra: str) -> str:
    params = parameters(run_date)
    params.update(extra)
    daily = name.startswith("daily_health_exchange")
    params.setdefault("day_filter", f"AND report_date = DATE '{params['day']}'" if daily else "")
    fragments = {
        "exchange_sides": _fill(_fragment("exchange_sides"), params),
        "activity_rows": _fragment("activity_rows"),
        "latest_counts": _fragment("latest_counts"),
        "parsed_payloads": _fragment("parsed_payloads"),
        "saved_prescriptions": _fragment("saved_prescriptions"),
    }
    text = (SQL_DIR / f"{name}.sql").read_text()
    nested = {
        key: reference_sql(key[2:], run_date, **extra)
        for key in set(re.findall(r"\$\{(q_[a-z_]+)\}", text))
    }
    return _fill(text, {**params, **fragments, **nested})


def reference_queries(run_date: dt.date = DEFAULT_RUN_DATE, **extra: str) -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return {n: reference_sql(n, run_date, **extra) for n in names}
