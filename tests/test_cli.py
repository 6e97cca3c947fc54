"""The command line lists every job and passes only the options a job accepts."""

import datetime as dt

from wardstat.__main__ import JOBS, job_kwargs, parser


def test_list_names_every_job(capsys):
    from wardstat.__main__ import main

    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_options_are_filtered_per_job():
    args = parser().parse_args(
        ["run", "daily_prescriptions", "--source", "/data", "--run-date", "2025-02-01", "--start-date", "2025-01-01",
         "--facilities", "1,2"]
    )
    assert job_kwargs(JOBS["daily_prescriptions"], args) == {"run_date": dt.date(2025, 2, 1), "facilities": [1, 2]}
    args = parser().parse_args(["run", "prescriptions_backfill", "--source", "/d", "--start-date", "2025-01-01"])
    assert job_kwargs(JOBS["prescriptions_backfill"], args) == {"start_date": dt.date(2025, 1, 1)}
