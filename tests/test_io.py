"""Staged CSV round trips, bulk loads with defaults, and required columns."""

import datetime as dt

import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from wardstat.sinks.files import (
    NullConstraintError,
    bulk_load_csv,
    csv_sink_header,
    csv_sink_headerless,
    csv_source,
    not_null_check,
)

DDL = "id bigint, s string, ts timestamp_ntz, n int"


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    rows = [
        (1, None, dt.datetime(2025, 1, 1, 0, 0, 0, 123456), None),
        (2, "", dt.datetime(2025, 1, 1), 0),
        (3, "  padded  ", None, -1),
        (4, 'comma, "quote" \\ backslash\nnew line\r\nand crlf', dt.datetime(2025, 1, 1, 1, 2, 3, 1), 7),
        (None, "id missing", None, None),
        (6, "id,s,ts,n", None, 1),
        (7, 'nul next to a quote "\x00 and \\" backslash-quote', None, 2),
    ]
    df = spark.createDataFrame(rows, DDL)
    path = str(tmp_path / "stage")
    csv_sink_header(df, path)
    back = csv_source(spark, path, DDL, header=True)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    csv_sink_header(df.limit(2), path)
    assert csv_source(spark, path, DDL).count() == 2


def test_malformed_staged_line_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text('id,s,ts,n\n1,x,not-a-time,1\n')
    with pytest.raises(Exception):
        csv_source(spark, str(path), DDL).collect()


def test_bulk_load_by_position_with_default(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 5, 3), (dt.date(2025, 1, 2), 6, 0)], "d date, f bigint, c bigint")
    path = str(tmp_path / "export")
    csv_sink_headerless(df, path)
    loaded_at = dt.datetime(2025, 3, 1)
    out = bulk_load_csv(
        spark, path, "report_date date, facility_id bigint, visit_count bigint, loaded_at timestamp_ntz",
        ["report_date", "facility_id", "visit_count"], defaults={"loaded_at": loaded_at}, required=["report_date"],
    )
    assert sorted(out.collect()) == [(dt.date(2025, 1, 1), 5, 3, loaded_at), (dt.date(2025, 1, 2), 6, 0, loaded_at)]


def test_not_null_check_blocks_the_load(spark):
    df = spark.createDataFrame([("a", None), ("b", "x")], "k string, v string")
    with pytest.raises(NullConstraintError):
        not_null_check(df, ["k", "v"])
    assert not_null_check(df, ["k"]) is df


# Made-up text for the test: arbitrary Unicode with the characters CSV must escape.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)) | st.sampled_from(list(',"\\\n\r \t')), max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT, st.sampled_from(["\\N", "\\\\N", "\\\\\\N"])), min_size=1, max_size=8))
def test_csv_round_trip_of_arbitrary_text(spark, tmp_path_factory, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, s string")
    path = str(tmp_path_factory.mktemp("csv") / "stage")
    csv_sink_header(df, path)
    assert sorted(csv_source(spark, path, "id bigint, s string").collect()) == sorted(df.collect())


def test_landed_json_bodies_feed_the_ingest(spark, tmp_path):
    from wardstat.plans.ingest import user_profiles
    from wardstat.sources.files import json_payload_source

    # Made-up response bodies, one per line, the second one cut off.
    (tmp_path / "landed.jsonl").write_text(
        '{"results":[{"name":{"first":"A","last":"B"},"location":{"country":"C"},'
        '"login":{"username":"u","password":"p"},"email":"e@example.org"}]}\n{"results":[{"name":\n'
    )
    bodies = json_payload_source(spark, str(tmp_path / "landed.jsonl"))
    payloads = bodies.select(F.monotonically_increasing_id().alias("payload_id"), F.lit(None).cast("timestamp_ntz").alias("landed_ts"), "body")
    loaded, rejected = user_profiles(payloads, dt.datetime(2025, 3, 1))
    assert [r.username for r in loaded.collect()] == ["u"]
    assert [r.reason for r in rejected.collect()] == ["unparsable"]


def test_jdbc_source_needs_exactly_one_of_table_or_query(spark):
    from wardstat.sources.jdbc import jdbc_source

    with pytest.raises(ValueError):
        jdbc_source(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        jdbc_source(spark, "jdbc:none")
