"""User-profile payload ingest: parse, validate, flatten.

Each landed response body is parsed twice with declared schemas: once to see
the top-level ``results`` array as raw element texts, and once to read the
first element's fields. So a wrongly shaped later element, or a non-array
``results``, cannot spoil the verdict on the first user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.json import first_element, flatten_fields, is_json_object
from wardstat.operators.relational import stamp_run

RESULTS_SCHEMA = "struct<results: array<string>>"
USER_SCHEMA = (
    "struct<name: struct<first: string, last: string>, location: struct<country: string>, "
    "login: struct<username: string, password: string>, email: string>"
)

# Flat column -> path inside the first result.
PROFILE_FIELDS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "country": "location.country",
    "username": "login.username",
    "email": "email",
}
PASSWORD_FIELD = {"password": "login.password"}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add is_object, result_count and the parsed first result (``user``)."""
    results = F.from_json("body", RESULTS_SCHEMA).getField("results")
    is_object = is_json_object("body")
    return payloads.select(
        "*",
        is_object.alias("is_object"),
        F.when(is_object & results.isNotNull(), F.size(results)).cast("int").alias("result_count"),
        F.when(is_object, F.from_json(first_element(results), USER_SCHEMA)).alias("user"),
    )


def payload_summary(payloads: DataFrame) -> DataFrame:
    """Per landed payload: is it a JSON object, and how many results it carries."""
    return parse_payloads(payloads).select("payload_id", "landed_ts", "is_object", "result_count")


def _fields(keep_password: bool) -> dict[str, str]:
    if not keep_password:
        return PROFILE_FIELDS
    out = dict(PROFILE_FIELDS)
    items = list(out.items())
    items.insert(4, next(iter(PASSWORD_FIELD.items())))
    return dict(items)


def _reason(parsed: DataFrame, keep_password: bool):
    fields = _fields(keep_password)
    missing = F.lit(False)
    for path in fields.values():
        c = F.col("user")
        for key in path.split("."):
            c = c.getField(key)
        missing = missing | c.isNull()
    return (
        F.when(~F.col("is_object"), F.lit("unparsable"))
        .when(F.coalesce(F.col("result_count"), F.lit(0)) == 0, F.lit("no_result"))
        .when(missing, F.lit("missing_field"))
    )


def split_profiles(parsed: DataFrame, loaded_at: dt.datetime | Column, keep_password: bool = False):
    """(loaded, rejected) from payloads already run through ``parse_payloads``."""
    parsed = parsed.withColumn("reason", _reason(parsed, keep_password))
    loaded = parsed.where(F.col("reason").isNull()).select(
        "payload_id", *flatten_fields("user", _fields(keep_password))
    )
    if isinstance(loaded_at, Column):
        loaded = loaded.withColumn("loaded_at", loaded_at)
    else:
        loaded = stamp_run(loaded, "loaded_at", loaded_at)
    rejected = parsed.where(F.col("reason").isNotNull()).select("payload_id", "landed_ts", "reason")
    return loaded, rejected


def user_profiles(payloads: DataFrame, loaded_at: dt.datetime | Column, keep_password: bool = False):
    """(loaded, rejected): flattened first users of loadable payloads, and the rest with a reason.

    Every payload row lands in exactly one of the two. The password is dropped
    unless ``keep_password``, in which case it is required as well.
    """
    return split_profiles(parse_payloads(payloads), loaded_at, keep_password)
