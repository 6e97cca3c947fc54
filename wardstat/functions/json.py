"""JSON access on text columns.

Parsing uses ``from_json`` with an explicit schema: a repeated key resolves to
its last value and malformed text yields NULL fields instead of failing.
Validity is tested separately, so callers can tell "no such key" from
"not JSON at all".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(body: Column | str) -> Column:
    """True when the whole text is one JSON value (object, array or scalar); False for NULL.

    Spark's parser stops after the first value, so the text is parsed inside an array
    and inside an object: text behind the value breaks the first, a closing bracket
    that would end the array early breaks the second. A repeated key stays valid; ``NaN`` and
    ``Infinity`` outside of text are not.
    """
    b = _col(body)
    listed = F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<string>", STRICT)
    schema = "v string, _corrupt_record string"
    named = F.from_json(F.concat(F.lit('{"v":'), b, F.lit("}")), schema, {**STRICT, "columnNameOfCorruptRecord": "_corrupt_record"})
    return F.coalesce((F.size(listed) == 1) & named.getField("_corrupt_record").isNull(), F.lit(False))


def is_json_object(body: Column | str) -> Column:
    """True when the whole text is one JSON object (``{...}``); False for NULL too."""
    b = _col(body)
    return is_valid_json(b) & F.coalesce(b.rlike(r"^\s*\{"), F.lit(False))


def json_text(body: Column | str, path: list[str], strict: bool = False) -> Column:
    """String at a nested key path (``->`` ... ``->>``); NULL when absent.

    Malformed text gives NULL, or fails the query when ``strict``.
    """
    if not path:
        raise ValueError("path needs at least one key")
    schema = "string"
    for key in reversed(path):
        schema = f"struct<`{key}`: {schema}>"
    out = F.from_json(_col(body), schema, {"mode": "FAILFAST"} if strict else {})
    for key in path:
        out = out.getField(key)
    return out


def first_element(arr: Column | str) -> Column:
    """Element 0 of an array, NULL for an empty or NULL array."""
    return F.get(_col(arr), 0)


def flatten_fields(struct: Column | str, mapping: dict[str, str]) -> list[Column]:
    """Lift nested fields (dotted paths) into flat, named columns."""
    base = _col(struct)
    out = []
    for name, path in mapping.items():
        c = base
        for key in path.split("."):
            c = c.getField(key)
        out.append(c.alias(name))
    return out
