"""Message templates built from run fields, NULL-safe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def optional_line(condition: Column, line: Column) -> Column:
    """``line`` when ``condition`` holds, else the empty string (never NULL)."""
    return F.when(condition, line).otherwise(F.lit(""))


def html_text(value: Column) -> Column:
    """Text that shows as it is within HTML."""
    for mark, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        value = F.replace(value, F.lit(mark), F.lit(name))
    return value
