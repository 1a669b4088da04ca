"""Splitting text into tokens and fields.

Two splitting rules are used by the jobs:

* ``space_tokens`` -- split on the single space character with the rules of
  Java's ``String.split(" ")``: leading and inner empty tokens are kept,
  trailing empty tokens are dropped, an empty line is one empty token and a
  line of only spaces has no tokens.  Tabs stay inside tokens.
* ``blank_fields`` -- split on runs of blanks or tabs (``split("\\s+")``):
  leading whitespace yields an empty first field, trailing whitespace yields
  none, and an empty line is one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _one_empty_token() -> Column:
    return F.array(F.lit(""))


def _no_tokens() -> Column:
    return F.array().cast("array<string>")


def space_tokens(line: Column) -> Column:
    """Array of space-separated tokens of ``line`` (NULL for a NULL line)."""
    trimmed = F.rtrim(line)  # rtrim removes trailing spaces only, never tabs
    return (
        F.when(line == "", _one_empty_token())
        .when(trimmed == "", _no_tokens())
        .otherwise(F.split(trimmed, " ", -1))
    )


def blank_fields(line: Column) -> Column:
    """Array of whitespace-separated fields of ``line`` (blank or tab runs)."""
    trimmed = F.regexp_replace(line, r"[ \t]+$", "")
    return F.when(trimmed == "", _one_empty_token()).otherwise(F.split(trimmed, r"[ \t]+", -1))


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of an array, NULL when it does not exist."""
    return F.get(fields, position - 1)


INTEGER_TEXT = r"^[+-]?[0-9]+$"
UNSIGNED_INTEGER_TEXT = r"^[0-9]+$"


def integer_or_null(text: Column, spark_type: str = "bigint", signed: bool = True) -> Column:
    """Parse a plain decimal integer; NULL for anything else or on overflow."""
    pattern = INTEGER_TEXT if signed else UNSIGNED_INTEGER_TEXT
    return F.when(text.rlike(pattern), text.try_cast(spark_type))
