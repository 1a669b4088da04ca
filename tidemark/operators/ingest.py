"""Turning text lines into typed rows, with one choice of what becomes of lines that do not parse.

* ``quarantine``: they are left out of the rows and kept, unchanged, among the rejects;
* ``sentinel``: a fixed row stands for each of them, so they stay visible in every count; they are kept among the rejects too;
* ``fail``: the first one fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import blank_fields
from tidemark.operators.dedup import LINE_KEY, one_row_per
from tidemark.operators.once import computed_once

QUARANTINE, SENTINEL, FAIL = "quarantine", "sentinel", "fail"


@dataclass(frozen=True)
class Layout:
    """How the whitespace-separated fields of a line become columns.

    A line parses if it has the right number of fields and no ``required`` column is null.
    ``sentinel`` holds the values that stand for one that does not; its other columns are null.
    """

    columns: Mapping[str, Callable[[Column], Column]]
    required: Sequence[str]
    least_fields: int
    most_fields: int | None = None
    sentinel: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Ingested:
    """Typed rows and the lines set aside (``file_name, line_no, value``)."""

    rows: DataFrame
    rejects: DataFrame


def _parsed(lines: DataFrame, layout: Layout) -> tuple[DataFrame, Column]:
    """The typed columns beside each line, and whether it parses, as an expression over them.

    The split and the typed columns are separate projections, so each is evaluated once a line.
    """
    text = lines.select(*LINE_KEY, F.coalesce("value", F.lit("")).alias("value"))
    fields = F.col("_fields")
    typed = {name: read(fields) for name, read in layout.columns.items()}
    parsed = computed_once(text.withColumn("_fields", blank_fields(F.col("value"))), [*LINE_KEY, "value"], {"_n": F.size(fields), **typed})
    ok = F.col("_n").between(layout.least_fields, layout.most_fields or 2**31 - 1)
    for name in layout.required:
        ok = ok & F.col(name).isNotNull()
    return parsed, ok


def _or_fail(ok: Column) -> Column:
    where = F.concat(F.lit("unparseable line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    return F.when(ok, True).otherwise(F.raise_error(where).cast("boolean"))


def _checked(on_error: str, *choices: str) -> str:
    if on_error not in choices:
        raise ValueError(f"on_error must be one of {', '.join(choices)}, not {on_error!r}")
    return on_error


def ingest_lines(lines: DataFrame, layout: Layout, on_error: str = QUARANTINE) -> Ingested:
    """One typed row for each distinct line, and the lines that do not parse."""
    _checked(on_error, QUARANTINE, SENTINEL, FAIL)
    parsed, ok = _parsed(lines, layout)
    rejects = one_row_per(parsed.where(~ok).select(*LINE_KEY, "value"))
    if on_error == SENTINEL:
        stand_in = {name: F.when(ok, F.col(name)).otherwise(F.lit(layout.sentinel.get(name))) for name in layout.columns}
        return Ingested(one_row_per(computed_once(parsed, LINE_KEY, stand_in)), rejects)
    accepted = parsed.where(_or_fail(ok) if on_error == FAIL else ok)
    return Ingested(one_row_per(accepted.select(*LINE_KEY, *layout.columns)), rejects)


def tagged_lines(lines: DataFrame, layout: Layout, on_error: str = QUARANTINE) -> DataFrame:
    """One row per distinct line: typed columns, an ``accepted`` flag, and the raw text of lines that do not parse.

    Parsing and quarantining share this single projection, so writing it once,
    partitioned by ``accepted``, does both in one pass.
    """
    parsed, ok = _parsed(lines, layout)
    status = _or_fail(ok) if _checked(on_error, QUARANTINE, FAIL) == FAIL else ok
    return one_row_per(parsed.select(*LINE_KEY, *layout.columns, status.alias("accepted"), F.when(~ok, F.col("value")).alias("value")))
