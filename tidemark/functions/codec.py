"""Decoding bytes, reading name-value header lists and formatting epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(raw.cast("string"))


def first_header(headers: Column, name: str) -> Column:
    """Value of the first entry named ``name`` in an ``array<struct<key, value>>``; NULL if none."""
    return F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)["value"]


def epoch_millis_as_local_text(
    millis: Column, zone: str = "Asia/Shanghai", pattern: str = "yyyy-MM-dd HH:mm:ss,SSS"
) -> Column:
    """Render epoch milliseconds as wall-clock text in ``zone``.

    The instant is first placed on a zone-less UTC clock and then moved to
    ``zone``, so the text does not depend on the session time zone.
    """
    utc_clock = F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_clock), pattern)


def utc_floor(ts: Column, unit_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``unit_micros`` since the epoch (UTC, any session zone)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


HOUR_MICROS = 3_600_000_000
DAY_SECONDS = 86_400


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, in any session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS)).cast("int"))
