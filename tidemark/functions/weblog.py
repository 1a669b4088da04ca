"""Fields of combined-format access-log lines.

A line looks like::

    ip - - [dd/MMM/yyyy:HH:mm:ss +zzzz] "METHOD target HTTP/1.1" status bytes "referrer" "agent"

Fields are cut by plain delimiter splits (never by URL parsing), so a malformed
line still yields a row: any piece that does not exist or is empty is NULL.
Pieces are counted from 1 as ``split_part`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def piece(text: Column, delimiter: str, position: int) -> Column:
    """Piece ``position`` of ``text`` split on a literal ``delimiter``; NULL when missing or empty."""
    return F.nullif(F.split_part(text, F.lit(delimiter), F.lit(position)), F.lit(""))


def client_ip(line: Column) -> Column:
    return piece(line, " ", 1)


def request(line: Column) -> Column:
    return piece(line, '"', 2)


def referrer(line: Column) -> Column:
    return piece(line, '"', 4)


def agent(line: Column) -> Column:
    return piece(line, '"', 6)


def page(line: Column) -> Column:
    """Request target, query string kept."""
    return piece(request(line), " ", 2)


def path(page_text: Column) -> Column:
    """A page without its query string."""
    return F.substring_index(page_text, "?", 1)


def has_failed(line: Column) -> Column:
    """Whether the response status is 400 to 599; a missing or malformed status is no failure."""
    return F.coalesce(piece(line, '"', 3).rlike(r"^ [45][0-9]{2}(?: |\z)"), F.lit(False))


def referrer_host(ref: Column) -> Column:
    """Host of a referrer URL: piece 3 on ``/``, compared later byte for byte."""
    return piece(ref, "/", 3)


def query_parameter(ref: Column, param: Column) -> Column:
    """Value of the first ``<param>=`` item of the referrer's query string.

    The query string is the text between the first and second ``?``; items are
    split on ``&`` and the value is the text between the first and second
    ``=``.  Nothing is URL-decoded and a ``#fragment`` stays attached.
    """
    items = F.split(piece(ref, "?", 2), "&", -1)
    prefix = F.concat(param, F.lit("="))
    hit = F.get(F.filter(items, lambda item: item.startswith(prefix)), 0)
    return piece(hit, "=", 2)


# Device classes in test order: the first label whose marker occurs in the
# agent (case-sensitive) wins; agents with none of them are DEFAULT_DEVICE.
DEVICE_RULES = (("iPhone", "iPhone"), ("Android", "Android"))
DEFAULT_DEVICE = "Default"


def device_class(agent_text: Column, rules=DEVICE_RULES, default: str = DEFAULT_DEVICE) -> Column:
    expr = None
    for marker, label in rules:
        cond = F.coalesce(agent_text.contains(marker), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


STAMP_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"


def request_time(line: Column) -> Column:
    """The bracketed request stamp as an instant (offset applied); NULL when unreadable."""
    stamp = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    return F.try_to_timestamp(stamp, F.lit(STAMP_PATTERN))
