"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the optimizer can push them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.schema import MONEY

# Default instant for reports and validity checks: 2027-01-01 00:00:00 (UTC).
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def naive_time(as_of: dt.datetime | str | None) -> dt.datetime:
    """``as_of`` as a naive UTC wall-clock time; ``None`` means the default instant."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of


def query_time(as_of: dt.datetime | str | None = None) -> Column:
    """The statement's ``now()``: one constant wall-clock time without time zone.

    Passing ``as_of`` makes a run repeatable; the value is folded into the
    plan as a literal, the same for every row.
    """
    return F.lit(naive_time(as_of).isoformat(sep=" ")).cast(T.TimestampNTZType())


def instant(as_of: dt.datetime | str | None = None) -> Column:
    """``as_of`` (read as UTC) as a time-zone-aware timestamp literal."""
    return F.lit(naive_time(as_of).replace(tzinfo=dt.timezone.utc))


def utc_date(as_of: dt.datetime | str | None = None) -> dt.date:
    """The UTC calendar date of ``as_of``."""
    return naive_time(as_of).date()


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    This is a difference of instants, not of calendar dates: 29 days 23:59:59
    is 29, and an end 5.5 days before the start is -5.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end))


def adjust_money(amount: Column | str, delta: Column | str) -> Column:
    """Exact ``amount + delta`` stored back as decimal(10,2); overflow raises under ANSI mode."""
    return (_col(amount) + _col(delta)).cast(MONEY)


CLIENT_CODE_LENGTH = 10


def client_code_text(value: object) -> str:
    """A client code given as a number or text, as its text; a code that the tables cannot hold is an error."""
    if isinstance(value, bool):
        raise TypeError("a client code cannot be a boolean")
    text = str(value)
    if len(text) > CLIENT_CODE_LENGTH:
        raise ValueError(f"client code {text!r} has more than {CLIENT_CODE_LENGTH} characters")
    return text


def as_client_code(value: object) -> Column:
    """A client code given as a number, text or column, as text."""
    return value.cast(T.StringType()) if isinstance(value, Column) else F.lit(client_code_text(value))


def set_members(column: Column | str) -> Column:
    """Members of a comma-joined SET value; the empty string is the empty set."""
    c = _col(column)
    return F.when(c == "", F.array().cast(T.ArrayType(T.StringType()))).otherwise(F.split(c, ",", -1))


def trim_whitespace(column: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Unicode aware)."""
    return F.regexp_replace(_col(column), r"(?U)^\s+|\s+$", "")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as written."""
    return F.trunc(F.to_date(_col(ts)), "month")


def calendar_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp without time zone, as written."""
    return F.to_date(_col(ts))


def round_half_up(value: Column | str, places: Column | str, max_places: int = 3) -> Column:
    """Round ``value`` half away from zero to ``places`` digits when 0..max_places, else keep it.

    Spark's ``round`` needs a literal scale, so this is a chain over the
    allowed scales; the result keeps the input type.
    """
    v = _col(value)
    p = _col(places)
    out = v
    for digits in range(max_places, -1, -1):
        out = F.when(p == digits, F.round(v, digits).cast(T.DecimalType(10, 4))).otherwise(out)
    return out


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
