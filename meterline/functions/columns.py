"""Column expressions shared by the trip and job-run jobs.

Every helper returns a plain ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and is
independent of the session time zone and of ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number, optionally signed, after trimming blanks ('07', ' 12 ').
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Finite decimal text with an optional exponent ('42.0', '1.2e3', '.5').
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time.

    Built from its text, so neither the Python process's nor the session's
    time zone can shift it (a ``datetime`` literal would pass through both).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, null when the denominator is 0 (never an
    error, in ANSI mode or not)."""
    return F.try_divide(_col(numerator), _col(denominator))


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp; null for a null timestamp.

    The first letters of the timestamp's text, which a ``timestamp_ntz``
    shows without regard to the session time zone.
    """
    return F.substring(_col(ts).cast("string"), 1, 7)


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """A wall-clock timestamp floored to a ``minutes``-wide boundary of its hour.

    Rebuilt from its fields as ``timestamp_ntz``, so no time-zone rule (such
    as a daylight-saving gap) can move it. ``minutes`` must divide 60.
    """
    ts = _col(ts)
    minute = F.floor(F.minute(ts) / minutes) * minutes
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute.cast("int"), F.lit(0)
    )


def hour_start(ts: Column | str) -> Column:
    """The wall-clock timestamp truncated to the whole hour."""
    return floor_minutes(ts, 60)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes as a double (fractional seconds kept)."""
    return seconds_between(start, end) / 60.0


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, for wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 1e6


def cents(amount: Column | str) -> Column:
    """A dollar amount as whole cents (``bigint``), rounded half away from zero.

    Summing cents as 64-bit integers is exact and stays on the fast
    primitive aggregation path, unlike a wide-decimal sum.
    """
    a = _col(amount)
    return (F.signum(a) * F.floor(F.abs(a) * 100 + 0.5)).cast("long")


def money_sum(amount: Column | str) -> Column:
    """Exact sum of a dollar column to the cent, reported as double.

    Nulls are skipped; the sum of an all-null group is null.
    """
    return F.sum(cents(amount)) / F.lit(100.0)


def zone_id_from_text(text: Column | str) -> Column:
    """Zone id from lookup text: the trimmed value when it is a whole number.

    ``'07'`` gives 7 and ``' 12 '`` gives 12; ``'1.7'``, ``'x'``, empty text
    and null give null.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))


def batch_id_from_name(name: Column | str) -> Column:
    """The last ``/``-separated segment of a resource name; null stays null."""
    return F.substring_index(_col(name), "/", -1)


def run_number(run_id: Column | str) -> Column:
    """Trailing digits of a run id as an integer: ``run_007`` is 7.

    An id ending in ``+00:00`` gives 0; an id without trailing digits gives
    null.
    """
    return F.regexp_extract(_col(run_id), r"([0-9]+)$", 1).try_cast("long")


def usage_seconds(runtime_info: Column | str = "runtime_info") -> Column:
    """``approximate_usage.milli_dcu_seconds / 1000``; null if any level is null."""
    info = _col(runtime_info)
    return info.getField("approximate_usage").getField("milli_dcu_seconds") / F.lit(1000.0)


def usage_hours(runtime_info: Column | str = "runtime_info") -> Column:
    """``usage_metrics.total_dcu_hours``; null if any level is null."""
    info = _col(runtime_info)
    return info.getField("usage_metrics").getField("total_dcu_hours")


def milli_dcu_seconds(runtime_info: Column | str = "runtime_info") -> Column:
    """``approximate_usage.milli_dcu_seconds``; null if any level is null."""
    return _col(runtime_info).getField("approximate_usage").getField("milli_dcu_seconds")


def parse_measure(text: Column | str) -> Column:
    """Parse a logged number: trimmed text that is a finite decimal, else null.

    Exponents are allowed (``1.2e3``); empty text, ``nan``, ``inf`` and any
    other text give null, as does a value too large to be finite.
    """
    t = F.trim(_col(text))
    v = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return month_key(utc_date(ts))


def week_monday(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")
