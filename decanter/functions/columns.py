"""Column expressions used across the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Clock-dependent helpers take an explicit ``as_of`` so that a
rerun gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text for load times: two-digit day and month, four-digit year,
# 24-hour clock with minutes (not months) after the hour.
LOAD_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date: Column | str) -> Column:
    """Calendar year of a date, null for a null date."""
    return F.year(_col(date))


def in_year(date: Column | str, year: int) -> Column:
    """True when ``date`` falls in calendar ``year``.

    Written as a half-open date range rather than ``year(date) = y`` so that
    the predicate reaches the Parquet scan and can skip row groups.
    """
    start = dt.date(int(year), 1, 1)
    end = dt.date(int(year) + 1, 1, 1)
    d = _col(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def month_start(date: Column | str) -> Column:
    """First day of the date's month, null for a null date."""
    return F.trunc(_col(date), "month")


def format_load_time(ts: Column | str) -> Column:
    """A timestamp as day-first text in the session time zone (UTC here)."""
    return F.date_format(_col(ts), LOAD_TIME_FORMAT)


def add_days(ts: Column | str, n: int) -> Column:
    """Shift a timestamp by ``n`` calendar days, keeping the time of day.

    ``date_add`` would return a date and drop the time, so this uses
    ``timestamp_add``.
    """
    return F.timestamp_add("DAY", F.lit(int(n)), _col(ts))


def current_time(as_of: dt.datetime | str | None = None) -> Column:
    """The run's clock: ``as_of`` when given, else the query start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


def concat_text(*cols: Column | str) -> Column:
    """Concatenate text; a null part makes the whole result null."""
    return F.concat(*[_col(c) for c in cols])


def normalized_name(name: Column | str) -> Column:
    """Upper-case, trim, and collapse runs of spaces to one space."""
    return F.upper(F.trim(F.regexp_replace(_col(name), " +", " ")))


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(_col(path), "/", -1)
