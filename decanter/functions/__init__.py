"""Column functions: calendar, clock, text and type conversion helpers."""

from decanter.functions.columns import (
    LOAD_TIME_FORMAT,
    add_days,
    concat_text,
    current_time,
    file_name_of,
    format_load_time,
    in_year,
    month_start,
    normalized_name,
    year_of,
)
from decanter.functions.conversion import coerce_types, convert, first_bad_column, is_bad

__all__ = [
    "LOAD_TIME_FORMAT",
    "add_days",
    "coerce_types",
    "concat_text",
    "convert",
    "current_time",
    "file_name_of",
    "first_bad_column",
    "format_load_time",
    "in_year",
    "is_bad",
    "month_start",
    "normalized_name",
    "year_of",
]
