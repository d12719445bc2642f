"""Parsing, typing and checking landing CSV lines, and recording load outcomes.

Input is one row per physical line: (file_path, line_number, line). Line 1
of every file is its header and is skipped. Each later line splits at every
comma (no quote character is declared, so a quoted comma still splits);
field *i* is sales column *i*, missing fields are null, extra fields are
dropped, an empty field is null, and nothing is trimmed.

A non-null field is *bad* when it does not convert to its column's type
(see :mod:`decanter.functions.conversion`); a line with a bad field is
rejected. Everything is a narrow, per-line projection except the load
history, which is one partial aggregate per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions.columns import file_name_of
from decanter.functions.conversion import convert, first_bad_column
from decanter.schemas import LOAD_FAILED, LOADED, PARTIALLY_LOADED, SALES_FIELDS, SALES_COLUMNS

_TEXT = "_t_"
_PARTS = "_parts"


def _cut(lines: DataFrame) -> DataFrame:
    """``lines`` with the parts of each line, in a column of their own so that a line is split only once."""
    return lines.withColumn(_PARTS, F.split("line", ",", -1))


def _fields() -> list[Column]:
    return [F.nullif(F.get(_PARTS, F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(SALES_COLUMNS)]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines split into the 24 sales columns as text: source_file, line_number, fields."""
    return _cut(lines.filter(F.col("line_number") > 1)).select(
        F.col("file_path").alias("source_file"), "line_number", *_fields()
    )


def annotated_lines(lines: DataFrame) -> DataFrame:
    """Every line with its text fields, first bad column, its text and whether it is accepted.

    Header lines (line 1) keep a null accepted flag, so one pass serves both the
    data lines and the per-file history, which must also see header-only files.
    """
    data = F.col("line_number") > 1
    fields = _cut(lines).select(
        F.col("file_path").alias("source_file"),
        "line_number",
        "line",
        *[c.alias(_TEXT + n) for c, n in zip(_fields(), SALES_COLUMNS)],
    )
    with_error = fields.withColumn("error_column", F.when(data, first_bad_column(_TEXT)))
    value = F.lit(None).cast("string")
    for name, dtype in SALES_FIELDS:
        if not isinstance(dtype, T.StringType):
            value = F.when(F.col("error_column") == F.lit(name), F.col(_TEXT + name)).otherwise(value)
    return with_error.withColumn("error_value", value).withColumn(
        "accepted", F.when(data, F.col("error_column").isNull())
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their text fields, the first bad column and its text, and whether it is accepted."""
    return data_lines(annotated_lines(lines))


def data_lines(annotated: DataFrame) -> DataFrame:
    """Annotated lines without the header of each file."""
    return annotated.filter(F.col("line_number") > 1)


def typed_lines(checked: DataFrame) -> DataFrame:
    """source_file, line_number, accepted and the 24 typed columns (all null on a rejected line)."""
    ok = F.col("accepted")
    typed = [F.when(ok, convert(F.col(_TEXT + n), t)).alias(n) for n, t in SALES_FIELDS]
    return checked.select("source_file", "line_number", "accepted", *typed)


def accepted_lines(checked: DataFrame) -> DataFrame:
    """The staging rows of accepted lines: source_file, line_number and the 24 typed columns."""
    return typed_lines(checked).filter(F.col("accepted")).drop("accepted")


def coerced_lines(lines: DataFrame) -> DataFrame:
    """Every data line converted column by column; a field that does not convert becomes null."""
    parsed = parse_lines(lines)
    return parsed.select("source_file", "line_number",
                         *[convert(F.col(n), t).alias(n) for n, t in SALES_FIELDS])


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines with the raw text, the first bad column and its value."""
    return checked.filter(~F.col("accepted")).select(
        "source_file", "line_number", "line", "error_column", "error_value"
    )


def reject_reasons(checked: DataFrame) -> DataFrame:
    """Rejected lines counted per file and first bad column."""
    return (
        checked.filter(~F.col("accepted"))
        .groupBy("source_file", "error_column")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    )


def load_history(annotated: DataFrame, load_time: Column) -> DataFrame:
    """One load outcome per file that has at least one line (header-only files included).

    Status is ``Loaded`` when no line is rejected, ``Load failed`` when every
    one of at least one data line is rejected, else ``Partially loaded``. The
    first error is ``column: value`` of the first rejected line.
    """
    per_file = annotated.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count_if(F.col("line_number") > 1).alias("rows_parsed"),
        F.count_if(F.col("accepted")).alias("rows_loaded"),
        F.min_by(
            F.concat(F.col("error_column"), F.lit(": "), F.col("error_value")),
            F.when(~F.col("accepted"), F.col("line_number")),
        ).alias("first_error_message"),
    )
    status = (
        F.when(F.col("rows_loaded") == F.col("rows_parsed"), F.lit(LOADED))
        .when(F.col("rows_loaded") == 0, F.lit(LOAD_FAILED))
        .otherwise(F.lit(PARTIALLY_LOADED))
    )
    return per_file.select(
        "file_path",
        file_name_of("file_path").alias("file_name"),
        load_time.cast("timestamp").alias("last_load_time"),
        F.col("rows_parsed").cast("long"),
        F.col("rows_loaded").cast("long"),
        status.alias("status"),
        "first_error_message",
    )
