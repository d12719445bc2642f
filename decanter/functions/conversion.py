"""Text to typed value conversion for the sales line columns.

The landing files are plain text. Each field converts to its column's type
by fixed rules, and a field that does not convert is *bad*:

* dates are ``yyyy-MM-dd`` naming a real calendar day;
* whole numbers are an optional minus and digits that fit in 64 bits;
* decimal numbers are an optional minus, digits, and an optional fraction;
* text is never bad.

The rules are gated by regular expressions before the cast, so lenient
parsing (spaces, exponents, ``NaN``, other date layouts) never slips through.
Everything here is a built-in expression; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.schemas import SALES_FIELDS

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def convert(text: Column, dtype: T.DataType) -> Column:
    """Convert a text column to ``dtype``; null when the text does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return text.try_cast(dtype)


def is_bad(text: Column, dtype: T.DataType) -> Column:
    """True when a non-null field fails to convert to ``dtype``."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return text.isNotNull() & convert(text, dtype).isNull()


def typed_sales_columns(prefix: str = "") -> list[Column]:
    """The 24 sales columns converted from text columns ``prefix + name``."""
    return [convert(F.col(prefix + name), dtype).alias(name) for name, dtype in SALES_FIELDS]


def first_bad_column(prefix: str = "") -> Column:
    """Name of the first bad field in schema order, null when none is bad."""
    checks = [(name, is_bad(F.col(prefix + name), dtype)) for name, dtype in SALES_FIELDS
              if not isinstance(dtype, T.StringType)]
    expr = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        expr = F.when(bad, F.lit(name)).otherwise(expr)
    return expr


def coerce_types(df, schema: T.StructType):
    """Cast each column of ``df`` to the type of the same-named field in ``schema``.

    This is what an insert of literal values does implicitly: text becomes a
    date, numbers become text, and so on. Text uses the conversion rules above;
    other values use a plain cast. Values that do not convert become null, so
    no row is lost.
    """
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        src = df.schema[field.name].dataType
        if isinstance(src, T.StringType):
            out.append(convert(c, field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(_number_text(c, src).alias(field.name))
        else:
            out.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def _number_text(c: Column, src: T.DataType) -> Column:
    """Numbers as text, the way a warehouse prints them: ``35`` not ``35.0``."""
    if isinstance(src, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")
