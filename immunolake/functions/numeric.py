"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Matched after trimming white space.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into NULL so aggregates skip it as they skip NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def trimmed(col: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_decimal_text(col: Column) -> Column:
    """True when the text, trimmed of white space, is a decimal number."""
    return F.coalesce(trimmed(col).rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def text_to_double(col: Column) -> Column:
    """Numeric text to double; NULL for NULL or non-numeric text."""
    return F.when(is_decimal_text(col), trimmed(col).try_cast("double"))


def text_to_long(col: Column) -> Column:
    """Numeric text to bigint, truncating a fraction; NULL when not numeric."""
    t = trimmed(col)
    return F.when(
        is_decimal_text(col),
        F.coalesce(t.try_cast("bigint"), t.try_cast("decimal(38,10)").try_cast("bigint")),
    )


def double_rank(col: Column | str) -> Column:
    """Order key for doubles: NULL below NaN, and NaN below every number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.struct(c.isNotNull().alias("known"), (~F.isnan(c)).alias("number"),
                    F.when(~F.isnan(c), c).alias("value"))
