"""Number parsing and number text, matching the dashboard's formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optionally signed decimal with optional exponent, white space around it
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def decimal_text_to_double(text: Column) -> Column:
    """Double of a decimal number written as text; null for anything else.

    ``" 12.5 "`` gives 12.5; null, empty, ``n/a``, ``NaN``, infinities and
    other words give null.
    """
    return finite_or_null(F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """The value when it is a finite number; null for NaN and both infinities."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def double_text(value: Column) -> Column:
    """Shortest decimal that reads back as the same double, at least one fraction digit.

    Spark already writes the shortest digits (``45.0``, ``-10.3``), but
    switches to ``1.0E7`` from ten million up and ``1.0E-4`` below a
    thousandth; those are rewritten in plain positional notation through an
    exact decimal of the same digits.
    """
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(text.contains("E") & digits.isNotNull(), plain).otherwise(text)


def one_decimal_text(value: Column) -> Column:
    """The double rounded to one decimal from its exact binary value, ties to even.

    ``format_number`` with a ``0.0`` pattern rounds the binary value half-even
    and writes no grouping separators.
    """
    return F.call_function("format_number", value, F.lit("0.0"))
