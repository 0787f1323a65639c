"""Keyword classification of condition text into a weather class and an icon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (class, keywords, icon) in match order; the first four icons end in the
# emoji presentation selector U+FE0F: U+2600 sun, U+2601 cloud,
# U+1F327 cloud with rain, U+26C8 thunder cloud and rain, U+1F4A8 dash
CONDITION_CLASSES = (
    ("clear", ("sun", "clear"), "\u2600\ufe0f"),
    ("cloud", ("cloud",), "\u2601\ufe0f"),
    ("rain", ("rain",), "\U0001F327\ufe0f"),
    ("storm", ("storm", "thunder"), "\u26c8\ufe0f"),
    ("wind", ("wind",), "\U0001F4A8"),
)
DEFAULT_CLASS = ("default", "\U0001F30D")  # U+1F30D globe


def _classify(condition: Column, pick: int) -> Column:
    text = F.lower(F.coalesce(condition, F.lit("")))
    expr = None
    for entry in CONDITION_CLASSES:
        hit = F.lit(False)
        for word in entry[1]:
            hit = hit | text.contains(word)
        value = F.lit(entry[0] if pick == 0 else entry[2])
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    return expr.otherwise(F.lit(DEFAULT_CLASS[pick]))


def condition_class(condition: Column) -> Column:
    """``clear``, ``cloud``, ``rain``, ``storm``, ``wind`` or ``default``; first match wins."""
    return _classify(condition, 0)


def condition_icon(condition: Column) -> Column:
    """The icon of the condition's class."""
    return _classify(condition, 1)
