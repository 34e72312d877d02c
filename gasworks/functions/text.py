"""Text and number expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_number(col: Column | str) -> Column:
    """Text or number to double; null unless it is plain decimal or scientific text.

    Spark's own cast also takes forms such as ``5d`` or ``Infinity``; those
    are rejected here, as are values that overflow to infinity.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    v = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def html_escape(col: Column | str) -> Column:
    """Escape ``&`` first, then ``<`` and ``>``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def non_empty(col: Column | str) -> Column:
    """True when the text is neither null nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)


def signed_int(col: Column | str) -> Column:
    """Signed whole number with thousands separators; zero is ``0``."""
    c = F.col(col) if isinstance(col, str) else col
    r = F.bround(c, 0)
    return F.when(r == 0, F.lit("0")).otherwise(F.format_string("%+,.0f", r))


# What may stand before the next bare number: text without digits, whole strings, a quote that none closes, a lone minus.
# \G lets every match begin where the last one ended, so digits within strings are never taken for numbers.
BARE_NUMBER = r"""\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|"|-(?![0-9]))*+)(-?[0-9][0-9.eE+-]*)"""


def quote_numbers(json_text: Column) -> Column:
    """JSON text with its bare numbers as strings, so that parsing doesn't write them anew (12.50 stays 12.50)."""
    return F.regexp_replace(json_text, BARE_NUMBER, '$1"$2"')
