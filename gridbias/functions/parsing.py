"""Lenient text-to-number coercion that never throws, even under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction (or a bare fraction),
# optional exponent.  Anything else, such as 'n/a', '51,2', 'NaN' or 'Infinity', is rejected.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces (other white space is kept)."""
    return F.trim(_col(c))


MAX_DOUBLE = 1.7976931348623157e308


def decimal_or_null(c) -> Column:
    """Text to double by the decimal rule; unreadable or non-finite values become NULL.

    The pattern is tested once; a text that passes it can only be non-finite by overflow,
    which the range test catches (Spark orders NaN above every number, so it fails too).
    """
    text = strip_spaces(c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN),
                  F.when(F.abs(value) <= F.lit(MAX_DOUBLE), value))


def int_or_null(c) -> Column:
    """Text to a 32-bit int by the integer rule: '05' is 5; '2020.7', '12.0', '' are NULL."""
    text = strip_spaces(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
