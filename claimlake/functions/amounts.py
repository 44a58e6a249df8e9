"""Closing-balance text to money.

Statements write amounts with a decimal comma (``1234,56``).  The consolidation
turns every comma into a point and reads the result as a number; anything that
is not a finite decimal number counts as zero, and so does a negative amount.
``1.234,56`` therefore counts as zero, exactly as the filings are consolidated
today.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.text import strip_text

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Brazilian thousands grouping such as 1.234,56 or -12.345.678,9
THOUSANDS_PATTERN = r"^-?[0-9]{1,3}(\.[0-9]{3})+,[0-9]+$"
AMOUNT_TYPE = "decimal(18,2)"


def _trimmed(text: Column) -> Column:
    return strip_text(text)


def normalized_number(text: Column) -> Column:
    """Trimmed text with every comma turned into a point."""
    return F.translate(_trimmed(text), ",", ".")


def is_number(text: Column) -> Column:
    return F.coalesce(normalized_number(text).rlike(NUMBER_PATTERN), F.lit(False))


def is_negative_number(text: Column) -> Column:
    """A readable number strictly below zero (a minus sign and a non-zero mantissa)."""
    norm = normalized_number(text)
    mantissa = F.regexp_replace(norm, "[eE].*$", "")
    return is_number(text) & norm.startswith("-") & mantissa.rlike("[1-9]")


def parse_amount(text: Column) -> Column:
    """Amount counted by the consolidation: rounded half-up to cents, 0 when unreadable or negative."""
    norm = normalized_number(text)
    value = F.when(is_number(text), norm.try_cast(AMOUNT_TYPE))
    return F.greatest(F.coalesce(value, F.lit(0).cast(AMOUNT_TYPE)),
                      F.lit(0).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)


def separated_amount(text: Column) -> Column:
    """Amount of a text with thousands separators (``1.234,56`` is 1234.56); 0
    for a negative one and for any other text."""
    trimmed = _trimmed(text)
    plain = F.translate(trimmed, ",.", ".").try_cast(AMOUNT_TYPE)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return F.greatest(F.when(trimmed.rlike(THOUSANDS_PATTERN), plain), zero).cast(AMOUNT_TYPE)


def amount_class(text: Column) -> Column:
    """Quality class of a closing balance, first that applies:
    missing, thousands_separator, not_a_number, negative, valid."""
    trimmed = _trimmed(text)
    return (F.when(text.isNull() | (trimmed == ""), F.lit("missing"))
            .when(trimmed.rlike(THOUSANDS_PATTERN), F.lit("thousands_separator"))
            .when(~is_number(text), F.lit("not_a_number"))
            .when(is_negative_number(text), F.lit("negative"))
            .otherwise(F.lit("valid")))

