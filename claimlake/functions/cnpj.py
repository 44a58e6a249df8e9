"""Brazilian company tax id (CNPJ) checks as native column expressions.

A CNPJ is valid when, after removing every non-digit, exactly 14 digits remain,
they are not all the same digit, and both mod-11 check digits agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first check digit (over digits 1-12) and the second (over 1-13).
FIRST_CHECK_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_CHECK_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def cnpj_digits(cnpj: Column) -> Column:
    """The tax id with every non-digit removed; NULL stays NULL."""
    return F.regexp_replace(cnpj, "[^0-9]", "")


def _digit(digits: Column, position: int) -> Column:
    return F.ascii(F.substring(digits, position, 1)) - F.lit(48)


def _check_digit(digits: Column, weights: list[int]) -> Column:
    total = sum((_digit(digits, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    remainder = total % 11
    return F.when(remainder < 2, F.lit(0)).otherwise(F.lit(11) - remainder)


def _checks(digits: Column) -> dict[str, Column]:
    return {
        "length": F.length(digits) == 14,
        "repeated_digit": ~digits.rlike(r"^([0-9])\1{13}$"),
        "check_digit_13": _digit(digits, 13) == _check_digit(digits, FIRST_CHECK_WEIGHTS),
        "check_digit_14": _digit(digits, 14) == _check_digit(digits, SECOND_CHECK_WEIGHTS),
    }


def is_valid_cnpj(digits: Column) -> Column:
    """Validity of an already digit-only tax id; NULL is invalid."""
    c = _checks(digits)
    valid = c["length"] & c["repeated_digit"] & c["check_digit_13"] & c["check_digit_14"]
    return F.coalesce(valid, F.lit(False))


def cnpj_invalid_reason(cnpj: Column, digits: Column) -> Column:
    """First rule a tax id fails: missing, length, repeated_digit, check_digit_13,
    check_digit_14; NULL when it is valid."""
    c = _checks(digits)
    return (F.when(cnpj.isNull(), F.lit("missing"))
            .when(~c["length"], F.lit("length"))
            .when(~c["repeated_digit"], F.lit("repeated_digit"))
            .when(~c["check_digit_13"], F.lit("check_digit_13"))
            .when(~c["check_digit_14"], F.lit("check_digit_14")))
