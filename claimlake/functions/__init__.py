"""Column functions: each takes and returns a ``Column`` and runs inside the JVM."""

from claimlake.functions.amounts import amount_class, parse_amount
from claimlake.functions.cnpj import cnpj_digits, cnpj_invalid_reason, is_valid_cnpj
from claimlake.functions.dates import balance_date, quarter_end_utc, year_quarter
from claimlake.functions.text import ascii_lower, repair_mojibake, strip_text

__all__ = [
    "amount_class", "parse_amount", "cnpj_digits", "cnpj_invalid_reason", "is_valid_cnpj",
    "balance_date", "quarter_end_utc", "year_quarter", "ascii_lower", "repair_mojibake",
    "strip_text",
]
