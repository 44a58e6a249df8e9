"""Balance dates written in several layouts, reduced to calendar year and quarter.

Readings are tried in order, each requiring a real calendar date:
``yyyy-MM-dd`` (optionally followed by a space or ``T`` and ``HH:mm:ss``), then
month-first ``M/d/yyyy``, then day-first ``d/M/yyyy``.  Because month-first is
tried first, ``01/04/2024`` is 4 January while ``13/04/2024`` is 13 April.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def balance_date(text: Column) -> Column:
    """The calendar date a balance refers to, or NULL when no reading applies."""
    iso = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    slashed = F.coalesce(F.try_to_date(text, "M/d/yyyy"), F.try_to_date(text, "d/M/yyyy"))
    return (F.when(text.rlike(ISO_DATE) | text.rlike(ISO_DATETIME), iso)
            .when(text.rlike(SLASH_DATE), slashed))


def year_quarter(text: Column) -> tuple[Column, Column]:
    """(ano, trimestre) of a balance date; both NULL when it cannot be read."""
    day = balance_date(text)
    return F.year(day).cast("int"), F.quarter(day).cast("int")


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def quarter_number(year: Column, quarter: Column) -> Column:
    """Quarters counted through, so that neighbouring quarters differ by one."""
    return (year * 4 + quarter).cast("int")


def quarter_end_utc(ano: Column, trimestre: Column) -> Column:
    """First UTC instant of the quarter after (ano, trimestre)."""
    next_month = trimestre * 3 + 1
    year = F.when(next_month > 12, ano + 1).otherwise(ano)
    month = F.when(next_month > 12, F.lit(1)).otherwise(next_month)
    return F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
