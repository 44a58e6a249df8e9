"""Statement-line operators: expense lines, amounts, quarters and quarterly totals.

All of these are narrow per-line expressions except the totals, which are one
hash aggregation with map-side partial sums.  A registration that holds a large
share of all lines is therefore reduced to one partial row per map task before
the shuffle, so hot registrations do not skew the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.amounts import amount_class, is_negative_number, is_number, parse_amount
from claimlake.functions.dates import balance_date, quarter_end_utc

# Account descriptions that name claims contain one of these words, in any case.
EXPENSE_KEYWORDS = ["eventos", "sinistros"]
TOTAL_TYPE = "decimal(28,2)"
LATE_AFTER_DAYS = 90


def is_expense_description(description, keywords: list[str] | None = None):
    """Column: the description contains a claim keyword in any case; NULL is false."""
    lowered = F.lower(description)
    match = None
    for word in keywords or EXPENSE_KEYWORDS:
        test = lowered.contains(word.lower())
        match = test if match is None else (match | test)
    return F.coalesce(match, F.lit(False))


def expense_lines(lines: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Lines whose description contains a claim keyword, case-insensitively.
    NULL and empty descriptions never match; repeated lines are kept."""
    return lines.where(is_expense_description(F.col("descricao"), keywords))


def with_amount(lines: DataFrame, source: str = "vl_saldo_final", name: str = "amount") -> DataFrame:
    return lines.withColumn(name, parse_amount(F.col(source)))


def with_year_quarter(lines: DataFrame, source: str = "data") -> DataFrame:
    """Add ``ano`` and ``trimestre`` read from the free-form balance date.

    The one-row ``stack`` keeps Spark from copying the date expression into
    every later filter and column, so each date is parsed once."""
    return (lines.select("*", F.stack(F.lit(1), balance_date(F.col(source))).alias("__balance_day"))
            .withColumn("ano", F.year("__balance_day").cast("int"))
            .withColumn("trimestre", F.quarter("__balance_day").cast("int"))
            .drop("__balance_day"))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Expense lines with amount, ano and trimestre, and non-NULL keys: exactly
    the lines the quarterly totals add up."""
    prepared = with_year_quarter(with_amount(expense_lines(lines)))
    return prepared.where(F.col("reg_ans").isNotNull() & F.col("ano").isNotNull()
                          & F.col("trimestre").isNotNull())


def quarterly_totals(lines: DataFrame, key: str = "reg_ans", within: list[str] | None = None) -> DataFrame:
    """Sum of counted amounts per (registro_ans, ano, trimestre), separately for
    each value of the columns ``within``.  The id is kept exactly as written,
    so '417' and '000417' are different keys."""
    return (counted_lines(lines)
            .groupBy(*(within or []), F.col(key).alias("registro_ans"), "ano", "trimestre")
            .agg(F.sum("amount").cast(TOTAL_TYPE).alias("valor_despesas")))


def line_stage_counts(lines: DataFrame) -> DataFrame:
    """(stage, rows) for all lines, expense lines and dated expense lines with
    an id, counted in a single pass."""
    dated = with_year_quarter(lines)
    expense = is_expense_description(F.col("descricao"))
    counted = (expense & F.col("reg_ans").isNotNull() & F.col("ano").isNotNull()
               & F.col("trimestre").isNotNull())
    sums = dated.agg(F.count(F.lit(1)).alias("ledger_lines"),
                     F.count_if(expense).alias("expense_lines"),
                     F.count_if(counted).alias("dated_lines"))
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).cast("long").alias("rows"))
        for name in ["ledger_lines", "expense_lines", "dated_lines"]])).alias("s")).select("s.*")


def amounts_report(lines: DataFrame) -> DataFrame:
    return with_amount(lines).select("file_name", "line_no", "received_at", "vl_saldo_final",
                                     "amount")


def year_quarter_report(lines: DataFrame) -> DataFrame:
    return with_year_quarter(lines).select("file_name", "line_no", "received_at", "data", "ano",
                                           "trimestre")


def amount_quality(lines: DataFrame) -> DataFrame:
    """Line counts per statement file and closing-balance quality class."""
    return (lines.groupBy("file_name", amount_class(F.col("vl_saldo_final")).alias("amount_class"))
            .agg(F.count(F.lit(1)).alias("lines")))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """One row per expense line occurrence and problem that the consolidation
    silently zeroes (bad or negative amount) or drops (bad date, no id)."""
    expense = with_year_quarter(expense_lines(lines))
    amount_text = F.col("vl_saldo_final")
    problems = F.array(
        F.when(F.col("ano").isNull(), F.lit("bad_date")),
        F.when(F.col("reg_ans").isNull(), F.lit("missing_registration")),
        F.when(~is_number(amount_text), F.lit("bad_amount")),
        F.when(is_negative_number(amount_text), F.lit("negative_amount")),
    )
    return (expense.select("file_name", "line_no", "received_at",
                           F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once with identical content (NULLs equal),
    with the number of copies and of distinct arrival times."""
    keys = ["file_name", "line_no", "data", "reg_ans", "cd_conta_contabil", "descricao",
            "vl_saldo_inicial", "vl_saldo_final"]
    return (lines.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("received_at").alias("arrivals"))
            .where(F.col("copies") > 1))


def late_lines(lines: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Expense lines received more than ``days`` days after their quarter ended."""
    dated = with_year_quarter(expense_lines(lines)).where(
        F.col("ano").isNotNull() & F.col("trimestre").isNotNull())
    end = quarter_end_utc(F.col("ano"), F.col("trimestre"))
    elapsed = F.unix_micros(F.col("received_at")) - F.unix_micros(end)
    day_micros = 86_400_000_000
    return (dated.where(elapsed > F.lit(days * day_micros))
            .select("file_name", "line_no", "received_at", "reg_ans", "ano", "trimestre",
                    F.floor(elapsed / F.lit(day_micros)).cast("int").alias("days_late")))


def is_late(received_at, ano, trimestre, days: int = LATE_AFTER_DAYS):
    """Column: received more than ``days`` x 24 hours after the quarter's end."""
    end = quarter_end_utc(ano, trimestre)
    return (F.unix_micros(received_at) - F.unix_micros(end)) > F.lit(days * 86_400_000_000)


def totals_by_account_code(lines: DataFrame) -> DataFrame:
    """Expense lines with a readable date, per account code and quarter."""
    dated = with_year_quarter(with_amount(expense_lines(lines))).where(
        F.col("ano").isNotNull() & F.col("trimestre").isNotNull())
    return (dated.groupBy("cd_conta_contabil", "ano", "trimestre")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").cast(TOTAL_TYPE).alias("valor_despesas")))


def audit_sample(lines: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Uniform random sample without replacement of up to ``k`` expense lines per
    registration.  Each line draws a key from a hash of ``seed``, its content and,
    for repeated lines, the copy's number, so the sample does not depend on how
    rows are stored, and the ``k`` smallest keys win; Spark applies the per-registration limit on
    the map side before the shuffle, so a hot registration sends at most
    ``k`` rows per map task."""
    from pyspark.sql import Window
    content = ["file_name", "line_no", "received_at", "reg_ans", "vl_saldo_final"]
    copies = (expense_lines(lines).where(F.col("reg_ans").isNotNull())
              .groupBy(*content).agg(F.count(F.lit(1)).alias("__copies")))
    units = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))) \
        .withColumn("__draw", F.xxhash64(F.lit(seed), *content, "__copy"))
    order = Window.partitionBy("reg_ans").orderBy("__draw", *content, "__copy")
    return (units.withColumn("__pick", F.row_number().over(order))
            .where(F.col("__pick") <= k)
            .select("file_name", "line_no", "received_at", "reg_ans", "vl_saldo_final"))


# Reference SQL (DuckDB dialect) stating what the statement-line jobs return,
# over the input tables registered as views under their own names.

_EXPENSE_PREDICATE = "(lower(descricao) LIKE '%eventos%' OR lower(descricao) LIKE '%sinistros%')"

EXPENSE_LINES_SQL = f"SELECT * FROM ledger_lines WHERE {_EXPENSE_PREDICATE}"

_NORMALIZED_AMOUNT = r"replace(regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g'), ',', '.')"
_AMOUNT = (
    "greatest(coalesce(CASE WHEN regexp_full_match(" + _NORMALIZED_AMOUNT + ", "
    r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(" + _NORMALIZED_AMOUNT + " AS DECIMAL(18,2)) END, 0), 0)")

LEDGER_AMOUNTS_SQL = f"""
SELECT file_name, line_no, received_at, vl_saldo_final,
       CAST({_AMOUNT} AS DECIMAL(18,2)) AS amount
FROM ledger_lines
"""

_BALANCE_DAY = r"""coalesce(
  CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(data, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(substr(data, 1, 10) || ' ' || substr(data, 12, 8), '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(data, '%m/%d/%Y') END,
  CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(data, '%d/%m/%Y') END)"""

LEDGER_YEAR_QUARTER_SQL = f"""
SELECT file_name, line_no, received_at, data,
       CAST(year({_BALANCE_DAY}) AS INTEGER) AS ano,
       CAST(quarter({_BALANCE_DAY}) AS INTEGER) AS trimestre
FROM ledger_lines
"""

COUNTED_LINES_SQL = f"""
SELECT *, CAST({_AMOUNT} AS DECIMAL(18,2)) AS amount,
       CAST(year({_BALANCE_DAY}) AS INTEGER) AS ano,
       CAST(quarter({_BALANCE_DAY}) AS INTEGER) AS trimestre
FROM ledger_lines WHERE {_EXPENSE_PREDICATE}
"""

QUARTERLY_TOTALS_SQL = f"""
SELECT reg_ans AS registro_ans, ano, trimestre, CAST(sum(amount) AS DECIMAL(28,2)) AS valor_despesas
FROM ({COUNTED_LINES_SQL}) AS counted
WHERE reg_ans IS NOT NULL AND ano IS NOT NULL AND trimestre IS NOT NULL
GROUP BY reg_ans, ano, trimestre
"""

DUPLICATE_LINES_SQL = """
SELECT file_name, line_no, data, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial,
       vl_saldo_final, count(*) AS copies, count(DISTINCT received_at) AS arrivals
FROM ledger_lines
GROUP BY file_name, line_no, data, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial,
         vl_saldo_final
HAVING count(*) > 1
"""

AMOUNT_QUALITY_SQL = r"""
WITH c AS (
  SELECT file_name,
    regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g') AS t,
    replace(regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g'), ',', '.') AS n
  FROM ledger_lines)
SELECT file_name,
  CASE WHEN t IS NULL OR t = '' THEN 'missing'
       WHEN regexp_full_match(t, '-?[0-9]{1,3}(\.[0-9]{3})+,[0-9]+') THEN 'thousands_separator'
       WHEN NOT regexp_full_match(n, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN 'not_a_number'
       WHEN starts_with(n, '-') AND regexp_matches(regexp_replace(n, '[eE].*$', ''), '[1-9]')
            THEN 'negative'
       ELSE 'valid' END AS amount_class,
  count(*) AS lines
FROM c GROUP BY 1, 2
"""

LATE_LINES_SQL = f"""
WITH d AS (
  SELECT file_name, line_no, received_at, reg_ans,
         CAST(year({_BALANCE_DAY}) AS INTEGER) AS ano,
         CAST(quarter({_BALANCE_DAY}) AS INTEGER) AS trimestre
  FROM ledger_lines WHERE {_EXPENSE_PREDICATE}),
e AS (
  SELECT *, (epoch_us(received_at) - epoch_us(
      make_timestamptz(CASE WHEN trimestre = 4 THEN ano + 1 ELSE ano END,
                       CASE WHEN trimestre = 4 THEN 1 ELSE trimestre * 3 + 1 END, 1, 0, 0, 0,
                       'UTC'))) AS elapsed
  FROM d WHERE ano IS NOT NULL AND trimestre IS NOT NULL)
SELECT file_name, line_no, received_at, reg_ans, ano, trimestre,
       CAST(floor(elapsed / 86400000000) AS INTEGER) AS days_late
FROM e WHERE elapsed > 90 * 86400000000
"""

ACCOUNT_CODE_TOTALS_SQL = f"""
SELECT cd_conta_contabil, ano, trimestre, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS valor_despesas
FROM ({COUNTED_LINES_SQL}) AS counted
WHERE ano IS NOT NULL AND trimestre IS NOT NULL
GROUP BY cd_conta_contabil, ano, trimestre
"""
