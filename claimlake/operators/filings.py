"""How statements reach the lake: late and repeated deliveries, what correcting
them moves, and how far quarters still grow through lines that are yet to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.amounts import separated_amount
from claimlake.functions.dates import quarter_number, utc_day
from claimlake.functions.text import strip_text
from claimlake.operators.ledger import (COUNTED_LINES_SQL, TOTAL_TYPE, counted_lines, is_expense_description, is_late,
                                        with_amount, with_year_quarter)

# Statement files are named after the quarter they report: 3T2024_lote1.csv.
FILE_PERIOD = r"^([1-4])T([0-9]{4})_"
REGISTRATION_DIGITS = 6


def registration_id(text: Column) -> Column:
    """The id without surrounding white space; ids of fewer digits than usual
    get their leading zeros back."""
    bare = strip_text(text)
    short = bare.rlike(r"^[0-9]{1,%d}\z" % (REGISTRATION_DIGITS - 1))
    return F.when(short, F.lpad(bare, REGISTRATION_DIGITS, "0")).otherwise(bare)


def corrected_totals(lines: DataFrame) -> DataFrame:
    """Quarterly claim totals with four corrections, each in a column of its own.

    - ids are unified, so ``417`` and ``000417`` are one registration;
    - ``repeated``: of all deliveries of a line (file and line number) only the
      latest counts, even where it no longer names claims;
    - ``separators``: amounts such as ``1.234,56`` are read instead of taken as 0;
    - ``subtotals``: an account whose code begins a longer code of the same
      registration and quarter repeats what that account reports.

    Codes that begin with a given code directly follow it in sorted order, so
    looking at the next distinct code finds all subtotals without any pairs.
    Lines are totalled per code beforehand, hence a registration with a large
    share of all lines leaves only its few codes to sort.
    """
    latest_first = Window.partitionBy("file_name", "line_no").orderBy(F.col("received_at").desc())
    prepared = with_year_quarter(with_amount(lines)).select(
        "file_name", "line_no", "received_at", "ano", "trimestre", "amount",
        registration_id(F.col("reg_ans")).alias("registro_ans"), "cd_conta_contabil",
        separated_amount(F.col("vl_saldo_final")).alias("unread"),
        is_expense_description(F.col("descricao")).alias("expense"))
    kept = F.col("delivery") == 1
    key = ["registro_ans", "ano", "trimestre"]
    by_code = (prepared.withColumn("delivery", F.row_number().over(latest_first))
               .where(F.col("expense") & F.col("registro_ans").isNotNull() & F.col("ano").isNotNull())
               .groupBy(*key, F.when(kept, F.col("cd_conta_contabil")).alias("code"))
               .agg(F.sum("amount").alias("reported"),
                    F.sum(F.when(kept, F.lit(0)).otherwise(F.col("amount"))).alias("repeated"),
                    F.sum(F.when(kept, F.col("unread")).otherwise(F.lit(0))).alias("separators")))
    following = F.lead("code").over(Window.partitionBy(*key).orderBy("code"))
    counted = F.col("reported") - F.col("repeated") + F.col("separators")
    marked = by_code.withColumn("subtotals", F.when(
        (F.col("code") != "") & following.startswith(F.col("code")), counted).otherwise(F.lit(0)))
    measures = ["reported", "repeated", "separators", "subtotals"]
    totals = marked.groupBy(*key).agg(*[F.sum(m).cast(TOTAL_TYPE).alias(m) for m in measures])
    return totals.withColumn("corrected", (counted - F.col("subtotals")).cast(TOTAL_TYPE))


def punctuality(lines: DataFrame) -> DataFrame:
    """Per registration (as written) and filing period: lines, the first
    arrival, lines that first arrived late and lines sent more than once.

    The period is the one in the file's name.  Each line is first reduced to
    its earliest and latest arrival, so exact copies change nothing and a line
    on time that is sent again later is resent, not late."""
    year, quarter = (F.regexp_extract("file_name", FILE_PERIOD, group).cast("int") for group in (2, 1))
    arrivals = (lines.where(F.col("reg_ans").isNotNull() & F.col("file_name").rlike(FILE_PERIOD))
                .groupBy("reg_ans", "file_name", "line_no")
                .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")))
    return (arrivals.groupBy("reg_ans", year.alias("ano"), quarter.alias("trimestre"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("first").alias("first_received"),
                 F.count_if(is_late(F.col("first"), year, quarter)).alias("late_lines"),
                 F.count_if(F.col("first") < F.col("last")).alias("resent_lines")))


def late_claim_reserve(lines: DataFrame) -> DataFrame:
    """Expected final claim total of each quarter by the chain-ladder method.

    From one quarter of delay to the next, claims grow by the same factor as
    they did in all quarters old enough to show it.  A quarter's expected total
    is what was received times the factors of all delays still ahead of it.

    Statement lines are totalled per quarter and delay first; everything after
    that works on this table, whose size depends on the calendar alone.  A
    factor differs from 1 only at delays that occur, so no grid of all quarters
    and delays is built: the received amounts enter a running sum at their delay
    and leave it at their quarter's age.
    """
    def arrival_quarter(moment: Column) -> Column:
        return quarter_number(F.year(utc_day(moment)), F.quarter(utc_day(moment)))

    valuation = lines.agg(arrival_quarter(F.max("received_at")).alias("v")).scalar()
    own = quarter_number(F.col("ano"), F.col("trimestre"))
    cells = (counted_lines(lines)
             .groupBy("ano", "trimestre",
                      F.greatest(arrival_quarter(F.col("received_at")) - own, F.lit(0)).alias("delay"))
             .agg(F.sum("amount").alias("amount"))
             .withColumn("age", valuation - own).where("age >= 0"))
    quarters = cells.groupBy("ano", "trimestre", "age").agg(F.sum("amount").cast(TOTAL_TYPE).alias("received"))

    amount, nothing = F.col("amount"), F.lit(0).cast(TOTAL_TYPE)
    moves = cells.select(F.inline(F.array(
        F.struct(F.col("delay").alias("at"), amount.alias("change"), amount.alias("arriving")),
        F.struct(F.col("age").alias("at"), (-amount).alias("change"), nothing.alias("arriving")))))
    steps = moves.groupBy("at").agg(F.sum("change").alias("change"), F.sum("arriving").alias("arriving"))
    before = F.sum("change").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    factors = steps.select("at", "arriving", before.alias("before")).select("at", F.when(
        F.col("before") > 0, (F.col("before") + F.col("arriving")).cast("double") / F.col("before").cast("double"))
        .otherwise(F.lit(1.0)).alias("factor"))
    ahead = Window.orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    growth = factors.select(F.col("at").alias("age"),
                            F.coalesce(F.product("factor").over(ahead), F.lit(1.0)).alias("growth"))
    return quarters.join(growth, "age").select(
        "ano", "trimestre", "age", "received", "growth",
        (F.col("received").cast("double") * F.col("growth")).alias("expected_total"))


# Reference SQL (DuckDB dialect) over the input tables.

_BARE_ID = r"regexp_replace(reg_ans, '^\s+|\s+$', '', 'g')"
_BARE_AMOUNT = r"regexp_replace(vl_saldo_final, '^\s+|\s+$', '', 'g')"

CORRECTED_TOTALS_SQL = rf"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at DESC) = 1 AS kept
  FROM ledger_lines),
c AS (
  SELECT ano, trimestre, kept, amount, cd_conta_contabil AS code,
         CASE WHEN regexp_full_match({_BARE_ID}, '[0-9]{{1,5}}') THEN lpad({_BARE_ID}, 6, '0')
              ELSE {_BARE_ID} END AS registro_ans,
         CASE WHEN regexp_full_match({_BARE_AMOUNT}, '[0-9]{{1,3}}(\.[0-9]{{3}})+,[0-9]+')
              THEN CAST(replace(replace({_BARE_AMOUNT}, '.', ''), ',', '.') AS DECIMAL(18,2)) ELSE 0 END AS unread
  FROM ({COUNTED_LINES_SQL.replace("ledger_lines", "numbered")}) AS counted
  WHERE reg_ans IS NOT NULL AND ano IS NOT NULL),
m AS (
  SELECT c.*, kept AND code <> '' AND EXISTS (
      SELECT 1 FROM c AS longer
      WHERE longer.kept AND longer.registro_ans = c.registro_ans AND longer.ano = c.ano
        AND longer.trimestre = c.trimestre AND length(longer.code) > length(c.code)
        AND starts_with(longer.code, c.code)) AS subtotal
  FROM c),
t AS (
  SELECT registro_ans, ano, trimestre, sum(amount) AS reported,
         coalesce(sum(amount) FILTER (NOT kept), 0) AS repeated,
         coalesce(sum(unread) FILTER (kept), 0) AS separators,
         coalesce(sum(amount + unread) FILTER (subtotal), 0) AS subtotals
  FROM m GROUP BY registro_ans, ano, trimestre)
SELECT registro_ans, ano, trimestre, CAST(reported AS DECIMAL(28,2)) AS reported,
       CAST(repeated AS DECIMAL(28,2)) AS repeated, CAST(separators AS DECIMAL(28,2)) AS separators,
       CAST(subtotals AS DECIMAL(28,2)) AS subtotals,
       CAST(reported - repeated + separators - subtotals AS DECIMAL(28,2)) AS corrected
FROM t
"""

PUNCTUALITY_SQL = f"""
WITH d AS (
  SELECT DISTINCT reg_ans, file_name, line_no, received_at,
         CAST(regexp_extract(file_name, '{FILE_PERIOD}', 2) AS INTEGER) AS ano,
         CAST(regexp_extract(file_name, '{FILE_PERIOD}', 1) AS INTEGER) AS trimestre
  FROM ledger_lines WHERE reg_ans IS NOT NULL AND regexp_matches(file_name, '{FILE_PERIOD}')),
l AS (
  SELECT reg_ans, ano, trimestre, file_name, line_no, min(received_at) AS first, count(*) AS deliveries
  FROM d GROUP BY ALL)
SELECT reg_ans, ano, trimestre, count(*) AS lines, min(first) AS first_received,
       count(*) FILTER (epoch_us(first) - epoch_us(
           make_timestamptz(ano + trimestre // 4, trimestre % 4 * 3 + 1, 1, 0, 0, 0, 'UTC'))
           > 90 * 86400000000) AS late_lines,
       count(*) FILTER (deliveries > 1) AS resent_lines
FROM l GROUP BY reg_ans, ano, trimestre
"""

_ARRIVAL = "make_timestamp(epoch_us(received_at))"

RESERVE_SQL = f"""
WITH v AS (SELECT max(year({_ARRIVAL}) * 4 + quarter({_ARRIVAL})) AS v FROM ledger_lines),
c AS (
  SELECT ano, trimestre, amount, v - (ano * 4 + trimestre) AS age,
         greatest(year({_ARRIVAL}) * 4 + quarter({_ARRIVAL}) - (ano * 4 + trimestre), 0) AS delay
  FROM ({COUNTED_LINES_SQL}) AS counted, v
  WHERE reg_ans IS NOT NULL AND ano IS NOT NULL AND ano * 4 + trimestre <= v),
s AS (SELECT unnest(range(0, (SELECT max(age) FROM c))) AS d),
g AS (
  SELECT d, CASE WHEN coalesce(sum(amount) FILTER (delay <= d), 0) = 0 THEN 1
                 ELSE CAST(sum(amount) FILTER (delay <= d + 1) AS DOUBLE)
                      / CAST(sum(amount) FILTER (delay <= d) AS DOUBLE) END AS factor
  FROM s JOIN c ON c.age > s.d GROUP BY d),
q AS (SELECT ano, trimestre, age, sum(amount) AS received FROM c GROUP BY ano, trimestre, age),
r AS (SELECT q.*, coalesce((SELECT product(factor) FROM g WHERE d >= q.age), 1) AS growth FROM q)
SELECT ano, trimestre, CAST(age AS INTEGER) AS age, CAST(received AS DECIMAL(28,2)) AS received, growth,
       CAST(received AS DOUBLE) * growth AS expected_total
FROM r
"""
