"""Claim expenses seen through the registry's history: by the state an operator
was registered in at the time, and by company across its registrations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.cnpj import cnpj_digits, is_valid_cnpj
from claimlake.functions.dates import quarter_number, utc_day
from claimlake.functions.text import repair_mojibake, strip_text
from claimlake.operators.enrich import TOTAL_TYPE, operator_stats, valid_registry
from claimlake.operators.ledger import QUARTERLY_TOTALS_SQL, quarterly_totals
from claimlake.operators.registry import CHECKED_RECORDS_SQL, cnpj_checks, current_registry


def registrations_over_time(quarterly: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Quarterly totals with ``then`` and ``now``, each ``{uf, valid}``: the
    registration as of the quarter's end and as of today (NULL when the id has
    no registry record).

    ``then`` is the latest record published before the quarter ended or, when
    none is that old, the earliest one.  What counts before a quarter's end is
    the last record of each calendar quarter, so every id is first reduced, on
    the map side, to at most one row per quarter.  However many records a
    registration has, the as-of lookup sees only those rows.
    """
    day = utc_day(F.col("snapshot_at"))
    record = F.struct("uf", is_valid_cnpj(cnpj_digits(F.col("cnpj"))).alias("valid"))
    versions = (snapshots.select("registro_operadora", "snapshot_at", record.alias("record"),
                                 quarter_number(F.year(day), F.quarter(day)).alias("at"))
                .groupBy(F.col("registro_operadora").alias("registro_ans"), "at")
                .agg(F.min_by("record", "snapshot_at").alias("first"), F.max_by("record", "snapshot_at").alias("last")))
    totals = quarterly.withColumn("at", quarter_number(F.col("ano"), F.col("trimestre")))
    both = totals.unionByName(versions, allowMissingColumns=True)
    by_time = Window.partitionBy("registro_ans").orderBy("at")
    until_then = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    all_time = by_time.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = both.select(
        "registro_ans", "ano", "trimestre", "valor_despesas",
        F.coalesce(F.last("last", True).over(until_then), F.first("first", True).over(all_time)).alias("then"),
        F.last("last", True).over(all_time).alias("now"))
    return placed.where(F.col("ano").isNotNull())


def state_restatement(quarterly: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Claim expenses per state and quarter by the registry of the quarter's
    time and by today's, with the difference.  A total counts on a side only
    if its record there has a valid tax id; NULL is a state of its own."""
    zero = F.lit(0).cast(TOTAL_TYPE)

    def side(name: str, as_of_quarter: Column, as_of_today: Column) -> Column:
        return F.struct(F.col(f"{name}.valid").alias("valid"), F.col(f"{name}.uf").alias("uf"),
                        as_of_quarter.alias("as_of_quarter"), as_of_today.alias("as_of_today"))

    value = F.col("valor_despesas")
    sides = registrations_over_time(quarterly, snapshots).select(
        "ano", "trimestre", F.inline(F.array(side("then", value, zero), side("now", zero, value))))
    totals = (sides.where("valid").groupBy("uf", "ano", "trimestre")
              .agg(F.sum("as_of_quarter").cast(TOTAL_TYPE).alias("as_of_quarter"),
                   F.sum("as_of_today").cast(TOTAL_TYPE).alias("as_of_today")))
    return totals.withColumn("difference", (F.col("as_of_today") - F.col("as_of_quarter")).cast(TOTAL_TYPE))


def company_history(enriched: DataFrame, current: DataFrame) -> DataFrame:
    """Claim expenses per company (tax id as digits) and quarter over all its
    registrations, under the company's newest known name.

    ``enriched`` needs ``cnpj_digits``.  The name is that of the current record
    with the latest snapshot among all registrations of the company that have a
    name, with or without expenses; ties go to the smallest registration id."""
    named = (cnpj_checks(current).where("cnpj_valid")
             .select(F.col("cnpj_digits").alias("__company"), "registro_operadora", "snapshot_at",
                     strip_text(repair_mojibake(F.col("razao_social"))).alias("razao_social"))
             .where(F.col("razao_social").isNotNull()))
    newest = Window.partitionBy("__company").orderBy(F.col("snapshot_at").desc(), "registro_operadora")
    names = (named.withColumn("__n", F.row_number().over(newest)).where(F.col("__n") == 1)
             .select("__company", "razao_social"))
    totals = enriched.groupBy("cnpj_digits", "ano", "trimestre").agg(
        F.count_distinct("registro_ans").alias("registrations"),
        F.sum("valor_despesas").cast(TOTAL_TYPE).alias("valor_despesas"))
    return totals.join(names, F.col("cnpj_digits") == F.col("__company"), "left").select(
        "cnpj_digits", "ano", "trimestre", "razao_social", "registrations", "valor_despesas")


def refresh_impact(lines: DataFrame, snapshots: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Operator statistics before and after everything that arrived from
    ``cutoff`` on: each operator's total and rank on both sides, and whether it
    is ``new``, ``gone``, ``changed`` (another total) or the ``same``.

    Statement lines are totalled once, apart for early and later ones; the early
    totals count on both sides.  Each side uses the registry that was current
    then, so an operator with a new name or state is gone under the old one."""
    cut = F.lit(cutoff)
    sides = F.when(F.col("early"), F.array(F.lit("before"), F.lit("after"))).otherwise(F.array(F.lit("after")))
    totals = (quarterly_totals(lines.withColumn("early", F.col("received_at") < cut), within=["early"])
              .withColumn("side", F.explode(sides))
              .groupBy("side", "registro_ans", "ano", "trimestre")
              .agg(F.sum("valor_despesas").cast(TOTAL_TYPE).alias("valor_despesas")))
    known = {"before": snapshots.where(F.col("snapshot_at") < cut), "after": snapshots}
    before, after = (valid_registry(current_registry(rows)).select(
        F.lit(side).alias("side"), F.col("registro_operadora").alias("registro_ans"), "razao_social", "uf")
        for side, rows in known.items())
    stats = operator_stats(totals.join(before.unionByName(after), ["side", "registro_ans"]), within=["side"])
    paired = stats.groupBy("razao_social", "uf").agg(*[
        F.max(F.when(F.col("side") == side, F.col(measure))).alias(f"{name}_{side}")
        for name, measure in [("total", "total_despesas"), ("rank", "rank")] for side in known])
    status = (F.when(F.col("total_before").isNull(), "new").when(F.col("total_after").isNull(), "gone")
              .when(F.col("total_before") != F.col("total_after"), "changed").otherwise("same"))
    return paired.select("razao_social", "uf", status.alias("status"), "total_before", "total_after",
                         "rank_before", "rank_after")


# Reference SQL (DuckDB dialect) over the input tables.
STATE_RESTATEMENT_SQL = f"""
WITH totals AS ({QUARTERLY_TOTALS_SQL}), records AS ({CHECKED_RECORDS_SQL}),
dated AS (
  SELECT t.*, r.uf, r.cnpj_valid, r.snapshot_at,
         r.snapshot_at < make_timestamptz(ano + trimestre // 4, trimestre % 4 * 3 + 1, 1, 0, 0, 0, 'UTC') AS past
  FROM totals t JOIN records r ON r.registro_operadora = t.registro_ans),
sides AS (
  SELECT uf, ano, trimestre, cnpj_valid, valor_despesas AS a, 0 AS b FROM dated
  QUALIFY row_number() OVER (PARTITION BY registro_ans, ano, trimestre ORDER BY past DESC,
    CASE WHEN past THEN -epoch_us(snapshot_at) ELSE epoch_us(snapshot_at) END) = 1
  UNION ALL
  SELECT uf, ano, trimestre, cnpj_valid, 0, valor_despesas FROM dated
  QUALIFY row_number() OVER (PARTITION BY registro_ans, ano, trimestre ORDER BY snapshot_at DESC) = 1)
SELECT uf, ano, trimestre, CAST(sum(a) AS DECIMAL(28,2)) AS as_of_quarter,
       CAST(sum(b) AS DECIMAL(28,2)) AS as_of_today, CAST(sum(b) - sum(a) AS DECIMAL(28,2)) AS difference
FROM sides WHERE cnpj_valid GROUP BY uf, ano, trimestre
"""
