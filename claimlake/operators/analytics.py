"""Analyses over quarterly totals and enriched rows.

Quarterly totals have at most one row per (registration, quarter), so the
per-registration windows and self-joins below see a few dozen rows per key
however skewed the statement lines were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators import ledger

TOTAL_TYPE = "decimal(28,2)"


def quarter_index(ano, trimestre):
    """Consecutive integer per calendar quarter (quarter 1 follows quarter 4)."""
    return ano * 4 + (trimestre - 1)


def quarter_label(index):
    return F.concat((F.floor(index / 4)).cast("string"), F.lit("Q"),
                    ((index % 4) + 1).cast("string"))


def quarter_over_quarter(totals: DataFrame) -> DataFrame:
    """Each quarterly total against the same registration's total in the
    calendar quarter just before (a gap is not bridged)."""
    current = totals.withColumn("__q", quarter_index(F.col("ano"), F.col("trimestre")))
    previous = current.select(F.col("registro_ans").alias("__p_reg"),
                              (F.col("__q") + 1).alias("__p_q"),
                              F.col("valor_despesas").alias("previous"))
    joined = current.join(previous, (F.col("registro_ans") == F.col("__p_reg"))
                          & (F.col("__q") == F.col("__p_q")), "left")
    change = (F.col("valor_despesas") - F.col("previous")).cast(TOTAL_TYPE)
    ratio = F.when(F.col("previous") != 0,
                   change.cast("double") / F.col("previous").cast("double"))
    return joined.select("registro_ans", "ano", "trimestre", "valor_despesas",
                         F.col("previous").cast(TOTAL_TYPE).alias("previous"),
                         change.alias("change"), ratio.alias("change_ratio"))


def cumulative(totals: DataFrame) -> DataFrame:
    running = (Window.partitionBy("registro_ans").orderBy("ano", "trimestre")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.withColumn("cumulative",
                             F.sum("valor_despesas").over(running).cast(TOTAL_TYPE))


def coverage(totals: DataFrame) -> DataFrame:
    """Quarters present, first and last quarter, and missing quarters in between."""
    indexed = totals.withColumn("__q", quarter_index(F.col("ano"), F.col("trimestre")))
    per_reg = indexed.groupBy("registro_ans").agg(
        F.count(F.lit(1)).alias("quarters"), F.min("__q").alias("__first"),
        F.max("__q").alias("__last"))
    return per_reg.select(
        "registro_ans", "quarters",
        quarter_label(F.col("__first")).alias("first_quarter"),
        quarter_label(F.col("__last")).alias("last_quarter"),
        (F.col("__last") - F.col("__first") + 1 - F.col("quarters")).cast("long")
        .alias("missing_quarters"))


def approx_operators_per_quarter(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registrations per quarter; the
    sketches merge map-side, so no registration's lines meet in one task."""
    counted = ledger.with_year_quarter(ledger.expense_lines(lines)).where(
        F.col("reg_ans").isNotNull() & F.col("ano").isNotNull() & F.col("trimestre").isNotNull())
    return counted.groupBy("ano", "trimestre").agg(
        F.approx_count_distinct("reg_ans", rsd=relative_error).cast("double")
        .alias("approx_operators"))


def approx_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna estimates of the 50th, 90th and 99th percentile of
    quarterly totals per quarter (rank error at most n / accuracy)."""
    q = F.percentile_approx("valor_despesas", [0.5, 0.9, 0.99], accuracy)
    return (totals.groupBy("ano", "trimestre").agg(q.alias("__q"))
            .select("ano", "trimestre",
                    F.col("__q")[0].cast(TOTAL_TYPE).alias("p50"),
                    F.col("__q")[1].cast(TOTAL_TYPE).alias("p90"),
                    F.col("__q")[2].cast(TOTAL_TYPE).alias("p99")))


def by_state_and_quarter(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("uf", "ano", "trimestre").agg(
        F.sum("valor_despesas").cast(TOTAL_TYPE).alias("valor_despesas"),
        F.countDistinct("registro_ans").alias("operators"))


def by_cnpj_root(enriched_with_digits: DataFrame) -> DataFrame:
    return (enriched_with_digits.withColumn("cnpj_root", F.substring("cnpj_digits", 1, 8))
            .groupBy("cnpj_root").agg(F.countDistinct("registro_ans").alias("registrations"),
                                      F.sum("valor_despesas").cast(TOTAL_TYPE)
                                      .alias("valor_despesas")))


def modality_share(enriched_with_modality: DataFrame) -> DataFrame:
    per = enriched_with_modality.groupBy("modalidade").agg(
        F.sum("valor_despesas").cast(TOTAL_TYPE).alias("valor_despesas"),
        F.countDistinct("registro_ans").alias("registrations"))
    grand = per.select(F.sum("valor_despesas")).scalar()
    return per.withColumn("share", F.when(grand != 0, F.col("valor_despesas").cast("double")
                                          / grand.cast("double")))


def orphans(totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Quarterly totals whose id matches no registry record (any version), exactly."""
    known = snapshots.select(F.col("registro_operadora").alias("registro_ans")).distinct()
    return (totals.join(known, "registro_ans", "left_anti")
            .groupBy("registro_ans").agg(F.count(F.lit(1)).alias("quarters"),
                                         F.sum("valor_despesas").cast(TOTAL_TYPE)
                                         .alias("valor_despesas")))


def without_expenses(current: DataFrame, totals: DataFrame) -> DataFrame:
    reported = totals.select(F.col("registro_ans").alias("registro_operadora")).distinct()
    return (current.join(reported, "registro_operadora", "left_anti")
            .select("registro_operadora", "cnpj", "razao_social", "uf"))


def stage_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect) over the quarterly totals of the statement lines.

def _over_totals(body: str) -> str:
    from claimlake.operators.ledger import QUARTERLY_TOTALS_SQL
    return f"WITH totals AS ({QUARTERLY_TOTALS_SQL})\n{body}"


QUARTER_OVER_QUARTER_SQL = _over_totals("""
SELECT t.registro_ans, t.ano, t.trimestre, t.valor_despesas, p.valor_despesas AS previous,
       CAST(t.valor_despesas - p.valor_despesas AS DECIMAL(28,2)) AS change,
       CASE WHEN p.valor_despesas <> 0
            THEN CAST(t.valor_despesas - p.valor_despesas AS DOUBLE) / CAST(p.valor_despesas AS DOUBLE)
       END AS change_ratio
FROM totals t LEFT JOIN totals p
  ON p.registro_ans = t.registro_ans
 AND p.ano * 4 + p.trimestre = t.ano * 4 + t.trimestre - 1
""")

CUMULATIVE_SQL = _over_totals("""
SELECT registro_ans, ano, trimestre, valor_despesas,
       CAST(sum(valor_despesas) OVER (PARTITION BY registro_ans ORDER BY ano, trimestre
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative
FROM totals
""")

COVERAGE_SQL = _over_totals("""
SELECT registro_ans, count(*) AS quarters,
       CAST(floor(min(ano * 4 + trimestre - 1) / 4) AS BIGINT) || 'Q' || (min(ano * 4 + trimestre - 1) % 4 + 1) AS first_quarter,
       CAST(floor(max(ano * 4 + trimestre - 1) / 4) AS BIGINT) || 'Q' || (max(ano * 4 + trimestre - 1) % 4 + 1) AS last_quarter,
       max(ano * 4 + trimestre) - min(ano * 4 + trimestre) + 1 - count(*) AS missing_quarters
FROM totals GROUP BY registro_ans
""")

ORPHANS_SQL = _over_totals("""
SELECT registro_ans, count(*) AS quarters, CAST(sum(valor_despesas) AS DECIMAL(28,2)) AS valor_despesas
FROM totals
WHERE registro_ans NOT IN (SELECT registro_operadora FROM operator_registry)
GROUP BY registro_ans
""")

WITHOUT_EXPENSES_SQL = _over_totals("""
SELECT registro_operadora, cnpj, razao_social, uf
FROM operator_registry
WHERE registro_operadora NOT IN (SELECT registro_ans FROM totals)
QUALIFY row_number() OVER (PARTITION BY registro_operadora ORDER BY snapshot_at DESC) = 1
""")


def market_concentration(enriched: DataFrame) -> DataFrame:
    """Per state and quarter: operators, total claim expenses, the largest
    operator's share and the Herfindahl-Hirschman index (sum of squared
    shares, 0 to 1).  Enriched rows hold one row per registration and
    quarter, so HHI = sum(v^2) / sum(v)^2 comes from one aggregation."""
    v = F.col("valor_despesas")
    per = enriched.groupBy("uf", "ano", "trimestre").agg(
        F.count(F.lit(1)).alias("operators"),
        F.sum(v).cast(TOTAL_TYPE).alias("valor_despesas"),
        F.max(v).alias("__top"),
        F.sum((v * v).cast("decimal(38,4)")).alias("__squares"))
    total = F.col("valor_despesas").cast("double")
    return per.select(
        "uf", "ano", "trimestre", "operators", "valor_despesas",
        F.when(total > 0, F.col("__top").cast("double") / total).alias("top_share"),
        F.when(total > 0, F.col("__squares").cast("double") / (total * total)).alias("hhi"))


MARKET_CONCENTRATION_SQL_BODY = """
SELECT uf, ano, trimestre, count(*) AS operators,
       CAST(sum(valor_despesas) AS DECIMAL(28,2)) AS valor_despesas,
       CASE WHEN sum(valor_despesas) > 0
            THEN CAST(max(valor_despesas) AS DOUBLE) / CAST(sum(valor_despesas) AS DOUBLE) END AS top_share,
       CASE WHEN sum(valor_despesas) > 0
            THEN CAST(sum(valor_despesas * valor_despesas) AS DOUBLE)
                 / (CAST(sum(valor_despesas) AS DOUBLE) * CAST(sum(valor_despesas) AS DOUBLE)) END AS hhi
FROM enriched GROUP BY uf, ano, trimestre
"""


def _market_concentration_sql() -> str:
    from claimlake.operators.registry import VALIDATED_CNPJS_SQL
    return _over_totals(f"""
, valid AS ({VALIDATED_CNPJS_SQL}),
current AS (SELECT * FROM operator_registry
            QUALIFY row_number() OVER (PARTITION BY registro_operadora ORDER BY snapshot_at DESC) = 1),
enriched AS (
  SELECT t.registro_ans, t.ano, t.trimestre, t.valor_despesas, c.uf
  FROM totals t JOIN current c ON t.registro_ans = c.registro_operadora
  JOIN valid v ON v.registro_operadora = c.registro_operadora AND v.cnpj_valid)
{MARKET_CONCENTRATION_SQL_BODY}""")


MARKET_CONCENTRATION_SQL = _market_concentration_sql()


def year_over_year(totals: DataFrame) -> DataFrame:
    """Each quarterly total against the same registration's total in the same
    quarter of the previous year (NULL when that quarter has no row)."""
    current = totals.withColumn("__q", quarter_index(F.col("ano"), F.col("trimestre")))
    year_before = current.select(F.col("registro_ans").alias("__p_reg"),
                                 (F.col("__q") + 4).alias("__p_q"),
                                 F.col("valor_despesas").alias("previous_year"))
    joined = current.join(year_before, (F.col("registro_ans") == F.col("__p_reg"))
                          & (F.col("__q") == F.col("__p_q")), "left")
    change = (F.col("valor_despesas") - F.col("previous_year")).cast(TOTAL_TYPE)
    return joined.select(
        "registro_ans", "ano", "trimestre", "valor_despesas",
        F.col("previous_year").cast(TOTAL_TYPE).alias("previous_year"), change.alias("change"),
        F.when(F.col("previous_year") != 0,
               change.cast("double") / F.col("previous_year").cast("double")).alias("change_ratio"))


YEAR_OVER_YEAR_SQL = _over_totals("""
SELECT t.registro_ans, t.ano, t.trimestre, t.valor_despesas, p.valor_despesas AS previous_year,
       CAST(t.valor_despesas - p.valor_despesas AS DECIMAL(28,2)) AS change,
       CASE WHEN p.valor_despesas <> 0
            THEN CAST(t.valor_despesas - p.valor_despesas AS DOUBLE) / CAST(p.valor_despesas AS DOUBLE)
       END AS change_ratio
FROM totals t LEFT JOIN totals p
  ON p.registro_ans = t.registro_ans AND p.ano = t.ano - 1 AND p.trimestre = t.trimestre
""")


def group_totals(enriched: DataFrame, groups: DataFrame) -> DataFrame:
    """Claim totals per group of related registrations and quarter: the
    enriched rows of all registrations in a group, with how many of them
    reported in that quarter."""
    members = groups.select(F.col("registro_operadora").alias("registro_ans"), "group_id",
                            "group_size")
    return (enriched.join(members, "registro_ans")
            .groupBy("group_id", "ano", "trimestre")
            .agg(F.first("group_size").alias("group_size"),
                 F.count(F.lit(1)).alias("reporting_registrations"),
                 F.sum("valor_despesas").cast(TOTAL_TYPE).alias("valor_despesas")))


def _valid_enriched_sql(body: str) -> str:
    from claimlake.operators.registry import VALIDATED_CNPJS_SQL
    return _over_totals(f"""
, valid AS ({VALIDATED_CNPJS_SQL}),
current AS (SELECT * FROM operator_registry
            QUALIFY row_number() OVER (PARTITION BY registro_operadora ORDER BY snapshot_at DESC) = 1),
enriched AS (
  SELECT t.registro_ans, t.ano, t.trimestre, t.valor_despesas, c.uf, c.modalidade, v.cnpj_digits
  FROM totals t JOIN current c ON t.registro_ans = c.registro_operadora
  JOIN valid v ON v.registro_operadora = c.registro_operadora AND v.cnpj_valid)
{body}""")


STATE_QUARTER_TOTALS_SQL = _valid_enriched_sql("""
SELECT uf, ano, trimestre, CAST(sum(valor_despesas) AS DECIMAL(28,2)) AS valor_despesas,
       count(DISTINCT registro_ans) AS operators
FROM enriched GROUP BY uf, ano, trimestre
""")

CNPJ_ROOT_TOTALS_SQL = _valid_enriched_sql("""
SELECT substr(cnpj_digits, 1, 8) AS cnpj_root, count(DISTINCT registro_ans) AS registrations,
       CAST(sum(valor_despesas) AS DECIMAL(28,2)) AS valor_despesas
FROM enriched GROUP BY 1
""")

MODALITY_SHARE_SQL = _valid_enriched_sql("""
, per AS (SELECT modalidade, CAST(sum(valor_despesas) AS DECIMAL(28,2)) AS valor_despesas,
                 count(DISTINCT registro_ans) AS registrations
          FROM enriched GROUP BY modalidade)
SELECT modalidade, valor_despesas, registrations,
       CASE WHEN (SELECT sum(valor_despesas) FROM per) <> 0
            THEN CAST(valor_despesas AS DOUBLE) / CAST((SELECT sum(valor_despesas) FROM per) AS DOUBLE)
       END AS share
FROM per
""")
