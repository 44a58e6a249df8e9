"""Enrichment of quarterly totals with the registry, and per-operator statistics.

Totals are aggregated before the join, so the join sees one row per
(registration, quarter) however skewed the statement lines are.  The tax-id
check is applied to the registry side before the join.  Spark picks a
broadcast join only when the registry side is under its size threshold and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.text import repair_mojibake, strip_text
from claimlake.operators.ranking import with_row_number
from claimlake.operators.registry import cnpj_checks

TOTAL_TYPE = "decimal(28,2)"
STORED_TYPE = "decimal(18,2)"


def valid_registry(current: DataFrame) -> DataFrame:
    """Current registrations with a valid tax id, with the repaired (unstripped) name."""
    return (cnpj_checks(current).where(F.col("cnpj_valid"))
            .select("registro_operadora", "cnpj",
                    repair_mojibake(F.col("razao_social")).alias("razao_social"), "uf",
                    "modalidade", "cnpj_digits"))


def enriched_totals(quarterly: DataFrame, current: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Inner join of quarterly totals with valid current registrations on the
    exact id text."""
    registry = valid_registry(current)
    joined = quarterly.join(registry, quarterly["registro_ans"] == registry["registro_operadora"],
                            "inner")
    return joined.select("registro_ans", "ano", "trimestre", "valor_despesas", "cnpj",
                         "razao_social", "uf", *(extra or []))


def _cents(value: str):
    return (F.col(value) * F.lit(100)).cast("decimal(38,0)")


STATS_KEYS = ["razao_social", "uf"]


def operator_stats_raw(enriched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (razao_social, uf), or the given ``keys``: total, row count, exact
    mean and sample deviation.  Rows with a NULL name or state are left out.

    The deviation is computed from integer cents as
    ``sqrt((n * sum(x^2) - sum(x)^2) / (n * (n - 1)))``; the numerator is exact,
    so the result does not depend on how rows were split across tasks.  Where
    it needs more than 38 digits (values around 10^16 and more), Spark's merged
    means and deviations give the same within double precision.
    """
    keys = keys or STATS_KEYS
    cents = F.col("__c")
    grouped = (enriched.where(F.col("razao_social").isNotNull() & F.col("uf").isNotNull())
               .withColumn("__c", _cents("valor_despesas"))
               .groupBy(*keys)
               .agg(F.sum("valor_despesas").cast(TOTAL_TYPE).alias("total_despesas"),
                    F.count(F.lit(1)).alias("__n"),
                    F.try_sum(cents).alias("__s1"),
                    F.try_sum(F.try_multiply(cents, cents)).alias("__s2"),
                    F.count(F.try_multiply(cents, cents)).alias("__squares"),
                    F.stddev_samp(F.col("valor_despesas").cast("double")).alias("__merged")))
    n = F.col("__n").cast("decimal(20,0)")
    spread = F.when(F.col("__squares") == F.col("__n"), F.try_subtract(
        F.try_multiply(n, F.col("__s2")), F.try_multiply(F.col("__s1"), F.col("__s1"))))
    exact = F.sqrt(spread.cast("double") / (F.col("__n") * (F.col("__n") - 1)).cast("double")) / F.lit(100.0)
    deviation = F.when(F.col("__n") <= 1, F.lit(0.0)).otherwise(F.coalesce(exact, F.col("__merged")))
    return grouped.select(*keys, "total_despesas", F.col("__n").alias("quarters"),
                          (F.col("total_despesas") / F.col("__n")).alias("mean_exact"),
                          deviation.alias("desvio_padrao"))


def ranked_stats(enriched: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Exact statistics with ``rank`` by total descending, then name and state,
    counted separately for each value of the columns ``within``."""
    within = within or []
    order = [F.col("total_despesas").desc(), F.col("razao_social").asc(), F.col("uf").asc()]
    return with_row_number(operator_stats_raw(enriched, within + STATS_KEYS), order, "rank", partition_by=within)


def operator_stats(enriched: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Flagship statistics ranked by total descending, then name and state."""
    return ranked_stats(enriched, within).select(
        *(within or []), "razao_social", "uf", "total_despesas",
        F.col("mean_exact").cast("double").alias("media_trimestral"),
        "desvio_padrao", F.col("rank").cast("int").alias("rank"))


def stats_rows(enriched: DataFrame) -> DataFrame:
    """Rows of the reporting table: id = rank, stripped name, cent-rounded
    measures.  A measure beyond 16 integer digits does not fit and is NULL,
    which the load rejects."""
    return ranked_stats(enriched).select(
        F.col("rank").cast("int").alias("id"),
        strip_text(F.col("razao_social")).alias("razao_social"),
        "uf",
        F.col("total_despesas").try_cast(STORED_TYPE).alias("total_despesas"),
        F.round(F.col("mean_exact"), 2).try_cast(STORED_TYPE).alias("media_trimestral"),
        F.col("desvio_padrao").try_cast(STORED_TYPE).alias("desvio_padrao"))
