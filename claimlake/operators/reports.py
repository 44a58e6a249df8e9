"""Reports over the published statistics rows (id, razao_social, uf, measures)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.ranking import with_row_number

TOP_K = 5


def _numbered_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their rank.  ``orderBy().limit()`` is
    planned as a distributed top-k; the window then runs over at most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_operators(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = _numbered_top(stats, [F.col("total_despesas").desc(), F.col("id").asc()], k)
    return ranked.select("rank", "id", "razao_social", "uf", "total_despesas")


def top_states(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per state: sum of totals, mean per operator (half away from zero, cents)
    and the number of rows with a name; the k largest states."""
    per_state = stats.groupBy("uf").agg(
        F.sum("total_despesas").cast("decimal(28,2)").alias("despesas_totais"),
        F.round(F.sum("total_despesas") / F.count(F.lit(1)), 2).cast("decimal(18,2)")
        .alias("media_por_operadora"),
        F.count("razao_social").alias("qtd_operadoras"))
    ranked = _numbered_top(per_state, [F.col("despesas_totais").desc(),
                                       F.col("uf").asc_nulls_first()], k)
    return ranked.select("rank", "uf", "despesas_totais", "media_por_operadora", "qtd_operadoras")


def above_average_volatility(stats: DataFrame) -> DataFrame:
    """Rows whose deviation is strictly above the exact average deviation.

    ``d > sum / n`` is tested as ``d * n > sum`` in exact decimals; both
    scalars are uncorrelated scalar subqueries, so no join is planned."""
    total = stats.select(F.sum("desvio_padrao")).scalar()
    count = stats.select(F.count(F.lit(1)).cast("decimal(20,0)")).scalar()
    return (stats.where(F.col("desvio_padrao") * count > total)
            .select("id", "razao_social", "uf", "desvio_padrao", "media_trimestral"))


def expense_summary(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row: overall total, mean per operator (half-up to cents), and the
    top k operators as (razao_social, total_despesas) pairs in rank order."""
    top = _numbered_top(stats, [F.col("total_despesas").desc(), F.col("id").asc()], k)
    pairs = top.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "razao_social", "total_despesas"))),
        lambda s: F.struct(s["razao_social"].alias("razao_social"),
                           s["total_despesas"].alias("total_despesas"))).alias("top"))
    zero = F.lit(0).cast("decimal(18,2)")
    return stats.agg(
        F.coalesce(F.sum("total_despesas"), zero).cast("decimal(28,2)").alias("total_despesas"),
        F.coalesce(F.round(F.sum("total_despesas") / F.count(F.lit(1)), 2), zero)
        .cast("decimal(18,2)").alias("media_geral"),
        pairs.select("top").scalar().alias("top_5_operadoras"))


def state_ranks(stats: DataFrame) -> DataFrame:
    """Rank within state by total (ties share a rank, the next rank skips) and
    the state's row count.  Positions are numbered with the distributed row
    numbering, so a state holding most operators is not one task."""
    numbered = with_row_number(stats, [F.col("total_despesas").desc(), F.col("id").asc()],
                               "__pos", partition_by=["uf"])
    first = (numbered.groupBy("uf", "total_despesas")
             .agg(F.min("__pos").alias("state_rank"))
             .withColumnRenamed("uf", "__f_uf").withColumnRenamed("total_despesas", "__f_total"))
    sizes = (stats.groupBy("uf").agg(F.count(F.lit(1)).alias("state_operators"))
             .withColumnRenamed("uf", "__s_uf"))
    ranked = numbered.join(first, on=[F.col("uf").eqNullSafe(F.col("__f_uf")),
                                      F.col("total_despesas") == F.col("__f_total")])
    ranked = ranked.join(sizes, on=F.col("uf").eqNullSafe(F.col("__s_uf")))
    return ranked.select("id", "uf", "razao_social", "total_despesas",
                         F.col("state_rank").cast("int").alias("state_rank"), "state_operators")
