"""Learned views of quarterly totals: next-quarter forecasts, anomaly scores
and peer-group clusters.  Per-registration statistics are aggregations over
quarterly totals (a few dozen rows per registration); model fitting uses
Spark ML, which trains across all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.analytics import quarter_index
from claimlake.session import checkpoint_root

# Candidate forecasters, each a per-registration aggregate of its history.
FORECASTERS = ["naive", "mean_last4", "median_last4", "median_last8", "median_all"]


def _history_features(totals: DataFrame, before: int, min_rows: int) -> DataFrame:
    history = (totals.withColumn("__q", quarter_index(F.col("ano"), F.col("trimestre")))
               .where(F.col("__q") < before)
               .withColumn("__v", F.col("valor_despesas").cast("double")))
    recent = Window.partitionBy("registro_ans").orderBy(F.col("__q").desc())
    ranked = history.withColumn("__k", F.row_number().over(recent))
    return (ranked.groupBy("registro_ans").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("__v", "__q").alias("naive"),
        F.avg(F.when(F.col("__k") <= 4, F.col("__v"))).alias("mean_last4"),
        F.median(F.when(F.col("__k") <= 4, F.col("__v"))).alias("median_last4"),
        F.median(F.when(F.col("__k") <= 8, F.col("__v"))).alias("median_last8"),
        F.median("__v").alias("median_all"))
        .where(F.col("rows") >= min_rows))


def backtest_errors(totals: DataFrame, target: int, folds: int = 2,
                    min_rows: int = 4) -> DataFrame:
    """Mean absolute error of every forecaster on each of the ``folds``
    quarters just before ``target``, forecasting each from the quarters before it."""
    parts = []
    for fold in range(1, folds + 1):
        quarter = target - fold
        actual = (totals.where(quarter_index(F.col("ano"), F.col("trimestre")) == quarter)
                  .select("registro_ans", F.col("valor_despesas").cast("double").alias("actual")))
        scored = _history_features(totals, quarter, min_rows).join(actual, "registro_ans")
        parts.append(scored.select(*[F.abs(F.col(m) - F.col("actual")).alias(m)
                                     for m in FORECASTERS]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.avg(m).alias(m) for m in FORECASTERS])


def forecast_next_quarter(totals: DataFrame, ano: int = 2025, trimestre: int = 4,
                          min_rows: int = 4) -> DataFrame:
    """Forecast (ano, trimestre) for every registration with at least
    ``min_rows`` earlier quarters, using the forecaster with the lowest
    backtest error on the preceding quarters (the naive one on ties)."""
    target = ano * 4 + (trimestre - 1)
    checkpoint_root(totals.sparkSession)
    # Quarterly totals are read by every backtest fold and the final fit:
    # materialise them once in the shared checkpoint folder.
    totals = totals.checkpoint()
    errors = backtest_errors(totals, target, min_rows=min_rows).first()
    scores = {m: (errors[m] if errors and errors[m] is not None else float("inf"))
              for m in FORECASTERS}
    chosen = min(FORECASTERS, key=lambda m: (scores[m], m != "naive"))
    features = _history_features(totals, target, min_rows)
    return features.select("registro_ans",
                           F.greatest(F.col(chosen), F.lit(0.0)).alias("forecast"))


def anomaly_scores(totals: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each quarterly total against its registration's own
    history: distance of log(1 + total) from the registration's median in
    units of 1.4826 x median absolute deviation."""
    logged = totals.withColumn("__x", F.log1p(F.col("valor_despesas").cast("double")))
    centre = logged.groupBy("registro_ans").agg(F.median("__x").alias("__med"))
    with_centre = logged.join(centre, "registro_ans")
    spread = (with_centre.groupBy("registro_ans")
              .agg(F.median(F.abs(F.col("__x") - F.col("__med"))).alias("__mad")))
    scored = with_centre.join(spread, "registro_ans")
    scale = F.greatest(F.col("__mad") * 1.4826, F.lit(1e-6))
    score = F.abs(F.col("__x") - F.col("__med")) / scale
    return scored.select("registro_ans", "ano", "trimestre", "valor_despesas",
                         F.expm1("__med").alias("typical_value"), score.alias("anomaly_score"),
                         (score > threshold).alias("is_anomaly"))


def cost_clusters(totals: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means peer groups of registrations by the shape of their quarterly
    totals: each registration is a vector over the calendar quarters spanned
    by the data, holding its share of the registration's total in each
    quarter (0 where it reported nothing)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    indexed = totals.withColumn("__q", quarter_index(F.col("ano"), F.col("trimestre")))
    first = indexed.select(F.min("__q")).scalar()
    last = indexed.select(F.max("__q")).scalar()
    per_reg = indexed.groupBy("registro_ans").agg(
        F.sum("valor_despesas").cast("double").alias("total"),
        F.count(F.lit(1)).alias("quarters"),
        F.map_from_entries(F.collect_list(F.struct(
            F.col("__q"), F.col("valor_despesas").cast("double")))).alias("__by_q"))
    gridded = per_reg.withColumn("__grid", F.sequence(first, last))
    shape = F.transform(F.col("__grid"), lambda q: F.coalesce(
        F.element_at(F.col("__by_q"), q) / F.when(F.col("total") > 0, F.col("total")), F.lit(0.0)))
    features = gridded.select("registro_ans", "total", "quarters",
                              array_to_vector(shape).alias("features"))
    # K-means passes over the features once per iteration: materialise them
    # (one small row per registration) instead of recomputing the totals.
    checkpoint_root(totals.sparkSession)
    features = features.checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return (model.transform(features)
            .select("registro_ans", F.col("cluster").cast("int").alias("cluster"), "quarters",
                    F.col("total").alias("valor_total")))
