"""The end-to-end refresh: portal crawl to the two reporting tables.

1. Ingestion: the newest three archives of every crawl root are unpacked and
   their statement lines landed as a table (problems go to a side table).
2. Consolidation: quarterly totals of the landed lines (a newer crawl replaces
   an older one) and of the lake's statement lines are written as CSV stages,
   then combined: where the portal has a total for a registration and quarter,
   it replaces the lake's, because it is the filing as the regulator publishes
   it.  The two are never added, as the same filing reaches the lake both ways.
3. Enrichment: the combined totals are joined to the current registry and
   filtered to valid tax ids; per-operator statistics are written as a CSV stage.
4. Publishing: the operators table and the statistics table are replaced; rows
   that break a limit are set aside.  The operator profiles are then read from
   these two tables.

The result is one row per step with its outcome, row count and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators import enrich, registry
from claimlake.plans import consolidation, ingestion, publishing

SUMMARY_SCHEMA = "step string, outcome string, rows bigint, location string"


def combined_totals(portal_totals: DataFrame, lake_totals: DataFrame) -> DataFrame:
    """One total per registration and quarter: the portal's where it has one, else the lake's."""
    keys = ["registro_ans", "ano", "trimestre"]
    both = portal_totals.withColumnRenamed("valor_despesas", "published").join(lake_totals, keys, "full")
    return both.select(*keys, F.coalesce("published", "valor_despesas").alias("valor_despesas"))


def full_refresh(pages: DataFrame, files: DataFrame, snapshots: DataFrame, lines: DataFrame,
                 folder: str) -> DataFrame:
    spark = pages.sparkSession
    summary = []

    landed = ingestion.ingest(pages, files, f"{folder}/landed", f"{folder}/ingest_problems")
    problems = spark.read.parquet(f"{folder}/ingest_problems").count()
    summary.append(("ingest_statement_archives", f"{problems} archive problems",
                    landed.count(), f"{folder}/landed"))

    newest = ingestion.newest_crawl_totals(ingestion.crawl_totals(landed), pages)
    landed_totals = consolidation.write_totals(newest, f"{folder}/landed_quarterly_stage")
    summary.append(("consolidate_landed_archives", "written", landed_totals.count(),
                    f"{folder}/landed_quarterly_stage"))

    lake_totals = consolidation.consolidate(lines, f"{folder}/quarterly_stage")
    summary.append(("consolidate_quarterly_expenses", "written", lake_totals.count(),
                    f"{folder}/quarterly_stage"))

    totals = consolidation.write_totals(combined_totals(landed_totals, lake_totals), f"{folder}/combined_stage")
    summary.append(("combine_quarterly_expenses", "written", totals.count(), f"{folder}/combined_stage"))

    current = registry.current_registry(snapshots)
    enriched = enrich.enriched_totals(totals, current)
    stats = consolidation.write_operator_stats(enriched, f"{folder}/stats_stage")
    summary.append(("operator_expense_stats", "written", stats.count(), f"{folder}/stats_stage"))

    operators, statistics = f"{folder}/operators", f"{folder}/despesas_estatisticas"
    for step, load, rows, table in [
            ("publish_operators_table", publishing.publish_operators, registry.operators_rows(current), operators),
            ("publish_expense_stats_table", publishing.publish_stats, enrich.stats_rows(enriched), statistics)]:
        loaded = load(rows, table, f"{table}_set_aside")
        aside = spark.read.parquet(f"{table}_set_aside").count()
        summary.append((step, f"loaded, {aside} rows set aside", loaded.count(), table))

    profiles = publishing.operator_profiles(publishing.read_published(spark, operators),
                                            publishing.read_published(spark, statistics))
    profiles.write.mode("overwrite").parquet(f"{folder}/profiles")
    summary.append(("published_operator_profiles", "written", spark.read.parquet(f"{folder}/profiles").count(),
                    f"{folder}/profiles"))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
