"""Jobs over what portal crawls downloaded: statistics from each crawl's own
files, an account of every chosen archive, and one set of totals over all crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.amounts import is_negative_number, is_number
from claimlake.functions.links import resolve_url
from claimlake.functions.text import repair_mojibake
from claimlake.operators import enrich, ledger, portal
from claimlake.operators.registry import cnpj_checks
from claimlake.plans import ingestion
from claimlake.plans.consolidation import STATS_SCHEMA, read_back
from claimlake.sources import archives, delimited
from claimlake.sources.stage import write_stage_csv

REGISTRY_FOLDER = "cadastro_operadoras/"


def crawl_registries(pages: DataFrame, files: DataFrame) -> DataFrame:
    """(root_url, file_url) for every crawl root: the first CSV link of the
    crawl's registry page whose file was downloaded; NULL when there is none."""
    roots = pages.where(F.col("url").endswith(portal.ROOT_SUFFIX)).select(
        F.col("url").alias("root_url"),
        F.concat(F.regexp_replace("url", r"[^/]+/\z", ""), F.lit(REGISTRY_FOLDER)).alias("page_url"))
    listed = roots.join(pages.select(F.col("url").alias("page_url"), "html"), "page_url").select(
        F.col("page_url").alias("url"), "html", "root_url")
    csv = (portal.classified_links(listed).where(F.lower("href").endswith(".csv"))
           .select("url", "pos", resolve_url(F.col("url"), F.col("href")).alias("file_url")))
    fetched = csv.join(files.select(F.col("url").alias("file_url")), "file_url", "left_semi")
    first = fetched.groupBy(F.col("url").alias("page_url")).agg(F.min_by("file_url", "pos").alias("file_url"))
    return roots.join(first, "page_url", "left").select("root_url", "file_url")


def crawl_statistics(pages: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Ranked statistics per operator for each crawl, from its newest archives
    and its own registry file.

    Archives that are missing or unreadable, and crawls without a registry
    file, are listed in ``folder``/problems and ``folder``/without_registry; the
    job goes on with the rest.  The statistics are written as UTF-8 CSV with a
    byte-order mark and returned as read back."""
    spark = pages.sparkSession
    landed = ingestion.ingest(pages, files, f"{folder}/landed", f"{folder}/problems")
    crawl_registries(pages, files).write.mode("overwrite").parquet(f"{folder}/registries")
    registries = spark.read.parquet(f"{folder}/registries")
    registries.where(F.col("file_url").isNull()).select("root_url").write.mode("overwrite").parquet(
        f"{folder}/without_registry")
    listed = delimited.registry_rows(files.join(registries.withColumnRenamed("file_url", "url"), "url", "left_semi"))
    valid = cnpj_checks(listed).where("cnpj_valid").select(
        "file_url", "registro_ans", repair_mojibake(F.col("razao_social")).alias("razao_social"), "uf")
    enriched = ingestion.crawl_totals(landed).join(valid.join(registries, "file_url"), ["root_url", "registro_ans"])
    stats = enrich.operator_stats(enriched, within=["root_url"])
    write_stage_csv(stats.orderBy("root_url", "rank"), f"{folder}/statistics", with_bom=True)
    return read_back(spark, f"{folder}/statistics", f"root_url string, {STATS_SCHEMA}")


def archive_reconciliation(pages: DataFrame, files: DataFrame, folder: str,
                           n: int = portal.LATEST_ARCHIVES) -> DataFrame:
    """What became of each crawl's newest ``n`` archives: whether they were
    landed, and how many of their lines the consolidation counts, drops (no
    registration or no readable date) or takes as zero.  Every chosen archive
    has a row, and ``valor_despesas`` adds up to the total of the consolidation."""
    spark = pages.sparkSession
    landed = ingestion.ingest(pages, files, f"{folder}/landed", f"{folder}/problems", n)
    problems = spark.read.parquet(f"{folder}/problems").select("root_url", "archive_url", F.when(
        F.col("problem") == ingestion.NOT_FETCHED, "missing").otherwise("unreadable").alias("problem"))
    lines = ledger.with_year_quarter(ledger.with_amount(
        ingestion.as_statement_lines(landed, ["root_url", "archive_url"])))
    expense = ledger.is_expense_description(F.col("descricao"))
    counted = expense & F.col("reg_ans").isNotNull() & F.col("ano").isNotNull()
    text = F.col("vl_saldo_final")
    accounts = lines.groupBy("root_url", "archive_url").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(expense).alias("expense_lines"),
        F.count_if(expense & ~counted).alias("dropped_lines"),
        F.count_if(counted & (~is_number(text) | is_negative_number(text))).alias("zeroed_lines"),
        F.sum(F.when(counted, F.col("amount"))).alias("valor_despesas"))
    chosen = portal.latest_archives(pages, n).select("root_url", F.col("url").alias("archive_url")).distinct()
    key = ["root_url", "archive_url"]
    joined = chosen.join(problems, key, "left").join(accounts, key, "left")
    status = F.coalesce("problem", F.when(F.col("lines") > 0, "landed"), F.lit("empty"))
    counts = ["lines", "expense_lines", "dropped_lines", "zeroed_lines"]
    return joined.select(*key, status.alias("status"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                         F.coalesce("valor_despesas", F.lit(0)).cast(ledger.TOTAL_TYPE).alias("valor_despesas"))


def merged_crawls(pages: DataFrame, files: DataFrame, problems_path: str) -> DataFrame:
    """Quarterly totals over all readable archives of all crawls, in which a
    newer crawl replaces an older one.  An archive belongs to the crawl whose
    root its URL begins with.  Unreadable archives are written to ``problems_path``."""
    members = archives.expand_archives(files)
    members.where(F.col("error").isNotNull()).select("archive_url", "error").write.mode("overwrite").parquet(
        problems_path)
    parts = F.split("archive_url", portal.ROOT_SUFFIX)
    roots = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(
        F.array_join(F.slice(parts, 1, n), portal.ROOT_SUFFIX), F.lit(portal.ROOT_SUFFIX)))
    rows = delimited.statement_rows(members).where(F.col("archive_url").contains(portal.ROOT_SUFFIX)).select(
        "*", F.explode(roots).alias("root_url"))
    return ingestion.newest_crawl_totals(ingestion.crawl_totals(rows), pages)
