"""One entry point per job: ``name(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the input tables (``ledger_lines``,
``operator_registry``, ``portal_pages``, ``portal_files``, ``api_requests``) as
Parquet.  Jobs that write stage files or tables put them below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators import analytics, enrich, filings, history, ledger, registry, reports, search, service
from claimlake.plans import consolidation, crawls, publishing
from claimlake.session import checkpoint_root, job_folder
from claimlake.sources import  tables


def _stable_run_id(base_dir: str) -> str:
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]


# Statement lines ---------------------------------------------------------------

def keyword_filter_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement lines whose description names claims (EVENTOS or SINISTROS)."""
    return ledger.expense_lines(tables.ledger_lines(spark, base_dir))


def ledger_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's closing balance as the non-negative amount the consolidation counts."""
    return ledger.amounts_report(tables.ledger_lines(spark, base_dir))


def ledger_year_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's calendar year and quarter read from its free-form balance date."""
    return ledger.year_quarter_report(tables.ledger_lines(spark, base_dir))


def quarterly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim totals per registration (as written), year and quarter; no side effects."""
    return ledger.quarterly_totals(tables.ledger_lines(spark, base_dir))


# Registry ----------------------------------------------------------------------

def merge_operator_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per registration id: its latest snapshot."""
    return registry.current_registry(tables.operator_registry(spark, base_dir))


def validate_registry_cnpjs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax-id digits and validity of every current registration."""
    return registry.validated_cnpjs(merge_operator_registry(spark, base_dir))


def invalid_cnpj_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current registrations whose tax id fails, with the first failed rule."""
    return registry.invalid_cnpjs(merge_operator_registry(spark, base_dir))


def clean_operator_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operator names with encoding damage undone and surrounding white space stripped."""
    return registry.cleaned_names(merge_operator_registry(spark, base_dir))


def operators_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the operators table is loaded with (no side effects)."""
    return registry.operators_rows(merge_operator_registry(spark, base_dir))


def conform_operator_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operators rows that break a column limit or the key's uniqueness."""
    return registry.operator_violations(operators_table_rows(spark, base_dir))


def duplicate_cnpj_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax ids shared by several current registrations."""
    return registry.duplicate_cnpjs(merge_operator_registry(spark, base_dir))


def registry_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every registry version of each registration."""
    return registry.version_history(tables.operator_registry(spark, base_dir))


# Enrichment and statistics -----------------------------------------------------------

def enriched_quarterly_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly totals joined to valid current registrations."""
    return enrich.enriched_totals(quarterly_totals(spark, base_dir),
                                  merge_operator_registry(spark, base_dir))


def operator_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, quarterly mean and deviation per operator name and state, ranked
    by total (no side effects)."""
    return enrich.operator_stats(enriched_quarterly_expenses(spark, base_dir))


def operator_expense_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship job: ranked statistics per operator name and state, written as
    a CSV stage with a byte-order mark in rank order, returned as read back."""
    stage = job_folder(spark, "operator_stats_stage", _stable_run_id(base_dir))
    return consolidation.write_operator_stats(enriched_quarterly_expenses(spark, base_dir), stage)


def expense_stats_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the statistics table is loaded with (no side effects)."""
    return enrich.stats_rows(enriched_quarterly_expenses(spark, base_dir))


# Reports -----------------------------------------------------------------------

def top_operators_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five operators with the largest total claim expenses."""
    return reports.top_operators(expense_stats_rows(spark, base_dir))


def top_states_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five states with the largest claim expenses."""
    return reports.top_states(expense_stats_rows(spark, base_dir))


def above_average_volatility_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operators whose deviation exceeds the average deviation."""
    return reports.above_average_volatility(expense_stats_rows(spark, base_dir))


def expense_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall total, mean per operator and the top five operators."""
    return reports.expense_summary(expense_stats_rows(spark, base_dir))


def state_rank_of_operators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each operator's rank within its state by total claim expenses."""
    return reports.state_ranks(expense_stats_rows(spark, base_dir))


# Stage jobs --------------------------------------------------------------------

def consolidate_quarterly_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidation job: quarterly totals written as a CSV stage (replacing
    the previous one) and returned as read back."""
    stage = job_folder(spark, "quarterly_stage", _stable_run_id(base_dir))
    return consolidation.consolidate(tables.ledger_lines(spark, base_dir), stage)


def reload_quarterly_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly stage written by the consolidation, read back with its declared schema."""
    stage = job_folder(spark, "reloaded_quarterly_stage", _stable_run_id(base_dir))
    return consolidation.consolidate(tables.ledger_lines(spark, base_dir), stage)


def quarantine_bad_ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense lines the consolidation zeroes or drops, one row per problem,
    written to a side table while the totals are consolidated as usual."""
    folder = job_folder(spark, "quarantine")
    return consolidation.consolidate_with_quarantine(
        tables.ledger_lines(spark, base_dir), f"{folder}/quarterly_stage", f"{folder}/quarantine")


# Published tables --------------------------------------------------------------

def _publish(load, rows: DataFrame, table_path: str) -> DataFrame:
    """Run a validated load and return the rows offered to the table; a
    rejected load leaves the previous table current and lists its violations
    in a table beside it."""
    try:
        return load(rows, table_path)
    except publishing.LoadRejected as rejected:
        rejected.violations.write.mode("overwrite").parquet(f"{table_path}_violations")
        return rejected.staged


def publish_operators_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the cleaned current registry into the operators table by full refresh."""
    table = job_folder(spark, "operators_table", _stable_run_id(base_dir))
    return _publish(publishing.publish_operators, operators_table_rows(spark, base_dir), table)


def publish_expense_stats_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the operator statistics into the reporting table with ids from 1."""
    rows = enrich.stats_rows(enriched_quarterly_expenses(spark, base_dir))
    table = job_folder(spark, "stats_table", _stable_run_id(base_dir))
    return _publish(publishing.publish_stats, rows, table)


def published_operator_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the operators and statistics tables, setting aside rows that break
    a limit, then list every published operator with its statistics as stored."""
    folder = job_folder(spark, "operator_profiles")
    operators = publishing.publish_operators(operators_table_rows(spark, base_dir), f"{folder}/operators",
                                             f"{folder}/operators_set_aside")
    stats = publishing.publish_stats(expense_stats_rows(spark, base_dir), f"{folder}/statistics",
                                     f"{folder}/statistics_set_aside")
    return publishing.operator_profiles(operators, stats)


# Search service ----------------------------------------------------------------

DEFAULT_SEARCH_TERM = "saÚde"
DEFAULT_LOOKUP_CNPJ = "11987450000136"


def search_operators(spark: SparkSession, base_dir: str, busca: str | None = DEFAULT_SEARCH_TERM
                     ) -> DataFrame:
    """Operators whose name or tax id contains the term (ASCII case folding only)."""
    return search.search(operators_table_rows(spark, base_dir), busca)


def search_count(spark: SparkSession, base_dir: str, busca: str | None = DEFAULT_SEARCH_TERM
                 ) -> DataFrame:
    """Number of operators matching the term, regardless of paging."""
    return search.search_count(operators_table_rows(spark, base_dir), busca)


def operator_page(spark: SparkSession, base_dir: str, page: int = 2, page_limit: int = 10,
                  busca: str | None = None) -> DataFrame:
    """One page of search results ordered by name, with match and page counts."""
    return search.page(operators_table_rows(spark, base_dir), page, page_limit, busca)


def lookup_operator_by_cnpj(spark: SparkSession, base_dir: str,
                            cnpj: str = DEFAULT_LOOKUP_CNPJ) -> DataFrame:
    """The operator registered under an exact tax id text (smallest id wins)."""
    return search.lookup_by_cnpj(operators_table_rows(spark, base_dir), cnpj)


def batch_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, match count and page size of every logged search request."""
    return search.batch_search(operators_table_rows(spark, base_dir),
                               tables.api_requests(spark, base_dir))


def batch_page_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact page rows every valid logged search request receives."""
    return search.batch_pages(operators_table_rows(spark, base_dir),
                              tables.api_requests(spark, base_dir))


def batch_cnpj_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged tax-id lookup with the registration it resolves to."""
    return search.batch_lookups(operators_table_rows(spark, base_dir),
                                tables.api_requests(spark, base_dir))


def request_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged requests whose paging parameters the service rejects."""
    return search.invalid_paging(tables.api_requests(spark, base_dir))


def approx_top_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent search terms of the request log."""
    return search.approx_top_terms(tables.api_requests(spark, base_dir))


# Statement-line quality --------------------------------------------------------

def duplicate_ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement lines delivered more than once with identical content."""
    return ledger.duplicate_lines(tables.ledger_lines(spark, base_dir))


def ledger_amount_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statement file, counts of usable, negative, missing and unreadable balances."""
    return ledger.amount_quality(tables.ledger_lines(spark, base_dir))


def late_statement_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense lines received more than 90 days after their quarter ended."""
    return ledger.late_lines(tables.ledger_lines(spark, base_dir))


def expense_by_account_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim expenses per account code and quarter."""
    return ledger.totals_by_account_code(tables.ledger_lines(spark, base_dir))


def audit_sample_ledger_lines(spark: SparkSession, base_dir: str, k: int = 5,
                              seed: int = 17) -> DataFrame:
    """A seeded uniform random sample of up to k expense lines per registration."""
    return ledger.audit_sample(tables.ledger_lines(spark, base_dir), k, seed)


def corrected_quarterly_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly totals without repeated deliveries, unread separators, double-counted
    subtotals and split ids, with what each correction moves."""
    return filings.corrected_totals(tables.ledger_lines(spark, base_dir))


def filing_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registration and filing period: lines that first arrived late, and lines sent again."""
    return filings.punctuality(tables.ledger_lines(spark, base_dir))


def late_claim_reserve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected final claim total of each quarter, from how earlier quarters grew."""
    return filings.late_claim_reserve(tables.ledger_lines(spark, base_dir))


def refresh_impact_report(spark: SparkSession, base_dir: str,
                          cutoff: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Operators that appear, vanish or change in the statistics through what arrived from ``cutoff`` on."""
    return history.refresh_impact(tables.ledger_lines(spark, base_dir), tables.operator_registry(spark, base_dir),
                                  cutoff)


# Analyses ------------------------------------------------------------------------

def quarter_over_quarter_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each quarterly total against the preceding calendar quarter."""
    return analytics.quarter_over_quarter(quarterly_totals(spark, base_dir))


def cumulative_operator_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total per registration across its quarters in time order."""
    return analytics.cumulative(quarterly_totals(spark, base_dir))


def operator_quarter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarters reported, first and last quarter and gaps per registration."""
    return analytics.coverage(quarterly_totals(spark, base_dir))


def approx_distinct_operators_per_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct registrations with claim lines per quarter."""
    return analytics.approx_operators_per_quarter(tables.ledger_lines(spark, base_dir))


def approx_expense_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of quarterly totals per quarter."""
    return analytics.approx_quantiles(quarterly_totals(spark, base_dir))


def quarterly_expense_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim expenses per state and quarter over registrations with a valid tax id."""
    return analytics.by_state_and_quarter(enriched_quarterly_expenses(spark, base_dir))


def cnpj_root_group_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim expenses per company group (first eight tax-id digits)."""
    enriched = enrich.enriched_totals(quarterly_totals(spark, base_dir),
                                      merge_operator_registry(spark, base_dir),
                                      extra=["cnpj_digits"])
    return analytics.by_cnpj_root(enriched)


def modality_expense_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim expenses per operator category and each category's share."""
    enriched = enrich.enriched_totals(quarterly_totals(spark, base_dir),
                                      merge_operator_registry(spark, base_dir),
                                      extra=["modalidade"])
    return analytics.modality_share(enriched)


def orphan_ledger_operators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations with claim totals that no registry record matches."""
    return analytics.orphans(quarterly_totals(spark, base_dir),
                             tables.operator_registry(spark, base_dir))


def operators_without_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current registrations with no claim-expense total at all."""
    return analytics.without_expenses(merge_operator_registry(spark, base_dir),
                                      quarterly_totals(spark, base_dir))


def state_expense_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How later registry changes move past claim expenses between states: each
    quarter by the registry of its time and by today's."""
    return history.state_restatement(quarterly_totals(spark, base_dir), tables.operator_registry(spark, base_dir))


def company_expense_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim expenses per company tax id and quarter, under the company's newest legal name."""
    current = merge_operator_registry(spark, base_dir)
    enriched = enrich.enriched_totals(quarterly_totals(spark, base_dir), current, extra=["cnpj_digits"])
    return history.company_history(enriched, current)


def stage_row_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage of the flagship job.  Line-level stages are
    counted in one pass over the statement lines; later stages from the
    quarterly totals, which are materialised once."""
    lines = tables.ledger_lines(spark, base_dir)
    current = merge_operator_registry(spark, base_dir)
    line_counts = ledger.line_stage_counts(lines)
    checkpoint_root(spark)
    totals = ledger.quarterly_totals(lines).checkpoint()
    joined = totals.join(current, totals["registro_ans"] == current["registro_operadora"])
    enriched = enrich.enriched_totals(totals, current)
    grouped = enriched.where(F.col("razao_social").isNotNull() & F.col("uf").isNotNull())
    stats = enrich.operator_stats_raw(enriched)
    return line_counts.unionByName(analytics.stage_counts([
        ("quarterly_totals", totals), ("joined", joined), ("valid_cnpj", enriched),
        ("grouped_input", grouped), ("stats", stats)]))


# Portal ------------------------------------------------------------------------


def crawl_expense_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked statistics per operator for each portal crawl, from its newest
    archives and its own registry file alone."""
    return crawls.crawl_statistics(tables.portal_pages(spark, base_dir), tables.portal_files(spark, base_dir),
                                   job_folder(spark, "crawl_statistics"))


def landed_archive_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chosen archive: whether it was landed, and how many of its lines are
    counted, dropped or taken as zero."""
    return crawls.archive_reconciliation(tables.portal_pages(spark, base_dir), tables.portal_files(spark, base_dir),
                                         job_folder(spark, "archive_reconciliation"))


def merged_crawl_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly totals over all crawls' archives, a newer crawl replacing an older one."""
    return crawls.merged_crawls(tables.portal_pages(spark, base_dir), tables.portal_files(spark, base_dir),
                                f"{job_folder(spark, 'merged_crawls')}/problems")


def search_latency_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response time percentiles and server errors of the search service per route and day."""
    return service.latency_by_route(tables.api_requests(spark, base_dir),
                                    tables.read_table(spark, base_dir, "api_responses"))


# Incremental and streaming jobs --------------------------------------------------
# A job that is given the ``run_id`` of an earlier call goes on where that one stopped.

def incremental_ledger_ingest(spark: SparkSession, base_dir: str,
                              run_id: str | None = None) -> DataFrame:
    """Quarterly totals kept current by resumable batches of newly arrived lines."""
    from claimlake.streaming.incremental import incremental_ingest
    return incremental_ingest(tables.ledger_lines(spark, base_dir),
                              job_folder(spark, "incremental_ledger_ingest", run_id))


# Registry graph and models ------------------------------------------------------

def operator_name_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations grouped transitively by shared valid tax-id root or cleaned name."""
    from claimlake.operators.groups import name_groups
    from claimlake.session import checkpoint_root
    checkpoint_root(spark)
    return name_groups(merge_operator_registry(spark, base_dir))


def forecast_next_quarter_expense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-quarter (2025 Q4) forecast per registration from its history up to 2025 Q3."""
    from claimlake.operators.models import forecast_next_quarter
    return forecast_next_quarter(quarterly_totals(spark, base_dir))


def expense_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust anomaly score of every registration-quarter against its own history,
    with the registration's current name and state."""
    from claimlake.operators.models import anomaly_scores
    scores = anomaly_scores(quarterly_totals(spark, base_dir))
    names = merge_operator_registry(spark, base_dir).select(
        F.col("registro_operadora").alias("registro_ans"), "razao_social", "uf")
    return scores.join(names, "registro_ans", "left")


def operator_cost_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peer groups of registrations by the quarterly shape of their claim expenses."""
    from claimlake.operators.models import cost_clusters
    clusters = cost_clusters(quarterly_totals(spark, base_dir))
    names = merge_operator_registry(spark, base_dir).select(
        F.col("registro_operadora").alias("registro_ans"), "razao_social", "uf")
    return clusters.join(names, "registro_ans", "left")


def full_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry point: ingestion, consolidation, enrichment and publishing end to end."""
    from claimlake.plans.refresh import full_refresh
    return full_refresh(tables.portal_pages(spark, base_dir), tables.portal_files(spark, base_dir),
                        tables.operator_registry(spark, base_dir),
                        tables.ledger_lines(spark, base_dir),
                        job_folder(spark, "full_refresh"))


# Further analyses ----------------------------------------------------------------

def state_market_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and quarter: operators, claim total, top operator's share and HHI."""
    return analytics.market_concentration(enriched_quarterly_expenses(spark, base_dir))


def zero_result_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged search terms that found no operator, with request counts."""
    return search.zero_result_terms(operators_table_rows(spark, base_dir),
                                    tables.api_requests(spark, base_dir))


def registry_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each new registry version with the fields it changed."""
    return registry.change_log(tables.operator_registry(spark, base_dir))


def expense_year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quarterly total against the same quarter of the previous year."""
    return analytics.year_over_year(quarterly_totals(spark, base_dir))


def operator_group_expense_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim totals per group of related registrations (shared tax-id root or name) and quarter."""
    from claimlake.operators.groups import name_groups
    checkpoint_root(spark)
    current = merge_operator_registry(spark, base_dir)
    return analytics.group_totals(
        enrich.enriched_totals(quarterly_totals(spark, base_dir), current), name_groups(current))
