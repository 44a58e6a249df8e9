"""Operator search: substring LIKE matching with ASCII-only case folding, paging,
and whole request logs answered at once.

Matching folds only the letters A-Z, so ``saúde`` does not find ``SAÚDE`` but
``saÚde`` does.  In a term, ``%`` and ``_`` are wildcards and a backslash makes
the next character literal.

Answering many logged requests never pairs every term with every operator.
Each distinct term is reduced to one short literal gram (up to three
characters of its longest literal run); operators are indexed by every
distinct gram of their folded name and tax id, and only operators sharing the
term's gram are checked with LIKE.  Pages are taken by exploding each request
into its page positions and joining on (term, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.text import ascii_lower, strip_text
from claimlake.operators.ranking import with_row_number

SEARCH_ROUTE = "/api/operadoras"
LOOKUP_ROUTE = "/api/operadoras/{cnpj}"
DEFAULT_PAGE = 1
DEFAULT_LIMIT = 10
MAX_LIMIT = 100
GRAM = 3
# Rows before a page from which on all matches are numbered across tasks, so
# that no task has to keep everything that comes before the page.
DEEP_PAGE = 1_000_000


def like_body(term: Column) -> Column:
    """The folded term as the inside of a LIKE pattern with ``\\`` as escape.

    A backslash before an ordinary character is dropped (it only made that
    character literal); ``\\%``, ``\\_`` and ``\\\\`` stay escapes; a lone
    trailing backslash becomes a literal backslash."""
    folded = ascii_lower(term)
    escapes = F.regexp_replace(folded, r"\\([^%_\\])|(\\[%_\\])", "$1$2")
    return F.regexp_replace(escapes, r"(?s)^((?:[^\\]|\\.)*+)\\\z", r"$1\\\\")


def like_pattern(term: Column) -> Column:
    return F.concat(F.lit("%"), like_body(term), F.lit("%"))


def _matches(field: Column, pattern: Column) -> Column:
    return F.coalesce(F.like(ascii_lower(field), pattern), F.lit(False))


def row_matches(pattern: Column) -> Column:
    return _matches(F.col("razao_social"), pattern) | _matches(F.col("cnpj"), pattern)


def search(operators: DataFrame, busca: str | None) -> DataFrame:
    """Operators rows whose name or tax id contains ``busca``; all rows when it
    is NULL or empty."""
    rows = operators.select("registro_ans", "cnpj", "razao_social", "uf")
    if busca is None or busca == "":
        return rows
    return rows.where(row_matches(like_pattern(F.lit(busca))))


def search_count(operators: DataFrame, busca: str | None) -> DataFrame:
    return search(operators, busca).agg(F.count(F.lit(1)).alias("total"))


def page_order() -> list[Column]:
    """Name ascending in code-point order with NULL names last, then id."""
    return [F.col("razao_social").asc_nulls_last(), F.col("registro_ans").asc_nulls_last()]


def page(operators: DataFrame, page_number: int = 2, limit: int = DEFAULT_LIMIT,
         busca: str | None = None) -> DataFrame:
    """One page of matches ordered by name (NULLs last) then id, with the
    match count and page count; no rows for an invalid request or a page past
    the end."""
    schema = ("position bigint, registro_ans string, cnpj string, razao_social string, "
              "uf string, total_matches bigint, total_pages bigint")
    if page_number < 1 or not (1 <= limit <= MAX_LIMIT):
        return operators.sparkSession.createDataFrame([], schema)
    matches = search(operators, busca)
    total = matches.select(F.count(F.lit(1))).scalar()
    before = (page_number - 1) * limit
    if before > DEEP_PAGE:
        numbered = with_row_number(matches, page_order(), "position").where(
            F.col("position").between(before + 1, before + limit))
    else:
        # Each task keeps its first rows only; the page itself is at most MAX_LIMIT rows.
        found = matches.orderBy(*page_order()).offset(before).limit(limit)
        numbered = found.withColumn("position", F.lit(before).cast("long") + F.row_number().over(
            Window.orderBy(*page_order())))
    return (numbered
            .select("position", "registro_ans", "cnpj", "razao_social", "uf",
                    total.alias("total_matches"),
                    F.ceil(total / F.lit(limit)).cast("long").alias("total_pages")))


def lookup_by_cnpj(operators: DataFrame, cnpj: str) -> DataFrame:
    """The operator with the smallest id among rows whose tax id equals ``cnpj`` exactly."""
    hits = operators.where(F.col("cnpj") == F.lit(cnpj))
    return (hits.groupBy().agg(F.min_by(F.struct("registro_ans", "cnpj", "razao_social", "uf"),
                                        F.col("registro_ans")).alias("hit"))
            .where(F.col("hit").isNotNull()).select("hit.*"))


# Logged requests ---------------------------------------------------------------

def _term_key(busca: Column) -> Column:
    """Requests with a NULL or empty term all share the key '' (match everything)."""
    return F.coalesce(busca, F.lit(""))


def search_requests(requests: DataFrame) -> DataFrame:
    """Search requests with their effective page and limit and status."""
    eff_page = F.coalesce(F.col("page"), F.lit(DEFAULT_PAGE))
    eff_limit = F.coalesce(F.col("page_limit"), F.lit(DEFAULT_LIMIT))
    invalid = (eff_page < 1) | (eff_limit < 1) | (eff_limit > MAX_LIMIT)
    return (requests.where(F.col("route") == SEARCH_ROUTE)
            .select("request_id", "busca", _term_key(F.col("busca")).alias("term"),
                    eff_page.alias("eff_page"), eff_limit.alias("eff_limit"),
                    F.when(invalid, F.lit("invalid")).otherwise(F.lit("ok")).alias("status")))


def _grams(text: Column) -> Column:
    """Every distinct substring of length 1 to GRAM of ``text``."""
    def take(size: int):
        return lambda start: text.substr(start, F.lit(size))

    n = F.length(text)
    parts = []
    for size in range(1, GRAM + 1):
        starts = F.when(n >= size, F.sequence(F.lit(1), n - size + 1)).otherwise(
            F.array().cast("array<int>"))
        parts.append(F.transform(starts, take(size)))
    return F.flatten(F.array(*parts))


def _folded(operators: DataFrame) -> DataFrame:
    """Operators rows with ASCII-folded name and tax id, computed once."""
    return operators.select("registro_ans", "cnpj", "razao_social", "uf",
                            ascii_lower(F.col("razao_social")).alias("__fname"),
                            ascii_lower(F.col("cnpj")).alias("__fcnpj"))


def gram_index(folded: DataFrame) -> DataFrame:
    """(gram, registro_ans) for every gram of the folded name and tax id, plus
    the empty gram for every operator (candidates of wildcard-only terms)."""
    name = F.coalesce(F.col("__fname"), F.lit(""))
    cnpj = F.coalesce(F.col("__fcnpj"), F.lit(""))
    grams = F.array_distinct(F.concat(F.array(F.lit("")), _grams(name), _grams(cnpj)))
    return folded.select("registro_ans", F.explode(grams).alias("gram"))


def literal_runs(term: Column) -> Column:
    """The literal (wildcard-free, unescaped) runs of the folded term."""
    runs = F.regexp_extract_all(like_body(term), F.lit(r"(?s)((?:\\.|[^%_\\])++)"), 1)
    return F.transform(runs, lambda r: F.regexp_replace(r, r"\\(.)", "$1"))


def term_grams(term: Column) -> Column:
    """Grams every match of the term must contain: each run's substrings of
    length min(GRAM, run length); the empty gram when the term is only wildcards."""
    def pieces(run):
        size = F.least(F.length(run), F.lit(GRAM))
        starts = F.sequence(F.lit(1), F.length(run) - size + 1)
        return F.transform(starts, lambda i: run.substr(i, size))
    grams = F.array_distinct(F.flatten(F.transform(literal_runs(term), pieces)))
    return F.when(F.size(grams) > 0, grams).otherwise(F.array(F.lit("")))


def _has_wildcard(term: Column) -> Column:
    """True when the term has an unescaped % or _ (so LIKE is needed)."""
    return like_body(term).rlike(r"(?s)^(?:[^\\%_]|\\.)*+[%_]")


def term_matches(operators: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, operator row) for each distinct term and every operator it
    matches.  The key '' matches every operator.

    Each term is looked up by its rarest required gram (gram frequencies come
    from the index itself; a gram no operator has means no match), and the
    candidates are verified with a substring test, or LIKE when the term has
    wildcards."""
    folded = _folded(operators)
    specific = terms.where(F.col("term") != "").select(
        "term", like_pattern(F.col("term")).alias("pattern"),
        _has_wildcard(F.col("term")).alias("__wild"),
        F.concat_ws("", literal_runs(F.col("term"))).alias("__literal"),
        F.explode(term_grams(F.col("term"))).alias("gram"))
    # Only grams some term requires are kept in the index; the filter runs
    # right after the grams are generated, before any shuffle of the index.
    needed = specific.select("gram").distinct()
    index = gram_index(folded).join(needed, "gram", "left_semi")
    frequency = index.groupBy("gram").agg(F.count(F.lit(1)).alias("__freq"))
    rated = specific.join(frequency, "gram", "left").withColumn(
        "__freq", F.coalesce(F.col("__freq"), F.lit(0)))
    chosen = rated.groupBy("term", "pattern", "__wild", "__literal").agg(
        F.min_by("gram", F.struct("__freq", "gram")).alias("gram"))
    candidates = chosen.join(index, "gram").join(folded, "registro_ans")
    exact = (F.coalesce(F.col("__fname").contains(F.col("__literal")), F.lit(False))
             | F.coalesce(F.col("__fcnpj").contains(F.col("__literal")), F.lit(False)))
    wild = (F.coalesce(F.like(F.col("__fname"), F.col("pattern")), F.lit(False))
            | F.coalesce(F.like(F.col("__fcnpj"), F.col("pattern")), F.lit(False)))
    verified = (candidates.where(F.when(F.col("__wild"), wild).otherwise(exact))
                .select("term", "registro_ans", "cnpj", "razao_social", "uf"))
    everything = operators.select(F.lit("").alias("term"), "registro_ans", "cnpj",
                                  "razao_social", "uf")
    return verified.unionByName(everything)


def batch_search(operators: DataFrame, requests: DataFrame) -> DataFrame:
    """Status, match count and rows on the page for every logged search request."""
    reqs = search_requests(requests)
    terms = reqs.where(F.col("status") == "ok").select("term").distinct()
    counts = (term_matches(operators, terms).groupBy("term")
              .agg(F.count(F.lit(1)).alias("total_matches")))
    answered = reqs.join(counts, "term", "left")
    ok = F.col("status") == "ok"
    total = F.coalesce(F.col("total_matches"), F.lit(0)).cast("long")
    remaining = total - (F.col("eff_page") - 1).cast("long") * F.col("eff_limit")
    returned = F.greatest(F.lit(0).cast("long"), F.least(F.col("eff_limit").cast("long"), remaining))
    return answered.select("request_id", "status",
                           F.when(ok, total).alias("total_matches"),
                           F.when(ok, returned).alias("returned_rows"))


def batch_pages(operators: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, position, registro_ans) of every row each valid logged
    search request receives.  Each request is expanded only into the
    positions it actually receives (its page, cut at the term's match count)
    and joined to the numbered matches on (term, position)."""
    reqs = search_requests(requests).where(F.col("status") == "ok")
    terms = reqs.select("term").distinct()
    matches = term_matches(operators, terms)
    counts = matches.groupBy("term").agg(F.count(F.lit(1)).alias("__total"))
    numbered = with_row_number(matches, page_order(), "position", partition_by=["term"])
    first = (F.col("eff_page") - 1).cast("long") * F.col("eff_limit") + 1
    last = F.least(first + F.col("eff_limit") - 1, F.col("__total"))
    wanted = (reqs.join(counts, "term").where(first <= F.col("__total"))
              .select("request_id", "term", F.explode(F.sequence(first, last)).alias("position")))
    return (wanted.join(numbered.select("term", "position", "registro_ans"),
                        ["term", "position"])
            .select("request_id", "position", "registro_ans"))


def batch_lookups(operators: DataFrame, requests: DataFrame) -> DataFrame:
    """Every logged tax-id lookup with the id it resolves to (smallest id among
    exact tax-id matches), NULL when none."""
    lookups = requests.where(F.col("route") == LOOKUP_ROUTE).select("request_id", "cnpj")
    best = (operators.where(F.col("cnpj").isNotNull()).groupBy("cnpj")
            .agg(F.min("registro_ans").alias("registro_ans")))
    return lookups.join(best, "cnpj", "left").select("request_id", "registro_ans")


def invalid_paging(requests: DataFrame) -> DataFrame:
    """Requests whose page or page size the service would reject; one row per problem."""
    page_bad = requests.where(F.col("page").isNotNull() & (F.col("page") < 1)).select(
        "request_id", "route", F.lit("page_out_of_range").alias("problem"),
        F.col("page").alias("value"))
    limit_bad = requests.where(F.col("page_limit").isNotNull()
                               & ((F.col("page_limit") < 1) | (F.col("page_limit") > MAX_LIMIT))
                               ).select("request_id", "route",
                                        F.lit("limit_out_of_range").alias("problem"),
                                        F.col("page_limit").alias("value"))
    return page_bad.unionByName(limit_bad)


def approx_top_terms(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent search terms (trimmed, Unicode lower-cased).  The
    counts come from one partial-aggregated group-by, so they are exact; only
    the order of equal counts is arbitrary."""
    terms = (requests.where(F.col("route") == SEARCH_ROUTE)
             .select(F.lower(strip_text(F.col("busca"))).alias("term"))
             .where(F.col("term").isNotNull() & (F.col("term") != "")))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("term").asc()).limit(k)


# Reference SQL (DuckDB dialect) for the request-log jobs that need no name repair.

INVALID_PAGING_SQL = """
SELECT request_id, route, 'page_out_of_range' AS problem, page AS value
FROM api_requests WHERE page IS NOT NULL AND page < 1
UNION ALL
SELECT request_id, route, 'limit_out_of_range' AS problem, page_limit AS value
FROM api_requests WHERE page_limit IS NOT NULL AND (page_limit < 1 OR page_limit > 100)
"""

BATCH_LOOKUPS_SQL = """
WITH current AS (
  SELECT * FROM operator_registry
  QUALIFY row_number() OVER (PARTITION BY registro_operadora ORDER BY snapshot_at DESC) = 1),
best AS (SELECT cnpj, min(registro_operadora) AS registro_ans FROM current
         WHERE cnpj IS NOT NULL GROUP BY cnpj)
SELECT r.request_id, b.registro_ans
FROM api_requests r LEFT JOIN best b ON r.cnpj = b.cnpj
WHERE r.route = '/api/operadoras/{cnpj}'
"""


def zero_result_terms(operators: DataFrame, requests: DataFrame) -> DataFrame:
    """Search terms of valid logged requests that matched no operator, with
    how often and when they were asked: candidates for synonyms or fixes."""
    answered = batch_search(operators, requests)
    zero = answered.where((F.col("status") == "ok") & (F.col("total_matches") == 0))
    logged = requests.select("request_id", "busca", "requested_at")
    return (zero.join(logged, "request_id")
            .groupBy("busca").agg(F.count(F.lit(1)).alias("requests"),
                                  F.min("requested_at").alias("first_requested_at"),
                                  F.max("requested_at").alias("last_requested_at")))
