"""Registry operators: current records, tax-id checks, name repair and the operators rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.cnpj import (FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS, cnpj_digits, cnpj_invalid_reason,
                                      is_valid_cnpj)
from claimlake.functions.text import repair_mojibake, strip_text
from claimlake.operators.ranking import with_next, with_previous

# Column limits of the published operators table.
OPERATOR_LIMITS = {"registro_ans": 20, "cnpj": 14, "razao_social": 255, "uf": 2}


def current_registry(snapshots: DataFrame, key: str = "registro_operadora",
                     version: str = "snapshot_at") -> DataFrame:
    """One row per registration id (compared exactly): its latest snapshot.

    Rows with the same id and snapshot time are exact copies, so "latest"
    is well defined and the result does not depend on the order or batching
    of the snapshots.  ``row_number() = 1`` is planned with a map-side group
    limit, so each task ships at most one row per id to the shuffle, and only
    the columns used downstream are read.
    """
    latest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (snapshots.withColumn("__latest", F.row_number().over(latest_first))
            .where(F.col("__latest") == 1).drop("__latest"))


def cnpj_checks(registry: DataFrame) -> DataFrame:
    """Registry rows with ``cnpj_digits`` and ``cnpj_valid`` added."""
    return (registry.withColumn("cnpj_digits", cnpj_digits(F.col("cnpj")))
            .withColumn("cnpj_valid", is_valid_cnpj(F.col("cnpj_digits"))))


def validated_cnpjs(current: DataFrame) -> DataFrame:
    return cnpj_checks(current).select("registro_operadora", "cnpj", "cnpj_digits", "cnpj_valid")


def invalid_cnpjs(current: DataFrame) -> DataFrame:
    checked = cnpj_checks(current).where(~F.col("cnpj_valid"))
    return checked.select("registro_operadora", "cnpj",
                          cnpj_invalid_reason(F.col("cnpj"), F.col("cnpj_digits")).alias("reason"))


def cleaned_names(current: DataFrame) -> DataFrame:
    repaired = current.withColumn("repaired", repair_mojibake(F.col("razao_social")))
    return repaired.select("registro_operadora", "razao_social", "repaired",
                           strip_text(F.col("repaired")).alias("cleaned"))


def operators_rows(current: DataFrame) -> DataFrame:
    """Rows of the operators table: id, tax id as written, cleaned name, state."""
    return current.select(
        F.col("registro_operadora").alias("registro_ans"),
        "cnpj",
        strip_text(repair_mojibake(F.col("razao_social"))).alias("razao_social"),
        "uf")


def broken_limits(rules: list[tuple[str, Column, str]]) -> Column:
    """Array column of ``{rule, value}`` for every rule (name, condition that
    breaks it, column at fault) that a row breaks; empty for a sound row."""
    found = F.array(*[F.when(broken, F.struct(F.lit(name).alias("rule"), F.col(column).cast("string").alias("value")))
                      for name, broken, column in rules])
    return F.filter(found, lambda rule: rule.isNotNull())


def mark_operators(rows: DataFrame) -> DataFrame:
    """Operators rows with ``broken``: the column limits and key rules that each
    breaks.  Lengths count characters; every row of a repeated key breaks
    ``key_duplicate``."""
    # Occurrences per key from a partial-aggregated count, joined back: a key
    # repeated in a large share of the rows is never gathered in one task.
    counts = (rows.groupBy(F.col("registro_ans").alias("__key"))
              .agg(F.count(F.lit(1)).alias("__occurrences")))
    keyed = rows.join(counts, F.col("registro_ans").eqNullSafe(F.col("__key")), "left")
    key = F.col("registro_ans")
    too_long = [(f"{name}_too_long", F.length(column) > OPERATOR_LIMITS[column], column)
                for name, column in [("key", "registro_ans"), ("cnpj", "cnpj"), ("name", "razao_social"), ("uf", "uf")]]
    return keyed.select(*rows.columns, broken_limits([
        ("key_null", key.isNull(), "registro_ans"),
        ("key_duplicate", key.isNotNull() & (F.col("__occurrences") > 1), "registro_ans"),
        *too_long]).alias("broken"))


def operator_violations(rows: DataFrame) -> DataFrame:
    """Every operators row that breaks a column limit or key uniqueness; one
    row per (row, broken rule)."""
    return mark_operators(rows).select("registro_ans", F.inline("broken"))


def duplicate_cnpjs(current: DataFrame) -> DataFrame:
    """Tax ids (as digits) shared by two or more current registrations."""
    return (cnpj_checks(current).where(F.col("cnpj_digits").isNotNull())
            .groupBy("cnpj_digits")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.sort_array(F.collect_list("registro_operadora")).alias("ids"))
            .where(F.col("registrations") >= 2))


def version_history(snapshots: DataFrame) -> DataFrame:
    """Validity interval of every distinct registry version of an id: from its
    snapshot time to the next later snapshot of the same id."""
    versions = snapshots.dropDuplicates(["registro_operadora", "snapshot_at"])
    linked = with_next(versions, "registro_operadora", [F.col("snapshot_at").asc()],
                       ["snapshot_at"])
    return linked.select("registro_operadora", F.col("snapshot_at").alias("valid_from"),
                         F.col("next_snapshot_at").alias("valid_to"),
                         F.col("next_snapshot_at").isNull().alias("is_current"),
                         "cnpj", "razao_social", "uf")



# Reference SQL (DuckDB dialect) stating what the registry jobs return.

CURRENT_REGISTRY_SQL = """
SELECT * FROM operator_registry
QUALIFY row_number() OVER (PARTITION BY registro_operadora ORDER BY snapshot_at DESC) = 1
"""


def _sql_check_digit(weights: list[int]) -> str:
    terms = " + ".join(f"(ascii(substr(d, {i + 1}, 1)) - 48) * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({terms}) % 11 < 2 THEN 0 ELSE 11 - ({terms}) % 11 END)"


def _checked_sql(records_sql: str) -> str:
    return f"""
SELECT registro_operadora, snapshot_at, uf, cnpj, d AS cnpj_digits,
       length(d) = 14 AS ok_length,
       NOT regexp_full_match(coalesce(d, ''), '0{{14}}|1{{14}}|2{{14}}|3{{14}}|4{{14}}|5{{14}}|6{{14}}|7{{14}}|8{{14}}|9{{14}}') AS ok_repeat,
       length(d) = 14 AND ascii(substr(d, 13, 1)) - 48 = {_sql_check_digit(FIRST_CHECK_WEIGHTS)} AS ok_13,
       length(d) = 14 AND ascii(substr(d, 14, 1)) - 48 = {_sql_check_digit(SECOND_CHECK_WEIGHTS)} AS ok_14
FROM (SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS d FROM ({records_sql}) AS cur) AS r
"""


_CHECKED = _checked_sql(CURRENT_REGISTRY_SQL)
# Every registry record, not only the current ones, with the validity of its tax id.
CHECKED_RECORDS_SQL = f"""
SELECT registro_operadora, snapshot_at, uf, coalesce(ok_length AND ok_repeat AND ok_13 AND ok_14, false) AS cnpj_valid
FROM ({_checked_sql("SELECT * FROM operator_registry")}) AS c
"""

VALIDATED_CNPJS_SQL = f"""
SELECT registro_operadora, cnpj, cnpj_digits,
       coalesce(ok_length AND ok_repeat AND ok_13 AND ok_14, false) AS cnpj_valid
FROM ({_CHECKED}) AS c
"""

INVALID_CNPJS_SQL = f"""
SELECT registro_operadora, cnpj,
       CASE WHEN cnpj IS NULL THEN 'missing'
            WHEN NOT ok_length THEN 'length'
            WHEN NOT ok_repeat THEN 'repeated_digit'
            WHEN NOT ok_13 THEN 'check_digit_13'
            ELSE 'check_digit_14' END AS reason
FROM ({_CHECKED}) AS c
WHERE NOT coalesce(ok_length AND ok_repeat AND ok_13 AND ok_14, false)
"""

VERSION_HISTORY_SQL = """
SELECT registro_operadora, snapshot_at AS valid_from,
       lead(snapshot_at) OVER (PARTITION BY registro_operadora ORDER BY snapshot_at) AS valid_to,
       lead(snapshot_at) OVER (PARTITION BY registro_operadora ORDER BY snapshot_at) IS NULL AS is_current,
       cnpj, razao_social, uf
FROM (SELECT DISTINCT ON (registro_operadora, snapshot_at) * FROM operator_registry) AS v
"""


# Fields whose change between two versions of a registration is reported.
TRACKED_FIELDS = ["cnpj", "razao_social", "nome_fantasia", "modalidade", "cidade", "uf"]


def change_log(snapshots: DataFrame) -> DataFrame:
    """Every new version of a registration after its first, with the previous
    snapshot time and the tracked fields that changed (NULLs compared as
    values); versions that change none of them are listed with an empty list."""
    versions = snapshots.dropDuplicates(["registro_operadora", "snapshot_at"])
    linked = with_previous(versions, "registro_operadora", [F.col("snapshot_at").asc()],
                           ["snapshot_at", *TRACKED_FIELDS], prefix="__prev_")
    changed = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in TRACKED_FIELDS]),
        lambda x: x.isNotNull())
    return (linked.where(F.col("__prev_snapshot_at").isNotNull())
            .select("registro_operadora", "snapshot_at",
                    F.col("__prev_snapshot_at").alias("previous_snapshot_at"),
                    changed.alias("changed_fields")))


CHANGE_LOG_SQL = """
WITH v AS (SELECT DISTINCT ON (registro_operadora, snapshot_at) * FROM operator_registry),
p AS (
  SELECT *,
    lag(snapshot_at) OVER w AS previous_snapshot_at,
    lag(cnpj) OVER w AS p_cnpj, lag(razao_social) OVER w AS p_razao_social,
    lag(nome_fantasia) OVER w AS p_nome_fantasia, lag(modalidade) OVER w AS p_modalidade,
    lag(cidade) OVER w AS p_cidade, lag(uf) OVER w AS p_uf
  FROM v WINDOW w AS (PARTITION BY registro_operadora ORDER BY snapshot_at))
SELECT registro_operadora, snapshot_at, previous_snapshot_at,
  list_filter([
    CASE WHEN cnpj IS DISTINCT FROM p_cnpj THEN 'cnpj' END,
    CASE WHEN razao_social IS DISTINCT FROM p_razao_social THEN 'razao_social' END,
    CASE WHEN nome_fantasia IS DISTINCT FROM p_nome_fantasia THEN 'nome_fantasia' END,
    CASE WHEN modalidade IS DISTINCT FROM p_modalidade THEN 'modalidade' END,
    CASE WHEN cidade IS DISTINCT FROM p_cidade THEN 'cidade' END,
    CASE WHEN uf IS DISTINCT FROM p_uf THEN 'uf' END], lambda x: x IS NOT NULL) AS changed_fields
FROM p WHERE previous_snapshot_at IS NOT NULL
"""

DUPLICATE_CNPJS_SQL = f"""
WITH d AS (
  SELECT registro_operadora, regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj_digits
  FROM ({CURRENT_REGISTRY_SQL}) AS cur WHERE cnpj IS NOT NULL)
SELECT cnpj_digits, count(*) AS registrations, list_sort(list(registro_operadora)) AS ids
FROM d GROUP BY cnpj_digits HAVING count(*) >= 2
"""
