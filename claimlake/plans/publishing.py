"""Full-refresh loads of the reporting tables, checked before anything is written.

Every row is checked against the table's column limits (and key uniqueness
where the table has a key).  A strict load writes nothing when any row breaks a
limit; the previous table stays as it was and the violations are returned.  A
tolerant load sets those rows aside in a side table, with the limits they
break, and stores all others.

Tables are Parquet folders.  A load writes a new version folder and then
records it as the table's newest load in a file of its own, which gets its name
only once it is complete.  Readers take the newest recorded load, so whenever a
load stops, they see a whole version: the previous one or the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.registry import broken_limits, mark_operators
from claimlake.session import checkpoint_root
from claimlake.streaming.store import read_markers, write_marker

STATS_LIMITS = {"razao_social": 255, "uf": 2}


class LoadRejected(Exception):
    """Raised when a strict load finds violations; carries them as a DataFrame."""

    def __init__(self, table: str, violations: DataFrame, staged: DataFrame):
        super().__init__(f"load of {table} rejected: rows break the table's limits")
        self.violations = violations
        self.staged = staged


def _loads(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Load number (as a file name) -> version folder, for every finished load."""
    return read_markers(spark, f"{table_path}/_loads")


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    loads = _loads(spark, table_path)
    return f"{table_path}/{loads[max(loads)]}" if loads else None


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's current contents."""
    path = current_version_path(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no version of {table_path} has been loaded")
    return spark.read.parquet(path)


def _store(rows: DataFrame, table_path: str) -> DataFrame:
    """Write ``rows`` as a new version, make it current and return it as stored."""
    spark = rows.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table_path}/{version}")
    number = int(max(_loads(spark, table_path), default="0")) + 1
    write_marker(spark, f"{table_path}/_loads", f"{number:012d}", version)
    return spark.read.parquet(f"{table_path}/{version}")


def replace_table(rows: DataFrame, mark: Callable[[DataFrame], DataFrame], key: str, table_path: str,
                  aside_path: str | None = None) -> DataFrame:
    """Replace the table's whole contents with ``rows``.

    ``mark`` adds the column ``broken``, the limits each row breaks.  Without
    ``aside_path`` any such row rejects the load.  With it, these rows go to
    that folder and the others are stored.  The marked rows are materialised
    once in the checkpoint folder, so checking and writing do not compute them
    twice, and nothing is written into the table before the check has passed."""
    checkpoint_root(rows.sparkSession)
    marked = mark(rows).checkpoint()
    broken = marked.where(F.size("broken") > 0)
    if aside_path is not None:
        broken.write.mode("overwrite").parquet(aside_path)
    elif not broken.isEmpty():
        violations = broken.select(F.col(key).cast("string").alias(key), F.inline("broken"))
        raise LoadRejected(table_path, violations, marked.drop("broken"))
    return _store(marked.where(F.size("broken") == 0).drop("broken"), table_path)


def mark_stats(rows: DataFrame) -> DataFrame:
    """Statistics rows with ``broken``, the limits each breaks.  Measures that
    did not fit decimal(18,2) arrive as NULL."""
    rules = [("name_too_long", F.length("razao_social") > STATS_LIMITS["razao_social"], "razao_social"),
             ("uf_too_long", F.length("uf") > STATS_LIMITS["uf"], "uf")]
    rules += [(f"{measure}_out_of_range", F.col(measure).isNull(), measure)
              for measure in ["total_despesas", "media_trimestral", "desvio_padrao"]]
    return rows.withColumn("broken", broken_limits(rules))


def publish_operators(rows: DataFrame, table_path: str, aside_path: str | None = None) -> DataFrame:
    """Load the operators table (registro_ans, cnpj, razao_social, uf)."""
    return replace_table(rows, mark_operators, "registro_ans", table_path, aside_path)


def publish_stats(rows: DataFrame, table_path: str, aside_path: str | None = None) -> DataFrame:
    """Load the statistics table; ids are numbered from 1 on every load."""
    return replace_table(rows, mark_stats, "id", table_path, aside_path)


def operator_profiles(operators: DataFrame, stats: DataFrame) -> DataFrame:
    """Every published operator with the statistics published under exactly its
    name and state.  Registrations sharing both show the same measures; an
    operator without statistics keeps one row with NULL id and measures."""
    measures = stats.select("id", F.col("razao_social").alias("__name"), F.col("uf").alias("__uf"),
                            "total_despesas", "media_trimestral", "desvio_padrao")
    same = (F.col("razao_social") == F.col("__name")) & (F.col("uf") == F.col("__uf"))
    return operators.join(measures, same, "left").select(
        "registro_ans", "cnpj", "razao_social", "uf", "id", "total_despesas", "media_trimestral", "desvio_padrao")
