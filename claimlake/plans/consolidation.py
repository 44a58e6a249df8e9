"""Consolidation and statistics jobs that write stage files.

The consolidation totals claim expenses per registration and quarter and
writes them as a UTF-8 CSV stage (header, no byte-order mark), replacing the
previous stage.  The enrichment step reads that stage back with a declared
schema so registration ids keep their leading zeros and spaces.

The rows read back are returned as a checkpointed copy, so they stay valid
when a later run replaces the stage folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.operators import enrich, ledger
from claimlake.session import checkpoint_root
from claimlake.sources.stage import QUARTERLY_SCHEMA, read_stage_csv, write_stage_csv

STATS_SCHEMA = ("razao_social string, uf string, total_despesas decimal(28,2), "
                "media_trimestral double, desvio_padrao double, rank int")


def read_back(spark, stage_path: str, schema: str) -> DataFrame:
    """The stage as read with its declared schema, materialised in the checkpoint folder."""
    checkpoint_root(spark)
    return read_stage_csv(spark, stage_path, schema).checkpoint()


def write_totals(totals: DataFrame, stage_path: str) -> DataFrame:
    """Write quarterly totals to ``stage_path`` and return the stage as read back."""
    write_stage_csv(totals.select("registro_ans", "ano", "trimestre", "valor_despesas"), stage_path)
    return read_back(totals.sparkSession, stage_path, QUARTERLY_SCHEMA)


def consolidate(lines: DataFrame, stage_path: str) -> DataFrame:
    """Write quarterly totals of ``lines`` to ``stage_path`` and return the stage as read back."""
    return write_totals(ledger.quarterly_totals(lines), stage_path)


def consolidate_with_quarantine(lines: DataFrame, stage_path: str,
                                quarantine_path: str) -> DataFrame:
    """Consolidate as usual and set aside, in a Parquet side table, every
    expense line the totals silently zero or drop, with its problem."""
    ledger.quarantined_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    consolidate(lines, stage_path)
    return lines.sparkSession.read.parquet(quarantine_path)


def write_operator_stats(enriched: DataFrame, stage_path: str) -> DataFrame:
    """Write the ranked statistics as UTF-8 CSV with a byte-order mark, in rank
    order, replacing the previous stage; return the stage as read back."""
    stats = enrich.operator_stats(enriched)
    write_stage_csv(stats.orderBy("rank"), stage_path, with_bom=True)
    return read_back(enriched.sparkSession, stage_path, STATS_SCHEMA)
