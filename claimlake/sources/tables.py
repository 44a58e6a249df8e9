"""Access to the lake's input tables, stored as one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_COLUMNS = ["file_name", "line_no", "data", "reg_ans", "cd_conta_contabil", "descricao",
                  "vl_saldo_inicial", "vl_saldo_final", "received_at"]
REGISTRY_COLUMNS = ["registro_operadora", "cnpj", "razao_social", "nome_fantasia", "modalidade",
                    "cidade", "uf", "cep", "telefone", "endereco_eletronico", "data_registro_ans",
                    "snapshot_at"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ledger_lines")


def operator_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "operator_registry")


def portal_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "portal_pages")


def portal_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "portal_files")


def api_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_requests")
