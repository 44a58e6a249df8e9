"""Small hand-made input tables.  All names, ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from claimlake.sources.tables import LEDGER_COLUMNS, REGISTRY_COLUMNS

T0 = dt.datetime(2024, 8, 1, 12, 0, 0)

# (data, reg_ans, descricao, vl_saldo_final)
LEDGER = [
    ("2024-01-01", "000001", "EVENTOS INDENIZÁVEIS", "100,50"),
    ("2024-03-31", "000001", "Sinistros a liquidar", "50,25"),
    ("2024-03-31", "000001", "eventos", "-40,00"),
    ("2024-04-01", "000001", "EVENTOS", "1.234,56"),
    ("2024-07-01", "000001", "EVENTOS", "300"),
    ("2024-07-01", "000001", "RECEITAS", "999,00"),
    ("2024-07-01", "000001", None, "999,00"),
    ("n/d", "000001", "EVENTOS", "999,00"),
    ("2024-01-01", "000002", "EVENTOS", "1000,00"),
    ("2024-01-01", "000003", "EVENTOS", "500,00"),
    ("2024-01-01", "000004", "EVENTOS", "70,00"),
    ("2024-01-01", "000005", "EVENTOS", "10,00"),
    ("2024-01-01", "000006", "EVENTOS", "20,00"),
    ("2024-01-01", "000009", "EVENTOS", "30,00"),
]

# The first name is UTF-8 text that was decoded as Latin-1 on the way in.
REGISTRY = [
    ("000001", "11222333000181", "SAÚDE ALFA".encode("utf-8").decode("latin-1"), "SP"),
    ("000002", "00000002000180", "BETA", "RJ"),
    ("000003", "00000003000125", "BETA", "RJ"),
    ("000004", "00000004000170", "GAMA", "SP"),
    ("000005", "11222333000182", "DELTA", "MG"),
    ("000006", "00000006000169", "OMEGA", None),
    ("000007", "00000000000191", "SEM DESPESA", "DF"),
]


def ledger_rows(rows=LEDGER, received_at=T0):
    out = []
    for i, (data, reg, desc, amount) in enumerate(rows):
        out.append(("1T2024_lote00000001.csv", i + 2, data, reg, "411", desc, "0,00", amount,
                    received_at))
    return out


def registry_rows(rows=REGISTRY, snapshot_at=dt.datetime(2024, 1, 1)):
    return [(reg, cnpj, name, None, "Autogestão", "Cidade", uf, None, None, None, "01/01/2000",
             snapshot_at) for reg, cnpj, name, uf in rows]


LEDGER_SCHEMA = ("file_name string, line_no int, data string, reg_ans string, "
                 "cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
                 "vl_saldo_final string, received_at timestamp")
REGISTRY_SCHEMA = ("registro_operadora string, cnpj string, razao_social string, "
                   "nome_fantasia string, modalidade string, cidade string, uf string, "
                   "cep string, telefone string, endereco_eletronico string, "
                   "data_registro_ans string, snapshot_at timestamp")
REQUESTS_SCHEMA = ("request_id bigint, requested_at timestamp, route string, busca string, "
                   "page int, page_limit int, cnpj string")

assert len(LEDGER_COLUMNS) == 9 and len(REGISTRY_COLUMNS) == 12


def write_tables(spark, folder, ledger=None, registry=None, requests=None):
    """Write the given rows as the lake's Parquet tables under ``folder``."""
    spark.createDataFrame(ledger if ledger is not None else ledger_rows(), LEDGER_SCHEMA) \
        .write.mode("overwrite").parquet(f"{folder}/ledger_lines.parquet")
    spark.createDataFrame(registry if registry is not None else registry_rows(), REGISTRY_SCHEMA) \
        .write.mode("overwrite").parquet(f"{folder}/operator_registry.parquet")
    spark.createDataFrame(requests or [], REQUESTS_SCHEMA) \
        .write.mode("overwrite").parquet(f"{folder}/api_requests.parquet")
    return folder
