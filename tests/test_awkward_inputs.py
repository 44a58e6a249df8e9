"""Inputs that are rare but allowed: wide files, long texts, odd markup, late arrivals."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F
from claimlake.operators import ledger, search
from claimlake.sources import  stage
from claimlake.streaming.incremental import incremental_ingest
from fixtures import T0


def test_long_search_terms(spark):
    long = "x%\\" * 40_000 + "\\"
    rows = spark.createDataFrame([("1", None, "abc" + "d" * 200_000, "SP")],
                                 "registro_ans string, cnpj string, razao_social string, uf string")
    assert search.search(rows, "d" * 100_000).count() == 1
    assert spark.range(1).select(F.length(search.like_body(F.lit(long)))).first()[0] > 0


def test_stage_returns_exact_rows(spark, tmp_path):
    rows = [("", "a"), (None, "b"), ('two\nlines "quoted"', "c\\"), (" padded ", ";,")]
    df = spark.createDataFrame(rows, "uf string, name string")
    stage.write_stage_csv(df, f"{tmp_path}/s", with_bom=True)
    back = stage.read_stage_csv(spark, f"{tmp_path}/s", "uf string, name string")
    assert {tuple(r) for r in back.collect()} == set(rows)


def _lines(spark, received):
    columns = "file_name string, line_no int, data string, reg_ans string, cd_conta_contabil string, " \
              "descricao string, vl_saldo_inicial string, vl_saldo_final string, received_at timestamp"
    return spark.createDataFrame([("f", i, "2024-01-01", "1", "4", "EVENTOS", None, amount, at)
                                  for i, (amount, at) in enumerate(received)], columns)


def test_lines_that_arrive_between_runs_are_counted(spark, tmp_path):
    first = [("10,00", T0)]
    later = first + [("5,00", T0 + dt.timedelta(days=1))]
    incremental_ingest(_lines(spark, first), f"{tmp_path}/run")
    row = incremental_ingest(_lines(spark, later), f"{tmp_path}/run").first()
    assert float(row.valor_despesas) == 15.0


def test_audit_sample_does_not_depend_on_storage(spark):
    lines = _lines(spark, [(f"{i},00", T0) for i in range(200)] * 2)
    samples = [sorted(map(tuple, ledger.audit_sample(lines.repartition(n)).collect())) for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 5
