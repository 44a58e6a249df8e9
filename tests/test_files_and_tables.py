"""Stage files, validated table loads and archive discovery on the sample tables."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlake import queries as q
from claimlake.operators import enrich, ledger
from claimlake.plans import consolidation, publishing
from claimlake.sources import tables
from helpers import normalize_rows, spark_rows


def _parts(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*.csv")))


def test_quarterly_stage_round_trip(spark, sf001, tmp_path):
    lines = tables.ledger_lines(spark, sf001)
    stage = str(tmp_path / "quarterly")
    back = consolidation.consolidate(lines, stage)
    assert normalize_rows(spark_rows(back)) == normalize_rows(
        spark_rows(ledger.quarterly_totals(lines)))
    first = open(_parts(stage)[0], "rb").read()
    assert first.startswith(b"registro_ans,ano,trimestre,valor_despesas")
    # Ids keep leading zeros and spaces: ' 000417' stays distinct from '000417'.
    ids = {r.registro_ans for r in back.collect()}
    assert any(i.startswith(" ") for i in ids) and any(i.startswith("0") for i in ids)
    # Writing again replaces the previous stage instead of adding to it.
    again = consolidation.consolidate(lines, stage)
    assert again.count() == back.count()


def test_stats_stage_has_bom_and_rank_order(spark, sf001, tmp_path):
    enriched = q.enriched_quarterly_expenses(spark, sf001)
    stage = str(tmp_path / "stats")
    back = consolidation.write_operator_stats(enriched, stage)
    parts = [p for p in _parts(stage) if os.path.getsize(p) > 0]
    assert all(open(p, "rb").read(3) == b"\xef\xbb\xbf" for p in parts)
    ranks = []
    for p in parts:
        ranks += list(pd.read_csv(p, encoding="utf-8-sig")["rank"])
    assert ranks == sorted(ranks) == list(range(1, len(ranks) + 1))
    assert back.count() == len(ranks)


def test_rejected_load_keeps_previous_table(spark, sf001, tmp_path):
    table = str(tmp_path / "operators")
    good = (q.operators_table_rows(spark, sf001)
            .where(F.length("cnpj") <= 14).where(F.length("razao_social") <= 255))
    loaded = publishing.publish_operators(good, table)
    assert loaded.count() == good.count()
    before = publishing.read_published(spark, table).count()
    bad = q.operators_table_rows(spark, sf001)  # includes punctuated and over-long values
    with pytest.raises(publishing.LoadRejected) as rejected:
        publishing.publish_operators(bad, table)
    rules = {r.rule for r in rejected.value.violations.collect()}
    assert "cnpj_too_long" in rules
    assert publishing.read_published(spark, table).count() == before
    dup = good.unionByName(good.limit(1))
    with pytest.raises(publishing.LoadRejected) as duplicated:
        publishing.publish_operators(dup, table)
    assert {r.rule for r in duplicated.value.violations.collect()} == {"key_duplicate"}
    assert publishing.read_published(spark, table).count() == before


def test_stats_load_numbers_ids_from_one(spark, sf001, tmp_path):
    rows = enrich.stats_rows(q.enriched_quarterly_expenses(spark, sf001))
    table = str(tmp_path / "stats")
    for _ in range(2):
        loaded = publishing.publish_stats(rows.where(F.length("razao_social") <= 255), table)
        ids = sorted(r.id for r in loaded.collect())
        assert ids[0] == 1 and len(set(ids)) == len(ids)


def test_statement_and_registry_files_bind_by_header(spark, tmp_path):
    from claimlake.sources.files import read_registry_files, read_statement_files
    folder = tmp_path / "statements"
    folder.mkdir()
    # Made-up statement files with different column orders, Latin-1, CRLF and a doubled quote.
    (folder / "a.csv").write_bytes(
        ("DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\r\n"
         '2024-01-01;000001;411;"Eventos ""avisados"" MÉDICOS";1,00;2,50\r\n'
         "2024-01-01;000002;411;EVENTOS;NA;\r\n").encode("latin-1"))
    (folder / "b.csv").write_bytes(
        ("REG_ANS;DATA;DESCRICAO;CD_CONTA_CONTABIL;VL_SALDO_FINAL;VL_SALDO_INICIAL\n"
         "000003;2024-04-01;SINISTROS;41;7,00;1,00\n").encode("latin-1"))
    rows = {r.REG_ANS: r for r in read_statement_files(spark, str(folder)).collect()}
    assert set(rows) == {"000001", "000002", "000003"}
    assert rows["000001"].DESCRICAO == 'Eventos "avisados" MÉDICOS'
    assert rows["000002"].VL_SALDO_INICIAL is None and rows["000002"].VL_SALDO_FINAL is None
    assert (rows["000003"].DATA, rows["000003"].VL_SALDO_FINAL) == ("2024-04-01", "7,00")
    reg = tmp_path / "registry"
    reg.mkdir()
    (reg / "r.csv").write_bytes(" Registro_ANS ;CNPJ;Razao_Social;UF\n000009;123;X;SP\n"
                                .encode("utf-8"))
    out = [tuple(r)[1:] for r in read_registry_files(spark, str(reg)).collect()]
    assert out == [("000009", "123", "X", "SP")]
