"""The hand-worked ledger and registry, end to end through the flagship job and its reports."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from claimlake import queries as q
from fixtures import write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_quarterly_totals(spark, golden):
    rows = {(r.registro_ans, r.ano, r.trimestre): r.valor_despesas
            for r in q.quarterly_totals(spark, golden).collect()}
    assert len(rows) == 9
    assert rows[("000001", 2024, 1)] == D("150.75")
    assert rows[("000001", 2024, 2)] == D("0.00")
    assert rows[("000001", 2024, 3)] == D("300.00")


def test_stats_rows(spark, golden):
    rows = [tuple(r) for r in q.publish_expense_stats_table(spark, golden).orderBy("id").collect()]
    assert rows == [
        (1, "BETA", "RJ", D("1500.00"), D("750.00"), D("353.55")),
        (2, "SAÚDE ALFA", "SP", D("450.75"), D("150.25"), D("150.00")),
        (3, "GAMA", "SP", D("70.00"), D("70.00"), D("0.00")),
    ]


def test_flagship_stage_matches_stats(spark, golden):
    rows = q.operator_expense_stats(spark, golden).orderBy("rank").collect()
    assert [(r.razao_social, r.uf, r.rank) for r in rows] == [
        ("BETA", "RJ", 1), ("SAÚDE ALFA", "SP", 2), ("GAMA", "SP", 3)]
    assert rows[0].desvio_padrao == pytest.approx(353.5533905932738)
    assert rows[1].media_trimestral == pytest.approx(150.25)


def test_reports(spark, golden):
    states = [tuple(r) for r in q.top_states_report(spark, golden).orderBy("rank").collect()]
    assert states == [(1, "RJ", D("1500.00"), D("1500.00"), 1),
                      (2, "SP", D("520.75"), D("260.38"), 2)]
    summary = q.expense_summary(spark, golden).collect()[0]
    assert summary.total_despesas == D("2020.75") and summary.media_geral == D("673.58")
    assert [p.razao_social for p in summary.top_5_operadoras] == ["BETA", "SAÚDE ALFA", "GAMA"]
    volatile = q.above_average_volatility_report(spark, golden).collect()
    assert [r.razao_social for r in volatile] == ["BETA"]
    top = q.top_operators_report(spark, golden).orderBy("rank").collect()
    assert [(r.rank, r.id) for r in top] == [(1, 1), (2, 2), (3, 3)]
    ranks = {r.id: (r.state_rank, r.state_operators)
             for r in q.state_rank_of_operators(spark, golden).collect()}
    assert ranks == {1: (1, 1), 2: (1, 2), 3: (2, 2)}


def test_operators_table_keeps_invalid_tax_ids(spark, golden):
    rows = q.publish_operators_table(spark, golden).collect()
    assert len(rows) == 7
    assert {r.razao_social for r in rows} >= {"SAÚDE ALFA", "DELTA"}


@pytest.mark.parametrize("term,expected", [
    ("beta", 2), ("11222333", 2), ("b_ta", 2), ("saÚde", 1), ("saúde", 0), ("", 7), (None, 7),
    ("%", 7), ("BE\\TA", 2), ("be\\%", 0)])
def test_search_counts(spark, golden, term, expected):
    assert q.search_count(spark, golden, term).collect()[0].total == expected


def test_page_and_lookup(spark, golden):
    page = q.operator_page(spark, golden, page=2, page_limit=3).orderBy("position").collect()
    assert [r.razao_social for r in page] == ["GAMA", "OMEGA", "SAÚDE ALFA"]
    assert {(r.total_matches, r.total_pages) for r in page} == {(7, 3)}
    assert q.operator_page(spark, golden, page=0, page_limit=3).count() == 0
    assert q.operator_page(spark, golden, page=9, page_limit=3).count() == 0
    hit = q.lookup_operator_by_cnpj(spark, golden, "00000000000191").collect()
    assert [r.registro_ans for r in hit] == ["000007"]
    assert q.lookup_operator_by_cnpj(spark, golden, "005711").count() == 0


def test_stage_reconciliation(spark, golden):
    counts = {r.stage: r.rows for r in q.stage_row_reconciliation(spark, golden).collect()}
    assert counts["ledger_lines"] == 14
    assert counts["expense_lines"] == 12
    assert counts["quarterly_totals"] == 9
    assert counts["joined"] == 8
    assert counts["valid_cnpj"] == 7
    assert counts["grouped_input"] == 6
    assert counts["stats"] == 3


def test_pages_follow_each_other(spark, sf001):
    from claimlake.operators import search
    operators = q.operators_table_rows(spark, sf001)
    pages = [[tuple(r) for r in search.page(operators, number, size, None).orderBy("position").collect()]
             for number, size in ((1, 7), (2, 7), (3, 7), (1, 21))]
    whole = [row[:-1] for row in pages[3]]
    assert [row[:-1] for page in pages[:3] for row in page] == whole and [r[0] for r in whole] == list(range(1, 22))
