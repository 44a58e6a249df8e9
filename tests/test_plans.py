"""Physical plans: pruned scans, partial aggregation, map-side limits, no Python
or all-pairs joins on the hot paths."""

from __future__ import annotations

import pytest

from claimlake import queries as q

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["quarterly_totals", "operator_stats", "expense_stats_rows",
                                  "enriched_quarterly_expenses", "top_states_report",
                                  "batch_search_requests", "batch_page_requests",
                                  "duplicate_ledger_lines", "late_statement_lines",
                                  "operator_name_groups", "search_operators"])
def test_no_python_and_no_pairs(spark, sf001, capsys, name):
    plan = _plan(getattr(q, name)(spark, sf001), capsys)
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, (name, node)


def test_totals_scan_is_pruned_and_partially_aggregated(spark, sf001, capsys):
    plan = _plan(q.quarterly_totals(spark, sf001), capsys)
    assert "ReadSchema: struct<data:string,reg_ans:string,descricao:string,vl_saldo_final:string>" in plan
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(reg_ans)]" in plan


def test_top_k_is_take_ordered(spark, sf001, capsys):
    plan = _plan(q.top_operators_report(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["merge_operator_registry", "audit_sample_ledger_lines"])
def test_group_limits_run_map_side(spark, sf001, capsys, name):
    plan = _plan(getattr(q, name)(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_registry_reads_only_used_columns(spark, sf001, capsys):
    plan = _plan(q.enriched_quarterly_expenses(spark, sf001), capsys)
    assert ("ReadSchema: struct<registro_operadora:string,cnpj:string,razao_social:string,"
            "uf:string,snapshot_at:timestamp>") in plan
