"""Published profiles and claim expenses through the registry's history.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from claimlake import queries as q
from claimlake.operators import enrich, history, ledger
from claimlake.operators.registry import operator_violations
from claimlake.plans import publishing
from claimlake.sources import tables
from fixtures import REGISTRY_SCHEMA, write_tables
from helpers import VALID_CNPJS

TOTALS = "registro_ans string, ano int, trimestre int, valor_despesas decimal(28,2)"


def _record(reg, cnpj, name, uf, at):
    return (reg, cnpj, name, None, None, None, uf, None, None, None, None, at)


def test_profiles_come_from_the_stored_tables(spark, tmp_path):
    lake = write_tables(spark, str(tmp_path / "lake"))
    folder = str(tmp_path / "published")
    operators = q.operators_table_rows(spark, lake).unionByName(spark.createDataFrame(
        [("000010", "11.222.333/0001-81", "LONGO", "SP"), ("000007", "1", "SEM DESPESA", "DF")],
        "registro_ans string, cnpj string, razao_social string, uf string"))
    publishing.publish_operators(operators, f"{folder}/operators", f"{folder}/aside")
    publishing.publish_stats(q.expense_stats_rows(spark, lake), f"{folder}/stats", f"{folder}/stats_aside")

    def profiles():
        return {r.registro_ans: r for r in publishing.operator_profiles(
            publishing.read_published(spark, f"{folder}/operators"),
            publishing.read_published(spark, f"{folder}/stats")).collect()}

    before = profiles()
    assert sorted(before) == ["000001", "000002", "000003", "000004", "000005", "000006"]
    assert before["000001"].id is not None and before["000005"].id is None and before["000006"].id is None
    aside = {r.registro_ans: [b.rule for b in r.broken] for r in spark.read.parquet(f"{folder}/aside").collect()}
    assert aside == {"000010": ["cnpj_too_long"], "000007": ["key_duplicate"]}
    write_tables(spark, lake, ledger=[])
    assert profiles() == before


@pytest.mark.parametrize("stop", ["before the marker", "in the marker"])
def test_a_stopped_load_leaves_the_previous_version(spark, tmp_path, monkeypatch, stop):
    table = str(tmp_path / "operators")
    schema = "registro_ans string, cnpj string, razao_social string, uf string"
    publishing.publish_operators(spark.createDataFrame([("1", "1", "A", "SP")], schema), table)

    def stopped(session, path, name, text):
        if stop == "in the marker":
            os.makedirs(path, exist_ok=True)
            open(f"{path}/.{name}", "w").close()
        raise KeyboardInterrupt

    monkeypatch.setattr(publishing, "write_marker", stopped)
    with pytest.raises(KeyboardInterrupt):
        publishing.publish_operators(spark.createDataFrame([("2", "2", "B", "SP")], schema), table)
    assert [r.registro_ans for r in publishing.read_published(spark, table).collect()] == ["1"]


def test_registry_checks_read_the_registry_at_most_three_times(spark, sf001):
    plan = operator_violations(q.operators_table_rows(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 3


def test_each_date_is_parsed_once(spark, sf001):
    plan = q.quarterly_totals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("yyyy-MM-dd") == 1


def test_wide_totals_have_statistics(spark):
    rows = spark.createDataFrame([("A", "SP", "200000000000000000.00"), ("A", "SP", "200000000000000002.00"),
                                  ("B", "SP", "1.00"), ("B", "SP", "4.00"), ("C", "SP", "9" * 24 + ".00")],
                                 "razao_social string, uf string, v string").selectExpr(
        "razao_social", "uf", "cast(v as decimal(28,2)) as valor_despesas")
    got = {r.razao_social: r for r in enrich.operator_stats(rows).collect()}
    assert str(got["A"].total_despesas) == "400000000000000002.00" and got["A"].desvio_padrao < 64
    assert got["B"].desvio_padrao == pytest.approx(4.5 ** 0.5) and got["C"].desvio_padrao == 0
    broken = publishing.mark_stats(enrich.stats_rows(rows)).selectExpr("razao_social", "size(broken) > 0").collect()
    assert dict(map(tuple, broken)) == {"A": True, "B": False, "C": True}


def test_as_of_lookup_matches_brute_force(spark):
    a, b = VALID_CNPJS[:2]
    times = [dt.datetime(2023, 3, 31, 23, 59, 59), dt.datetime(2023, 4, 1), dt.datetime(2023, 5, 1),
             dt.datetime(2024, 1, 1)]
    records = [_record("1", a, "A", uf, at) for uf, at in zip(["SP", "RJ", None, ""], times)]
    records += [records[0], _record("2", b, "B", "MG", times[3]), _record("3", "12", "C", "BA", times[0])]
    snapshots = spark.createDataFrame(records, REGISTRY_SCHEMA)
    totals = [(reg, year, quarter, 10 ** int(reg)) for reg in "1234" for year in (2022, 2023, 2024)
              for quarter in (1, 2, 3, 4)]
    want = {}
    for reg, year, quarter, value in totals:
        end = dt.datetime(year + quarter // 4, quarter % 4 * 3 + 1, 1)
        known = sorted({(r[-1], r[6], r[1]) for r in records if r[0] == reg}, key=lambda r: r[0])
        if known:
            past = [r for r in known if r[0] < end]
            for side, (_, uf, cnpj) in enumerate([past[-1] if past else known[0], known[-1]]):
                if cnpj in VALID_CNPJS:
                    want.setdefault((uf, year, quarter), [0, 0])[side] += value
    quarterly = spark.createDataFrame(totals, "r string, a int, t int, v int").selectExpr(
        "r registro_ans", "a ano", "t trimestre", "cast(v as decimal(28,2)) valor_despesas")
    got = history.state_restatement(quarterly, snapshots).collect()
    assert {(r.uf, r.ano, r.trimestre): [r.as_of_quarter, r.as_of_today] for r in got} == want
    assert all(r.difference == r.as_of_today - r.as_of_quarter for r in got)


def test_company_takes_its_newest_name(spark):
    a, b, c = VALID_CNPJS[:3]
    old, new = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    dotted = f"{a[:2]}.{a[2:5]}.{a[5:8]}/{a[8:12]}-{a[12:]}"
    current = spark.createDataFrame([
        _record("1", a, "ANTIGO", "SP", old), _record("2", dotted, " NOVO ", "SP", new),
        _record("3", a, None, "SP", dt.datetime(2025, 1, 1)), _record("4", b, "Z", "SP", new),
        _record("5", b, "A", "SP", new), _record("6", c, None, "SP", new)], REGISTRY_SCHEMA)
    totals = spark.createDataFrame([("1", 2024, 1, 1), ("3", 2024, 1, 2), ("5", 2024, 1, 4), ("6", 2024, 1, 8)],
                                   "r string, a int, t int, v int").selectExpr(
        "r registro_ans", "a ano", "t trimestre", "cast(v as decimal(28,2)) valor_despesas")
    rows = history.company_history(enrich.enriched_totals(totals, current, extra=["cnpj_digits"]), current).collect()
    # Registration 2 has the newest name but no expenses; 4 and 5 tie.
    assert {r.cnpj_digits: (r.razao_social, r.registrations, int(r.valor_despesas)) for r in rows} == {
        a: ("NOVO", 2, 3), b: ("Z", 1, 4), c: (None, 1, 8)}


def test_days_of_the_service_report_are_utc(spark, tmp_path):
    from claimlake.operators.service import latency_by_route
    requests = spark.sql("SELECT 1L AS request_id, '/x' AS route, TIMESTAMP '2024-05-02 01:30:00 UTC' AS requested_at")
    responses = spark.sql("SELECT 1L AS request_id, 200 AS status, 5 AS response_ms")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert latency_by_route(requests, responses).first().day == dt.date(2024, 5, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
