"""Skew-safe operators checked against brute-force versions on small inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlake import queries as q
from claimlake.operators import search
from claimlake.operators.groups import name_groups
from claimlake.operators.ranking import with_row_number
from claimlake.sources import tables
from helpers import VALID_CNPJS


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_row_number_matches_window(spark, partitions):
    rnd = random.Random(5)
    # A third of the rows share one group key, as hot keys do in the lake.
    rows = [("hot" if i % 3 == 0 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = with_row_number(df, order, "rn", partition_by=["g"], num_partitions=partitions)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "rn").collect())) == \
        sorted(map(tuple, want.select("id", "rn").collect()))
    glob = with_row_number(df, order, "rn", num_partitions=partitions)
    want_glob = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, glob.select("id", "rn").collect())) == \
        sorted(map(tuple, want_glob.select("id", "rn").collect()))


def test_batch_search_equals_brute_force(spark, sf001):
    operators = q.operators_table_rows(spark, sf001)
    requests = tables.api_requests(spark, sf001)
    got = {r.request_id: (r.status, r.total_matches, r.returned_rows)
           for r in search.batch_search(operators, requests).collect()}
    reqs = search.search_requests(requests).where(F.col("status") == "ok")
    terms = reqs.select("busca").distinct()
    # Brute force: every term against every operator (fine for a test-sized log).
    pairs = terms.crossJoin(operators)
    matched = pairs.where(F.col("busca").isNull() | (F.col("busca") == "")
                          | search.row_matches(search.like_pattern(F.col("busca"))))
    counts = {r.busca: r.n for r in matched.groupBy("busca").agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    for r in reqs.collect():
        total = counts.get(r.busca, 0)
        returned = max(0, min(r.eff_limit, total - (r.eff_page - 1) * r.eff_limit))
        assert got[r.request_id] == ("ok", total, returned), r
    invalid = [v for v in got.values() if v[0] == "invalid"]
    assert all(v[1] is None and v[2] is None for v in invalid)


def test_batch_pages_equal_single_pages(spark, sf001):
    operators = q.operators_table_rows(spark, sf001)
    requests = tables.api_requests(spark, sf001)
    pages = search.batch_pages(operators, requests)
    sample = (search.search_requests(requests).where(F.col("status") == "ok")
              .orderBy("request_id").limit(25).collect())
    got = {}
    for r in pages.collect():
        got.setdefault(r.request_id, []).append((r.position, r.registro_ans))
    for r in sample:
        want = [(p.position, p.registro_ans) for p in
                search.page(operators, r.eff_page, r.eff_limit, r.busca).collect()]
        assert sorted(got.get(r.request_id, [])) == sorted(want), r.request_id


def _union_find_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for reg, keys in rows:
        for k in keys:
            by_key.setdefault(k, []).append(reg)
    for regs in by_key.values():
        for other in regs[1:]:
            a, b = find(regs[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for reg in parent:
        comp.setdefault(find(reg), []).append(reg)
    return {reg: (min(m), len(m)) for m in comp.values() for reg in m}


def test_name_groups_equal_union_find(spark):
    # Made-up registrations: chains through tax-id roots and names.
    rows = [(f"{i:06d}", VALID_CNPJS[i // 5] if i % 5 else "123", f"name {i // 4}" if i % 7 else " ",
             "SP") for i in range(60)]
    current = spark.createDataFrame(rows, "registro_operadora string, cnpj string, "
                                          "razao_social string, uf string")
    got = {r.registro_operadora: (r.group_id, r.group_size)
           for r in name_groups(current).collect()}
    keys = []
    for reg, c, name, _ in rows:
        k = []
        if c != "123":
            k.append("root:" + c[:8])
        if name.strip():
            k.append("name:" + name.strip().upper())
        keys.append((reg, k))
    assert got == _union_find_groups(keys)


def test_approximations_within_bounds(spark, sf001):
    est = {(r.ano, r.trimestre): r.approx_operators
           for r in q.approx_distinct_operators_per_quarter(spark, sf001).collect()}
    from claimlake.operators import ledger
    exact = (ledger.with_year_quarter(ledger.expense_lines(tables.ledger_lines(spark, sf001)))
             .where("reg_ans is not null and ano is not null")
             .groupBy("ano", "trimestre").agg(F.countDistinct("reg_ans").alias("n")).collect())
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[(r.ano, r.trimestre)] - r.n) <= 0.05 * r.n
    totals = q.quarterly_totals(spark, sf001)
    values = {}
    for r in totals.collect():
        values.setdefault((r.ano, r.trimestre), []).append(r.valor_despesas)
    for r in q.approx_expense_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.ano, r.trimestre)])
        n = len(vals)
        for quant, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            import math
            exact_rank = math.ceil(quant * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_forecast_beats_naive(spark, sf001):
    from claimlake.operators.models import _history_features
    totals = q.quarterly_totals(spark, sf001)
    forecast = q.forecast_next_quarter_expense(spark, sf001)
    naive = _history_features(totals, 2025 * 4 + 3, 4).select("registro_ans", "naive")
    actual = totals.where("ano = 2025 and trimestre = 4").select(
        "registro_ans", F.col("valor_despesas").cast("double").alias("actual"))
    scored = forecast.join(naive, "registro_ans").join(actual, "registro_ans").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive")).collect()[0]
    assert scored.model <= scored.naive
    assert forecast.where("forecast < 0").count() == 0


def test_audit_sample_counts_and_seed(spark, sf001):
    sample = q.audit_sample_ledger_lines(spark, sf001)
    again = q.audit_sample_ledger_lines(spark, sf001)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    from claimlake.operators import ledger
    units = (ledger.expense_lines(tables.ledger_lines(spark, sf001))
             .where("reg_ans is not null").groupBy("reg_ans").count())
    got = sample.groupBy("reg_ans").count().withColumnRenamed("count", "k")
    check = units.join(got, "reg_ans", "left").collect()
    assert all((r.k or 0) == min(5, r["count"]) for r in check)


@pytest.mark.parametrize("partitions", [1, 4])
def test_previous_and_next_match_lag_and_lead(spark, partitions):
    from claimlake.operators.ranking import with_next, with_previous
    rnd = random.Random(11)
    # One key holds a third of the rows; order values are unique per key.
    rows = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randint(0, 9)}"), i, i * 7)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got_prev = with_previous(df, "k", [F.col("t").asc()], ["v"])
        got_next = with_next(df, "k", [F.col("t").asc()], ["v"])
        w = Window.partitionBy("k").orderBy("t")
        want = df.select("t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
        prev = {r.t: r.previous_v for r in got_prev.collect()}
        nxt = {r.t: r.next_v for r in got_next.collect()}
        for r in want.collect():
            assert prev[r.t] == r.p and nxt[r.t] == r.n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_zero_result_terms_really_match_nothing(spark, sf001):
    terms = [r.busca for r in q.zero_result_search_terms(spark, sf001).collect()]
    assert terms
    for term in terms[:10]:
        assert q.search_count(spark, sf001, term).collect()[0].total == 0


def test_group_totals_add_up_to_enriched_totals(spark, sf001):
    groups = q.operator_group_expense_totals(spark, sf001)
    enriched = q.enriched_quarterly_expenses(spark, sf001)
    got = groups.agg(F.sum("valor_despesas")).collect()[0][0]
    want = enriched.agg(F.sum("valor_despesas")).collect()[0][0]
    assert got == want
    assert groups.where("reporting_registrations > group_size").count() == 0
