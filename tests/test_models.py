"""Anomaly scores and peer-group clusters on made-up quarterly totals."""

from __future__ import annotations

from decimal import Decimal

from claimlake.operators.models import anomaly_scores, cost_clusters

SCHEMA = "registro_ans string, ano int, trimestre int, valor_despesas decimal(28,2)"


def _series(reg, values, start_year=2021):
    return [(reg, start_year + i // 4, i % 4 + 1, Decimal(v)) for i, v in enumerate(values)]


def test_spike_is_flagged_and_steady_quarters_are_not(spark):
    # Made-up totals: a steady registration with one quarter a hundred times larger.
    rows = _series("A", ["1000.00"] * 7 + ["100000.00"] + ["1000.00"] * 4) \
        + _series("B", ["50.00", "52.00", "49.00", "51.00", "50.00", "48.00"])
    scores = {(r.registro_ans, r.ano, r.trimestre): r
              for r in anomaly_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    flagged = {k for k, r in scores.items() if r.is_anomaly}
    assert flagged == {("A", 2022, 4)}
    assert scores[("A", 2021, 1)].anomaly_score == 0.0
    assert abs(scores[("A", 2021, 1)].typical_value - 1000.0) < 1e-6


def test_clusters_group_shapes_and_are_repeatable(spark):
    # Made-up totals: two seasonal shapes (peaks in Q1 or in Q3), scaled differently.
    rows = []
    for i in range(6):
        scale = 10 ** (i % 3 + 1)
        q1 = [scale * 9, scale, scale, scale] * 2
        q3 = [scale, scale, scale * 9, scale] * 2
        rows += _series(f"p{i}", [f"{v}.00" for v in q1]) + _series(f"q{i}", [f"{v}.00" for v in q3])
    df = spark.createDataFrame(rows, SCHEMA)
    first = {r.registro_ans: r.cluster for r in cost_clusters(df, k=2).collect()}
    again = {r.registro_ans: r.cluster for r in cost_clusters(df, k=2).collect()}
    assert first == again
    assert len({first[f"p{i}"] for i in range(6)}) == 1
    assert len({first[f"q{i}"] for i in range(6)}) == 1
    assert first["p0"] != first["q0"]
