"""Corrections, punctuality, expected late claims and the effect of a refresh.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from claimlake import queries as q
from claimlake.operators import enrich, filings, history, ledger, registry
from claimlake.sources import tables
from fixtures import LEDGER_SCHEMA
from helpers import duckdb_rows, spark_rows

FIRST, AGAIN = dt.datetime(2024, 5, 1), dt.datetime(2024, 9, 1)


def _line(number, reg, code, amount, received=FIRST, text="EVENTOS", file="1T2024_a.csv", data="2024-01-01"):
    return (file, number, data, reg, code, text, None, amount, received)


def test_each_correction_is_shown(spark):
    rows = [
        _line(1, "417", "41", "1.111,00"), _line(2, " 000417", "411", "600,00"), _line(3, "000417", "4119", "11,00"),
        _line(4, "000417", "42", "5,00"), _line(4, "000417", "42", "7,00", AGAIN), _line(4, "000417", "42", "7,00", AGAIN),
        # The latest delivery no longer names claims, so nothing of line 5 or its account remains.
        _line(5, "000417", "421", "100,00"), _line(5, "000417", "421", "100,00", AGAIN, "RECEITAS"),
        _line(6, "000417", "", "1,00"), _line(7, "000417", None, "2,00"), _line(8, "000417", "43", "-1.000,00"),
        _line(9, None, "41", "9,00"), _line(10, "0000417", "4", "3,00"), _line(11, "x", "4", None)]
    got = {r.registro_ans: tuple(map(float, r[3:])) for r in
           filings.corrected_totals(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert got == {"000417": (733, 112, 1111, 1711, 21), "0000417": (3, 0, 0, 0, 3), "x": (0, 0, 0, 0, 0)}


def test_resent_lines_are_not_late(spark):
    rows = [_line(1, "1", "4", "1"), _line(1, "1", "4", "2", AGAIN), _line(2, "1", "4", "1", AGAIN),
            _line(3, "1", "4", "1"), _line(3, "1", "4", "1"), _line(1, "1", "4", "1", file="5T2024_a.csv"),
            _line(4, "1", "4", "1", dt.datetime(2024, 6, 30)),
            _line(5, "1", "4", "1", dt.datetime(2024, 6, 30, 0, 0, 0, 1))]
    got = filings.punctuality(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("1", 2024, 1, 5, FIRST, 2, 1)]


def test_reserve_of_a_small_triangle(spark):
    def arrived(quarter, delay, amount):
        at = quarter - 1 + delay
        return _line(1, "1", "4", str(amount), dt.datetime(2023 + at // 4, at % 4 * 3 + 2, 1),
                     data=f"2023-{quarter * 3:02d}-01")
    rows = [arrived(1, 0, 100), arrived(1, 1, 50), arrived(1, 2, 30), arrived(2, 0, 200), arrived(2, 1, 40),
            arrived(3, 0, 60), _line(9, "1", "4", "5", dt.datetime(2023, 8, 1), data="2024-01-01")]
    got = {r.trimestre: (r.age, float(r.received), r.growth, r.expected_total) for r in
           filings.late_claim_reserve(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    first, second = 390 / 300, 180 / 150
    assert got[1] == (2, 180, 1, 180)
    assert got[2] == pytest.approx((1, 240, second, 240 * second))
    assert got[3] == pytest.approx((0, 60, first * second, 60 * first * second))
    assert filings.late_claim_reserve(spark.createDataFrame([], LEDGER_SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reserve_matches_the_full_triangle(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = sorted(spark_rows(q.late_claim_reserve(spark, base)))
    want = sorted(duckdb_rows(base, filings.RESERVE_SQL))
    assert len(got) == len(want) > 0
    for mine, theirs in zip(got, want):
        assert mine[:4] == theirs[:4] and mine[4:] == pytest.approx(theirs[4:], rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_impact_compares_two_runs(spark, data_root, folder):
    base, cutoff = os.path.join(data_root, folder), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    lines, snapshots = tables.ledger_lines(spark, base), tables.operator_registry(spark, base)

    def stats(lines, snapshots):
        rows = enrich.operator_stats(enrich.enriched_totals(
            ledger.quarterly_totals(lines), registry.current_registry(snapshots))).collect()
        return {(r.razao_social, r.uf): (r.total_despesas, r["rank"]) for r in rows}

    before = stats(lines.where("received_at < '2025-01-01'"), snapshots.where("snapshot_at < '2025-01-01'"))
    after = stats(lines, snapshots)
    want = {}
    for key in before.keys() | after.keys():
        old, new = before.get(key, (None, None)), after.get(key, (None, None))
        status = "new" if key not in before else "gone" if key not in after else \
            "changed" if old[0] != new[0] else "same"
        want[key] = (status, old[0], new[0], old[1], new[1])
    got = history.refresh_impact(lines, snapshots, cutoff).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    assert {r.status for r in history.refresh_impact(lines, snapshots, dt.datetime(2100, 1, 1)).collect()} == {"same"}
