"""The service report against its reference SQL."""

from __future__ import annotations

import pytest

from claimlake import queries as q
from claimlake.operators.service import LATENCY_BY_ROUTE_SQL
from helpers import duckdb_rows, normalize_rows, spark_rows


@pytest.mark.parametrize("tables_dir", ["sf0.01", "odd"])
def test_latency_by_route(spark, data_root, tables_dir):
    base = f"{data_root}/{tables_dir}"
    assert normalize_rows(spark_rows(q.search_latency_by_route(spark, base))) == normalize_rows(
        duckdb_rows(base, LATENCY_BY_ROUTE_SQL))
