"""How the search service performs, from its request and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.dates import utc_day


def latency_by_route(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Response time percentiles (logged values, never interpolated) and server
    errors per route and UTC day.  Requests without a response count as requests only."""
    logged = requests.select("request_id", "route", utc_day(F.col("requested_at")).alias("day")).join(
        responses.select("request_id", "status", "response_ms"), "request_id", "left")

    def percentile(share: float):
        return F.expr(f"percentile_disc({share}) within group (order by response_ms)").cast("int")

    return logged.groupBy("route", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.count("response_ms").alias("timed"),
        percentile(0.5).alias("p50_ms"), percentile(0.95).alias("p95_ms"), percentile(0.99).alias("p99_ms"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"))


# Reference SQL (DuckDB dialect) over the log tables.
LATENCY_BY_ROUTE_SQL = """
SELECT route, CAST(requested_at AS DATE) AS day, count(*) AS requests, count(response_ms) AS timed,
       quantile_disc(response_ms, 0.5) AS p50_ms, quantile_disc(response_ms, 0.95) AS p95_ms,
       quantile_disc(response_ms, 0.99) AS p99_ms,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM api_requests LEFT JOIN api_responses USING (request_id)
GROUP BY ALL
"""
