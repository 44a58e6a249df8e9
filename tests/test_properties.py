"""Property tests: generated inputs checked in one Spark pass against Python
references, and results that must not depend on partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake import queries as q
from helpers import VALID_CNPJS, normalize_rows, spark_rows

number_text = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, allow_nan=False, allow_infinity=False,
                places=4).map(lambda d: format(d, "f").replace(".", ",")),
    st.from_regex(r"\A[ ]?-?[0-9]{1,7}([.,][0-9]{0,3})?([eE][+-]?[0-9])?[ ]?\Z"),
    st.sampled_from(["1.234,56", "NaN", "inf", "n/d", "", " ", "-", ",", "1e", "++1"]),
    st.none())


date_text = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).flatmap(
        lambda d: st.sampled_from([d.strftime("%Y-%m-%d"), d.strftime("%Y-%m-%d 10:11:12"),
                                   d.strftime("%Y-%m-%dT00:00:00"), d.strftime("%d/%m/%Y"),
                                   d.strftime("%m/%d/%Y"), f"{d.month}/{d.day}/{d.year}"])),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.from_regex(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\Z"),
    st.sampled_from(["n/d", "", "2024-02-30", "31/02/2024"]), st.none())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(VALID_CNPJS), st.sampled_from([12, 13]), st.integers(0, 9)),
                min_size=50, max_size=200))
def test_cnpj_has_one_right_digit_in_each_check_position(spark, changes):
    from claimlake.functions import cnpj_digits, is_valid_cnpj
    rows = [(c[:at] + str(digit) + c[at + 1:], c[at] == str(digit)) for c, at, digit in changes]
    rows = [(f"{c[:2]}.{c[2:5]}.{c[5:8]}/{c[8:12]}-{c[12:]}", ok) for c, ok in rows]
    df = spark.createDataFrame(rows, "c string, ok boolean")
    assert df.where(is_valid_cnpj(cnpj_digits(F.col("c"))) != F.col("ok")).count() == 0


@pytest.mark.parametrize("partitions", ["1", "3", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    want_totals = normalize_rows(spark_rows(q.quarterly_totals(spark, sf001)))
    want_stats = normalize_rows(spark_rows(q.expense_stats_rows(spark, sf001)))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert normalize_rows(spark_rows(q.quarterly_totals(spark, sf001))) == want_totals
        assert normalize_rows(spark_rows(q.expense_stats_rows(spark, sf001))) == want_stats
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
