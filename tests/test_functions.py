"""Scalar column functions on hand-worked inputs."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from claimlake.functions import (amount_class, cnpj_digits, cnpj_invalid_reason, is_valid_cnpj,
                                 parse_amount, repair_mojibake, strip_text, year_quarter)
from helpers import VALID_CNPJS


def _one(spark, value, build, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(build(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize("text,expected", [
    ("1234,56", D("1234.56")), ("1e3", D("1000.00")), ("1234", D("1234.00")),
    ("  7770,56 ", D("7770.56")), ("1234.565", D("1234.57")), ("1.234,56", D("0.00")),
    ("-5,00", D("0.00")), ("NaN", D("0.00")), ("inf", D("0.00")), ("n/d", D("0.00")),
    ("", D("0.00")), (None, D("0.00")),
    ("\u00a012,50\u00a0", D("12.50"))])
def test_parse_amount(spark, text, expected):
    assert _one(spark, text, parse_amount) == expected


@pytest.mark.parametrize("text,expected", [
    (None, "missing"), ("   ", "missing"), ("1.234,56", "thousands_separator"),
    ("-12.345.678,9", "thousands_separator"), ("NaN", "not_a_number"), ("n/d", "not_a_number"),
    ("-5,00", "negative"), ("-0,00", "valid"), ("12,5", "valid"), ("1e3", "valid")])
def test_amount_class(spark, text, expected):
    assert _one(spark, text, amount_class) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-04-01", (2024, 2)), ("2024-04-01 10:00:00", (2024, 2)),
    ("2024-04-01T10:00:00", (2024, 2)), ("13/04/2024", (2024, 2)), ("01/04/2024", (2024, 1)),
    ("12/31/2023", (2023, 4)), ("2024-02-30", (None, None)), ("n/d", (None, None)),
    ("", (None, None)), (None, (None, None)), ("2024-4-1", (None, None))])
def test_year_quarter(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    ano, tri = year_quarter(F.col("v"))
    row = df.select(ano.alias("a"), tri.alias("t")).collect()[0]
    assert (row.a, row.t) == expected


@pytest.mark.parametrize("cnpj,valid,reason", [
    ("11222333000181", True, None), ("11.222.333/0001-81", True, None),
    ("00000000000191", True, None), ("11222333000171", False, "check_digit_13"),
    ("11222333000182", False, "check_digit_14"), ("00000000000000", False, "repeated_digit"),
    ("191", False, "length"), ("112223330001810", False, "length"), ("", False, "length"),
    (None, False, "missing")])
def test_cnpj(spark, cnpj, valid, reason):
    df = spark.createDataFrame([(cnpj,)], "c string").withColumn("d", cnpj_digits(F.col("c")))
    row = df.select(is_valid_cnpj(F.col("d")).alias("ok"),
                    cnpj_invalid_reason(F.col("c"), F.col("d")).alias("why")).collect()[0]
    assert row.ok is valid
    assert (row.why if not valid else None) == reason


def test_known_cnpjs_are_valid(spark):
    df = spark.createDataFrame([(c,) for c in VALID_CNPJS], "c string")
    assert df.where(~is_valid_cnpj(cnpj_digits(F.col("c")))).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("SAÚDE".encode("utf-8").decode("latin-1"), "SAÚDE"), ("SAÚDE", "SAÚDE"),
    ("SAÃšDE", "SAÃšDE"), ("ab", "ab"), (None, None), ("日本", "日本"),
    ("name ends in a separator\u2028", "name ends in a separator\u2028")])
def test_repair_mojibake(spark, text, expected):
    assert _one(spark, text, repair_mojibake) == expected


def test_repair_round_trip(spark):
    """Any text damaged by a UTF-8-as-Latin-1 read is restored exactly."""
    samples = ["ASSISTÊNCIA MÉDICA", "Coração & Cia", "ÇÃO", "plain", "Ñandú", "€ 100"]
    damaged = [(s.encode("utf-8").decode("latin-1"), s) for s in samples]
    df = spark.createDataFrame(damaged, "bad string, good string")
    assert all(r.fixed == r.good for r in
               df.select(repair_mojibake(F.col("bad")).alias("fixed"), "good").collect())


@pytest.mark.parametrize("text,expected", [
    ("\t a ", "a"), ("  x  y  ", "x  y"), (" z　", "z"), ("\x1cw\x1f", "w"),
    (None, None), ("", "")])
def test_strip_text(spark, text, expected):
    assert _one(spark, text, strip_text) == expected
