"""Stage files between jobs: UTF-8 CSV with a header, read back with a declared schema.

Spark writes a folder of part files.  Values are quoted with ``"`` and a quote
inside a value is doubled; surrounding spaces are kept.  A byte-order mark is
produced, when wanted, by prefixing the first header name with U+FEFF, so each
part file starts with one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOM = "﻿"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# When reading, a quoted empty value is empty text and only an unquoted one is
# NULL; quoted values may hold line breaks.
READ_OPTIONS = CSV_OPTIONS | {"emptyValue": "", "nullValue": "\x00", "multiLine": "true", "lineSep": "\n"}

QUARTERLY_SCHEMA = "registro_ans string, ano int, trimestre int, valor_despesas decimal(28,2)"


def write_stage_csv(df: DataFrame, path: str, with_bom: bool = False) -> None:
    """Replace the stage folder ``path`` with ``df`` as CSV."""
    out = df
    if with_bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_stage_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stage folder with a declared schema (ids stay text, no inference).
    A leading byte-order mark is not part of any value."""
    options = dict(READ_OPTIONS, enforceSchema="true")
    return spark.read.schema(schema).options(**options).csv(path)
