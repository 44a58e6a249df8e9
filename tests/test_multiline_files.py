"""CSV files whose quoted fields hold line breaks, cut into splits anywhere."""

from __future__ import annotations

import csv
import random

import pytest
from claimlake.sources.files import read_statement_files


def test_records_run_on_over_batches_and_files_are_read_once(spark, tmp_path, capsys):
    # Made-up values; records of several lines lie across the ends of batches.
    rows = [f'"{i}";"a\n\nb{i}"' for i in range(50)]
    (tmp_path / "a.csv").write_text("\n".join(["REG_ANS;DESCRICAO", *rows]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        lines = read_statement_files(spark, str(tmp_path))
        found = {(row.REG_ANS, row.DESCRICAO) for row in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {(str(i), f"a\n\nb{i}") for i in range(50)}
    lines.explain()
    assert "FileScan text" not in capsys.readouterr().out
