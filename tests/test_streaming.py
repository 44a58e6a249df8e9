"""Streaming and incremental jobs end equal to the batch jobs, across stops and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from claimlake import queries as q
from claimlake.sources import tables
from claimlake.streaming.incremental import incremental_ingest
from helpers import normalize_rows, spark_rows


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in arrival order, one folder per part."""
    ranked = df.withColumn("__b", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for b in range(1, parts + 1):
        path = f"{folder}/part{b:03d}"
        ranked.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage_files(spark, paths, landing):
    """Copy written part folders' files into one landing folder (a file stream source)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{name}"))


@pytest.fixture(scope="module")
def base(sf0001):
    return sf0001


def test_incremental_ingest_resumes(spark, base, tmp_path):
    lines = tables.ledger_lines(spark, base)
    folder = str(tmp_path / "inc")
    incremental_ingest(lines, folder, slice_days=120, max_batches=3)
    partial = incremental_ingest(lines, folder, slice_days=120, max_batches=2)
    assert partial.count() > 0
    final = incremental_ingest(lines, folder, slice_days=120)
    rerun = incremental_ingest(lines, folder, slice_days=120)
    want = normalize_rows(spark_rows(q.quarterly_totals(spark, base)))
    assert normalize_rows(spark_rows(final)) == want
    assert normalize_rows(spark_rows(rerun)) == want


def test_incremental_ingest_redoes_a_batch_whose_progress_was_lost(spark, base, tmp_path):
    lines = tables.ledger_lines(spark, base)
    folder = tmp_path / "inc"
    incremental_ingest(lines, str(folder), slice_days=120, max_batches=3)
    markers = sorted((folder / "progress").iterdir())
    # Simulate a stop after the third batch's totals were written but before
    # its progress was recorded: the test removes the marker it caused.
    last = [m for m in markers if m.name.startswith("batch-")][-1]
    last.unlink()
    final = incremental_ingest(lines, str(folder), slice_days=120)
    want = normalize_rows(spark_rows(q.quarterly_totals(spark, base)))
    assert normalize_rows(spark_rows(final)) == want
