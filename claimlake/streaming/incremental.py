"""Resumable batch ingest of statement lines in arrival order.

Lines are taken in ``received_at`` order in fixed time slices aligned to the
epoch, ``[k * span, (k + 1) * span)``.  One scan of the not-yet-processed lines
computes every slice's partial totals per (registration, quarter); that small
table is checkpointed.  Slices are then applied in order: each adds its
partial totals to the stored quarterly totals (a new version of the keyed
table) and only then records as progress the newest arrival it counted, never
a later time, so lines that arrive in the same slice afterwards are still taken.  A restart reads
the last recorded progress and continues with the lines at or after it; a
slice whose totals were written but whose progress was not is simply redone,
building on the version before it, so no line is lost or counted twice.  All
copies of a repeated line share ``received_at`` and so fall in the same
slice, where each copy counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators import ledger
from claimlake.session import checkpoint_root
from claimlake.streaming import store
from claimlake.streaming.jobs import QUARTERLY_KEYS, QUARTERLY_SCHEMA

_DAY_MICROS = 86_400_000_000


def recorded_progress(spark, progress_path: str) -> tuple[int, int | None]:
    """(last batch number, its exclusive upper bound in epoch microseconds)."""
    markers = store.read_markers(spark, progress_path)
    if not markers:
        return -1, None
    last = max(markers, key=lambda name: int(name.split("-")[1]))
    return int(last.split("-")[1]), int(markers[last])


def incremental_ingest(lines: DataFrame, folder: str, slice_days: int = 180,
                       max_batches: int | None = None) -> DataFrame:
    """Process lines at or after the recorded progress, one time slice per
    batch (at most ``max_batches`` in this run); return the stored totals."""
    spark = lines.sparkSession
    totals_path, progress_path = f"{folder}/quarterly", f"{folder}/progress"
    batch, done_until = recorded_progress(spark, progress_path)
    pending = lines if done_until is None else lines.where(
        F.unix_micros("received_at") >= F.lit(done_until))
    span = slice_days * _DAY_MICROS
    sliced = pending.withColumn("__slice", F.floor(F.unix_micros("received_at") / F.lit(span)))
    checkpoint_root(spark)
    partials = (ledger.counted_lines(sliced)
                .groupBy("__slice", F.col("reg_ans").alias("registro_ans"), "ano", "trimestre")
                .agg(F.sum("amount").cast("decimal(28,2)").alias("valor_despesas"),
                     F.max(F.unix_micros("received_at")).alias("__newest"))
                .checkpoint())
    slices = partials.groupBy("__slice").agg(F.max("__newest")).orderBy("__slice").collect()
    for number, newest in slices[:max_batches] if max_batches is not None else slices:
        batch += 1
        part = partials.where(F.col("__slice") == number).drop("__slice", "__newest")
        store.apply_batch(spark, totals_path, QUARTERLY_SCHEMA, batch,
                          lambda base: store.add_by_key(base, part, QUARTERLY_KEYS,
                                                        "valor_despesas"))
        # Progress is recorded only after the slice's totals version is written.
        store.write_marker(spark, progress_path, f"batch-{batch:012d}", str(newest + 1))
    # The totals that match the recorded progress (a version written by a run
    # that stopped before recording it is redone later, not shown).
    return store.read_version(spark, totals_path, QUARTERLY_SCHEMA, before=batch + 1)
