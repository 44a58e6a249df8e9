"""Building blocks shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.session import job_folder

# Slices that one key's rows are dealt into before they are totalled or joined.
SLICES = 128
_SLICE = "__slice"


def release_memory() -> None:
    """Give back what earlier batches left in Arrow's memory pool and in freed
    arrays.  Worker processes live on from job to job and would keep it all along."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def packed(columns: list[str]) -> Column:
    """A struct of the named columns, whatever characters their names hold."""
    quoted = [name.replace("`", "``") for name in columns]
    return F.struct(*[F.col(f"`{name}`") for name in quoted])


class Workspace:
    """Tables that one run writes below the shared checkpoint folder.

    Storing an intermediate result cuts its lineage: a lost executor's work is
    recomputed from these files, and values such as row numbers stay fixed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_folder(spark, job)
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        self._count += 1
        path = f"{self.folder}/{self._count:04d}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def with_key_totals(rows: DataFrame, keys: list[str], deal_by: Column,
                    totals: dict[str, tuple[Column, Callable[[Column], Column]]],
                    at_least: Column | None = None) -> DataFrame:
    """Add totals over all rows with equal ``keys`` to every row.

    ``totals`` maps a name to (aggregate over rows, function combining partial
    aggregates).  Rows of a key are dealt into slices by ``deal_by``, totalled
    per slice, and only those partial rows (at most ``SLICES`` per key) meet in
    one task, so a key that holds a third of all rows is still spread out.
    ``at_least`` filters the totals; rows of keys that it rejects keep NULLs.
    ``keys`` must not be NULL.
    """
    dealt = rows.withColumn(_SLICE, F.pmod(F.xxhash64(deal_by), F.lit(SLICES)).cast("int"))
    partial = dealt.groupBy(*keys, _SLICE).agg(
        *[aggregate.alias(name) for name, (aggregate, _) in totals.items()])
    whole = Window.partitionBy(*keys)
    combined = partial.select(
        *keys, _SLICE, *[combine(F.col(name)).over(whole).alias(name)
                         for name, (_, combine) in totals.items()])
    if at_least is not None:
        combined = combined.where(at_least)
    return dealt.join(combined, [*keys, _SLICE],
                      "inner" if at_least is None else "left").drop(_SLICE)


def numbered_in_place(work: Workspace, rows: DataFrame, key: str, order: list[Column],
                      name: str) -> DataFrame:
    """Store ``rows`` and add ``name``: 0-based positions, gapless within ``key``.

    Rows stay in their partitions.  They are sorted there by ``key`` and
    ``order``, and a table of row counts per partition and key turns local
    positions into global ones, so nothing but that table is shuffled.  It is
    broadcast, so ``key`` should have few values.  ``key`` must not be NULL.
    """
    stored = work.store(rows.sortWithinPartitions(key, *order)
                        .withColumn("__part", F.spark_partition_id())
                        .withColumn("__at", F.monotonically_increasing_id()))
    counts = stored.groupBy("__part", key).agg(F.count(F.lit(1)).alias("__n"),
                                               F.min("__at").alias("__first"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    return (stored.join(F.broadcast(offsets), ["__part", key])
            .withColumn(name, F.col("__before") + F.col("__at") - F.col("__first"))
            .drop("__part", "__at", "__first", "__before"))
