"""Row numbering without funnelling a whole table (or a whole group) into one task.

``row_number() over (order by ...)`` with no partition sends every row to a
single task, and ``partition by`` a hot key sends that key's rows to one task.
Here rows are range-partitioned on (group keys, order keys) and sorted inside
each partition, so every task numbers its own slice.  A small table of row
counts per (partition, group) - at most one row per partition and group
boundary - turns local positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.session import checkpoint_root

_PART = "__rn_part"
_MONO = "__rn_mono"
_OFFSET = "__rn_offset"
_FIRST = "__rn_first"


def with_row_number(df: DataFrame, order_by: list[Column], name: str,
                    partition_by: list[str] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_by`` order, within
    ``partition_by`` groups if given.  Order keys should make rows unique.

    Adaptive execution may coalesce neighbouring ranges; the tags are taken
    after that and materialised, so every tag names one final partition.
    """
    groups = list(partition_by or [])
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    checkpoint_root(df.sparkSession)
    # The tags are materialised once in the shared checkpoint folder: range
    # bounds come from sampling, and shuffle fetch order is not fixed, so two
    # separate executions could split rows differently.  Both the counting
    # and the numbering branch read this one copy.
    ranged = (df.repartitionByRange(num_partitions, *sort_keys) if num_partitions
              else df.repartitionByRange(*sort_keys))
    tagged = (ranged
              .sortWithinPartitions(*sort_keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id())
              .checkpoint())
    counts = (tagged.groupBy(_PART, *groups)
              .agg(F.count(F.lit(1)).alias("__rn_n"), F.min(_MONO).alias(_FIRST)))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    renamed = {g: f"__rn_g{i}" for i, g in enumerate(groups)}
    offsets = counts.select(
        F.col(_PART).alias("__rn_opart"), *[F.col(g).alias(renamed[g]) for g in groups],
        _FIRST, F.coalesce(F.sum("__rn_n").over(before), F.lit(0)).alias(_OFFSET))
    if not groups:
        # One row per range partition: a size bound that does not grow with the data.
        offsets = F.broadcast(offsets)
    condition = [F.col(_PART) == F.col("__rn_opart")] + [
        F.col(g).eqNullSafe(F.col(renamed[g])) for g in groups]
    joined = tagged.join(offsets, on=condition, how="inner")
    return (joined.withColumn(name, (F.col(_OFFSET) + F.col(_MONO) - F.col(_FIRST) + 1)
                              .cast("long"))
            .drop(_PART, _MONO, _FIRST, _OFFSET, "__rn_opart", *renamed.values()))


def with_previous(df: DataFrame, key: str, order_by: list[Column], columns: list[str],
                  prefix: str = "previous_") -> DataFrame:
    """Add, for every row, ``columns`` of the row just before it within its
    ``key`` group in ``order_by`` order (NULL for a group's first row).

    Like ``lag()`` over ``partition by key``, but a key holding a large share
    of all rows is numbered across many tasks and the neighbour is found by
    an equi-join on (key, position), whose keys are unique."""
    numbered = with_row_number(df, order_by, "__pos", partition_by=[key])
    earlier = numbered.select(F.col(key).alias("__k"), (F.col("__pos") + 1).alias("__p"),
                              *[F.col(c).alias(prefix + c) for c in columns])
    joined = numbered.join(earlier, F.col(key).eqNullSafe(F.col("__k"))
                           & (F.col("__pos") == F.col("__p")), "left")
    return joined.drop("__k", "__p")


def with_next(df: DataFrame, key: str, order_by: list[Column], columns: list[str],
              prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the row just after each row within its ``key``
    group (NULL for the last row); the counterpart of ``with_previous``."""
    numbered = with_row_number(df, order_by, "__pos", partition_by=[key])
    later = numbered.select(F.col(key).alias("__k"), (F.col("__pos") - 1).alias("__p"),
                            *[F.col(c).alias(prefix + c) for c in columns])
    joined = numbered.join(later, F.col(key).eqNullSafe(F.col("__k"))
                           & (F.col("__pos") == F.col("__p")), "left")
    return joined.drop("__k", "__p")
