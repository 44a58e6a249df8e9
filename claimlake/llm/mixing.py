"""Interleaving sources so that every stretch of the corpus has the target mix.

Each source is cut into blocks of equal row counts.  By its target weight w the
i-th block of a source may run from slot floor((i-1)/w) on and must have run by
slot ceil(i/w).  Choosing the released block with the earliest deadline for
every slot meets all deadlines, so at any point each source is less than one
block away from its target share (proportionate-fair scheduling).

Weights are whole numbers of slots per period, hence the schedule repeats and
one period of it, a table of fixed size, places any number of blocks.  Every
document is placed exactly once.  When a source runs out, the others close up
and keep their weights relative to each other.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import Workspace, numbered_in_place, packed

BLOCK_ROWS = 64
SLOTS_PER_PERIOD = 1000
# Exponent of the default weights: sources count by the square root of their rows,
# so that a dominant source does not drown the small ones.
SIZE_EXPONENT = 0.5


def whole_weights(weights: dict[str, float], slots: int) -> dict[str, int]:
    """Slots per period of each source: at least one each, ``slots`` in total."""
    if len(weights) > slots:
        raise ValueError(f"{len(weights)} sources need at least as many slots, not {slots}")
    spare, total = slots - len(weights), math.fsum(weights.values())
    exact = {s: spare * w / total for s, w in weights.items()}
    given = {s: 1 + math.floor(x) for s, x in exact.items()}
    most_short = sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))
    for source in most_short[:slots - sum(given.values())]:
        given[source] += 1
    return given


def one_period(weights: dict[str, int]) -> list[tuple[str, int]]:
    """(source, block within the period) for each slot, by earliest deadline."""
    slots = sum(weights.values())
    coming = sorted(((i * slots) // w, -(-(i + 1) * slots // w), source, i)
                    for source, w in weights.items() for i in range(w))
    order, ready, at = [], [], 0
    for slot in range(slots):
        while at < len(coming) and coming[at][0] <= slot:
            heapq.heappush(ready, coming[at][1:])
            at += 1
        _, source, block = heapq.heappop(ready)
        order.append((source, block))
    return order


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                source: str = "source", doc_id: str = "doc_id", carry: list[str] | None = None,
                block_rows: int = BLOCK_ROWS, slots: int = SLOTS_PER_PERIOD) -> DataFrame:
    """Place every document in one mixed order.

    ``weights`` gives the target weight of each source; without it, or for
    sources it leaves out, the weight is the source's row count to the power
    ``SIZE_EXPONENT``.  NULL is a source of its own.  Sources are named data sets, so
    their counts fit on the driver; more than ``slots`` of them raise an error.

    Returns ``document`` (struct of the ``carry`` columns, all by default),
    ``source``, ``block`` (of that source), ``slot`` (of the schedule) and
    ``position`` (0-based and gapless over all rows).
    """
    spark = docs.sparkSession
    columns = carry if carry is not None else docs.columns
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))
    keyed = docs.select(packed(columns).alias("document"), F.col(source).alias("source"),
                        key.alias("key"), F.xxhash64(F.col(doc_id)).alias("deal"))
    placed = numbered_in_place(Workspace(spark, "mixing"), keyed, "key", [F.col("deal")], "at")
    rows = {r["key"]: r["n"] for r in
            docs.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).collect()}
    given = {"null" if s is None else f"={s}": w for s, w in (weights or {}).items()}
    share = whole_weights({s: given.get(s, n ** SIZE_EXPONENT) for s, n in rows.items()},
                          slots) if rows else {}

    # For each slot of the period: its block and how many blocks each source had before it.
    before, table = dict.fromkeys(share, 0), []
    for slot, (name, block) in enumerate(one_period(share) if share else []):
        table.append((name, block, slot, list(before.values())))
        before[name] += 1
    period = F.broadcast(spark.createDataFrame(  # ``slots`` rows, whatever the corpus size
        table, "key string, turn int, place int, earlier array<int>"))
    per_period = F.create_map(*[F.lit(x) for pair in share.items() for x in pair]) if share \
        else F.create_map(F.lit(""), F.lit(1))

    block = F.floor(F.col("at") / block_rows)
    cycle = F.floor(F.col("block") / F.col("share"))
    timed = (placed.withColumn("block", block).withColumn("share", per_period[F.col("key")])
             .withColumn("cycle", cycle)
             .withColumn("turn", (F.col("block") % F.col("share")).cast("int"))
             .join(period, ["key", "turn"]))
    ahead = F.lit(0).cast("long")
    for i, (name, each) in enumerate(share.items()):
        ahead += F.least(F.lit(rows[name]),
                         (F.col("cycle") * each + F.col("earlier")[i]) * block_rows)
    return timed.select("document", "source", F.col("block").cast("long").alias("block"),
                        (F.col("cycle") * sum(share.values()) + F.col("place")).cast("long").alias("slot"),
                        (ahead + F.col("at") % block_rows).cast("long").alias("position"))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The documents with their columns unchanged, sorted so that files written
    from the result hold the mixed order from the first file to the last."""
    mixed = mix_sources(docs, weights)
    return (mixed.repartitionByRange("position").sortWithinPartitions("position")
            .select("document.*"))
