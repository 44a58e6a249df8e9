"""Balanced label propagation: linked documents move to common shards.

Documents with equal texts are linked.  They start out dealt evenly over the
shards.  In each round every document looks at the shards of the documents it
is linked with and asks to move to the most frequent one.  Moves are granted
as exchanges only: a document that comes in is matched by one that leaves,
either a linked one that wants to go the other way or an unlinked one that
does not mind.  So row counts stay at most one apart throughout.

Links are kept as stars around a shared text, never as pairs.  A text whose
copies would fill more than half a shard is split into several stars.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import Workspace, numbered_in_place, packed, with_key_totals
from claimlake.operators.ranking import with_row_number

MOST_ROUNDS = 8


def exchanges(wishes: dict[tuple[int, int], int], free: dict[int, int]
              ) -> tuple[dict[tuple[int, int], int], dict[int, list[tuple[int, int]]]]:
    """How many wished moves (from, to) can be granted, and where unlinked
    documents of each shard go in return, as (new shard, count)."""
    granted, spare = dict.fromkeys(wishes, 0), dict(free)
    returns: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for (start, end), wanted in sorted(wishes.items()):
        swapped = min(wanted, wishes.get((end, start), 0))
        filled = min(wanted - swapped, spare.get(end, 0))
        granted[start, end] = swapped + filled
        if filled:
            spare[end] -= filled
            returns[end].append((start, filled))
    return granted, returns


def assign_shards(docs: DataFrame, shards: int = 8, text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """Put every document into a shard; row counts are at most one apart.

    Returns ``document`` (struct of the ``carry`` columns, all by default),
    ``shard`` and ``slot`` (0-based, gapless within the shard).  NULL texts
    count as empty, and all of them are linked with each other.
    """
    work = Workspace(docs.sparkSession, "sharding")
    columns = carry if carry is not None else docs.columns
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    start = docs.select(packed(columns).alias("document"), F.sha2(body, 256).alias("star"),
                        F.lit(0).alias("all"))
    dealt = work.store(numbered_in_place(work, start, "all", [F.col("star")], "row").drop("all"))
    total = dealt.count()
    half = max(1, total // (2 * shards))
    sized = with_key_totals(dealt.select("row", "star"), ["star"], F.col("row"),
                            {"members": (F.count(F.lit(1)), F.sum)})
    part = F.pmod(F.xxhash64("row"), F.ceil(F.col("members") / half))
    labels = work.store(sized.select(
        "row", F.struct("star", part.alias("part")).alias("star"),
        (F.col("members") > 1).alias("linked"), (F.col("row") % shards).cast("int").alias("shard")))

    last = None
    for _ in range(MOST_ROUNDS):
        votes = with_key_totals(
            labels.where("linked"), ["star"], F.col("row"),
            {f"in{s}": (F.count(F.when(F.col("shard") == s, 1)), F.sum) for s in range(shards)})
        # Ties go to a shard that depends on the text, which spreads them.
        best = F.array_max(F.array(*[F.struct(
            F.col(f"in{s}").alias("n"), F.pmod(F.xxhash64("star.star", F.lit(s)), F.lit(1024)).alias("tie"),
            F.lit(s).alias("shard")) for s in range(shards)]))
        asked = votes.select("row", "star", "linked", "shard", best["shard"].alias("goal"))
        unlinked = labels.where(~F.col("linked")).withColumn("goal", F.col("shard"))
        asked = work.store(asked.unionByName(unlinked).withColumn(
            "cell", F.when(~F.col("linked"), F.col("shard") - shards)
            .when(F.col("goal") != F.col("shard"), F.col("shard") * shards + F.col("goal"))))
        # At most shards * (shards + 1) rows, whatever the corpus size.
        cells = {r["cell"]: r["n"] for r in asked.where("cell is not null").groupBy("cell").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        wishes = {divmod(c, shards): n for c, n in cells.items() if c >= 0}
        cut = sum(wishes.values())
        if not cut or (last is not None and cut >= last):
            break
        last = cut
        granted, returns = exchanges(wishes, {c + shards: n for c, n in cells.items() if c < 0})
        moves = [(s * shards + e, 0, n, e) for (s, e), n in granted.items() if n]
        for shard, targets in returns.items():
            begin = 0
            for target, n in targets:
                moves.append((shard - shards, begin, begin + n, target))
                begin += n
        if not moves:
            break
        ranked = with_row_number(asked.where("cell is not null"), [F.col("star"), F.col("row")],
                                 "rank", partition_by=["cell"])
        target = F.col("shard")
        for cell, begin, end, shard in moves:
            target = F.when((F.col("cell") == cell) & (F.col("rank") > begin) & (F.col("rank") <= end),
                            F.lit(shard)).otherwise(target)
        moved = ranked.select("row", "star", "linked", target.alias("shard"))
        labels = work.store(moved.unionByName(
            asked.where("cell is null").select("row", "star", "linked", "shard")))

    placed = dealt.select("document", "row").join(labels.select("row", "shard"), "row")
    return numbered_in_place(work, placed, "shard", [F.col("row")], "slot").select(
        "document", "shard", "slot")
