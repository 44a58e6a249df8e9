"""Near-duplicate embeddings over a robust-pruned neighbour graph.

Vectors are dealt into overlapping shards, each around one centroid.  Every
shard builds a flat graph: nearest neighbours and a few far ones, pruned so that
no edge leads where a shorter one already does.  The adjacency lists of all
shards are united, and each vector then searches its shards: greedily from
several medoids to its own surroundings, then outwards for as long as the
cosine stays near the threshold.  All links are verified in double precision, and a
sample of vectors is audited against all others.  Should the graph search miss too
many of their links even with wider shards, shards are compared directly and widened
to everything that a link can reach, which finds all links.

Vectors so close to a centroid that any two of them must be linked form a core.
They are counted, not compared with each other, so a vector with very many near
copies is no hot spot.  Shards that are too large for a graph, or where cores meet,
are dealt into parts, and each two parts are compared directly in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlake.llm.common import Workspace, with_key_totals
from claimlake.llm.components import connected_components

SIMILARITY = 0.9
# Any two vectors this close to a centre are linked: half the angle of SIMILARITY.
CORE = math.sqrt((1 + SIMILARITY) / 2) + 1e-9
# A vector linked to a member of a core is at least this close to its centre.
REACH = math.cos(1.5 * math.acos(SIMILARITY)) - 1e-9
# Vectors that centroids are fitted on, and vectors compared with all others in an audit, at most.
CENTROID_SAMPLE = 20_000
AUDIT_SAMPLE = 1_000
LEAST_RECALL = 0.95
SHARD_ROWS = 1_000
# Rows of a shard that one task searches, and of a part of a larger shard.
MOST_ROWS = 4 * SHARD_ROWS
PART_ROWS = 2 * SHARD_ROWS
OVERLAP = 3
NEIGHBOURS = 24
FAR_NEIGHBOURS = 12
DETOUR = 1.2
MEDOIDS = 32
BEAM = 16
# While widening, vectors this much below the threshold still lead on.
SLACK = 0.05
BLOCK = 512


def unit_vector(vector: Column) -> Column:
    """Column of vectors scaled to length one.  NULL for vectors that are NULL
    or zero or that have NULL or non-finite components."""
    @arrow_udf("array<double>")
    def scale(vectors: pa.Array) -> pa.Array:
        scaled = []
        for values in (v.as_py() for v in vectors):
            row = np.array([np.nan if x is None else x for x in values or [np.nan]], np.float64)
            with np.errstate(all="ignore"):
                row = row / np.abs(row).max()
                row = row / np.linalg.norm(row)
            scaled.append(row if np.isfinite(row).all() else None)
        return pa.array(scaled, pa.list_(pa.float64()))
    return scale(vector)


def fit_centroids(sample: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """Spherical k-means on unit vectors.  Of centroids that end up close
    together one is kept, so a dense spot has a single centroid."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(8):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    close = np.triu(centres @ centres.T >= SIMILARITY, 1)
    return centres[~close.any(axis=0)]


def build_graph(vectors: np.ndarray, seed: int = 11) -> list[np.ndarray]:
    """Adjacency lists of unit vectors.  Of the nearest vectors and some far
    ones, taken by distance, one stays only if no edge kept before leads to it
    by a short detour."""
    size, random, lists = len(vectors), np.random.default_rng(seed), []
    near = min(NEIGHBOURS, size - 1)
    for begin in range(0, size if near else 0, BLOCK):
        block = np.arange(begin, min(size, begin + BLOCK))
        cosine = vectors[block] @ vectors.T
        cosine[np.arange(len(block)), block] = -2
        found = np.concatenate([np.argpartition(-cosine, near - 1, axis=1)[:, :near],
                                random.integers(0, size, (len(block), FAR_NEIGHBOURS))], axis=1)
        order = np.argsort(-np.take_along_axis(cosine, found, 1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        own = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(cosine, found, 1)))
        around = vectors[found]
        between = np.sqrt(np.maximum(0, 2 - 2 * around @ around.transpose(0, 2, 1)))
        kept = found != block[:, None]
        for i in range(found.shape[1] - 1):
            detour = DETOUR * between[:, i, i + 1:] <= own[:, i + 1:]
            kept[:, i + 1:] &= ~(detour & kept[:, i:i + 1])
        lists += [np.unique(row[keep]) for row, keep in zip(found, kept)]
    return lists or [np.empty(0, np.int64)] * size


def medoids(vectors: np.ndarray, count: int = MEDOIDS, seed: int = 13) -> np.ndarray:
    """Members nearest to the mean of their group, for groups around random members."""
    random = np.random.default_rng(seed)
    seeds = random.choice(len(vectors), min(count, len(vectors)), replace=False)
    group = np.argmax(vectors @ vectors[seeds].T, axis=1)
    sums = np.zeros((len(seeds), vectors.shape[1]))
    np.add.at(sums, group, vectors)
    fit = np.einsum("nd,nd->n", vectors, sums[group])
    order = np.lexsort((-fit, group))
    return order[np.append(True, np.diff(group[order]) > 0)]


def search_graph(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int = BEAM
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, other) of members with a cosine of at least ``SIMILARITY``
    that a search over ``edges`` finds (adjacency lists padded with -1)."""
    size, entries = len(vectors), medoids(vectors)
    light = vectors.astype(np.float32)
    found_q, found_v = [], []
    for begin in range(0, len(queries), BLOCK):
        query = queries[begin:begin + BLOCK]
        aim = light[query]
        ids = np.tile(entries, (len(query), 1))
        near = aim @ light[entries].T
        if ids.shape[1] < beam:
            spare = beam - ids.shape[1]
            ids = np.pad(ids, ((0, 0), (0, spare)), constant_values=-1)
            near = np.pad(near, ((0, 0), (0, spare)), constant_values=-3)
        top = np.argsort(-near, axis=1)[:, :beam]
        ids, near = np.take_along_axis(ids, top, 1), np.take_along_axis(near, top, 1)
        fresh = ids >= 0
        while True:
            active = np.flatnonzero(fresh.any(axis=1))
            if not len(active):
                break
            best = np.argmax(np.where(fresh[active], near[active], -4), axis=1)
            fresh[active, best] = False
            reached = edges[ids[active, best]]
            cosine = np.einsum("ard,ad->ar", light[reached], aim[active])
            known = (reached[:, :, None] == ids[active][:, None, :]).any(axis=2)
            cosine[known | (reached < 0)] = -3
            all_ids = np.concatenate([ids[active], reached], axis=1)
            all_near = np.concatenate([near[active], cosine], axis=1)
            all_fresh = np.concatenate([fresh[active], cosine > -2], axis=1)
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(all_ids, top, 1)
            near[active] = np.take_along_axis(all_near, top, 1)
            fresh[active] = np.take_along_axis(all_fresh, top, 1)
        # Widen from everything near the range until no further member is in it.
        at, slot = np.nonzero(near >= SIMILARITY - SLACK)
        seen = front = np.unique(at * size + ids[at, slot])
        while len(front):
            at, member = np.divmod(front, size)
            reached = edges[member]
            pair = np.unique((at[:, None] * size + reached)[reached >= 0])
            pair = np.setdiff1d(pair, seen, assume_unique=True)
            at, member = np.divmod(pair, size)
            cosine = np.einsum("nd,nd->n", light[member], aim[at])
            front = pair[cosine >= SIMILARITY - SLACK]
            seen = np.union1d(seen, front)
        at, member = np.divmod(seen, size)
        exact = np.einsum("nd,nd->n", vectors[query[at]], vectors[member]) >= SIMILARITY
        exact &= query[at] != member
        found_q.append(query[at[exact]])
        found_v.append(member[exact])
    empty = [np.empty(0, np.int64)]
    return np.concatenate(found_q or empty), np.concatenate(found_v or empty)


def _local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest member that each of ``size`` members reaches over the links."""
    root = np.arange(size)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _shard_edges(members: pd.DataFrame) -> pd.DataFrame:
    rows = members["row"].to_numpy()
    lists = build_graph(np.stack(members["unit"].to_numpy()))
    return pd.DataFrame({"row": rows, "edges": [rows[around] for around in lists]})


def _shard_links(beam: int):
    def search(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("row", ignore_index=True)
        rows, core = members["row"].to_numpy(), members["core"].to_numpy()
        shard = int(members["shard"].iloc[0])
        width = members["shards"].map(len).max()
        shards = np.stack([np.pad(np.asarray(s), (0, width - len(s)), constant_values=-1)
                           for s in members["shards"]])
        edges = np.full((len(rows), max(1, members["edges"].map(len).max())), -1)
        for i, around in enumerate(members["edges"]):
            at = np.minimum(np.searchsorted(rows, around), len(rows) - 1)
            at = at[rows[at] == around]
            edges[i, :len(at)] = at
        a, b = search_graph(np.stack(members["unit"].to_numpy()), edges, np.flatnonzero(core != shard), beam)
        pair = np.unique(np.minimum(a, b) * len(rows) + np.maximum(a, b))
        a, b = np.divmod(pair, len(rows))
        root = _local_roots(a, b, len(rows))
        # A pair that meets in several shards counts in the first only.
        counts = (core[a] != core[b]) | (core[a] < 0)
        for i in range(width):
            earlier = (shards[a, i] >= 0) & (shards[a, i] < shard)
            counts &= ~(earlier & (shards[a, i][:, None] == shards[b]).any(axis=1))
        links = np.bincount(a[counts], minlength=len(rows)) + np.bincount(b[counts], minlength=len(rows))
        return pd.DataFrame({"row": rows, "links": links, "root": rows[root]})[
            lambda found: (found["links"] > 0) | (found["root"] != found["row"])]
    return search


def _part_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links between two parts of a shard, or within one, by direct comparison."""
    members = members.sort_values("row", ignore_index=True)
    rows, core, part = (members[c].to_numpy() for c in ("row", "core", "part"))
    shard, size = int(members["shard"].iloc[0]), len(members)
    vectors = np.stack(members["unit"].to_numpy())
    # Which earlier shards hold each row: a pair that met there is counted there.
    at = np.repeat(np.arange(size), members["shards"].map(len))
    held = np.concatenate(members["shards"].to_numpy())
    at, held = at[held < shard], held[held < shard]
    names, column = np.unique(held, return_inverse=True)
    earlier = np.zeros((size, len(names)), np.float32)
    earlier[at, column] = 1
    left = np.flatnonzero(part == members["low"].iloc[0])
    right = np.flatnonzero(part == members["high"].iloc[0])
    links, root = np.zeros(size, np.int64), np.arange(size)
    for begin in range(0, len(left), BLOCK):
        block = left[begin:begin + BLOCK]
        near = vectors[block] @ vectors[right].T >= SIMILARITY
        near &= (core[block][:, None] != core[right]) | (core[block] < 0)[:, None]
        if members["low"].iloc[0] == members["high"].iloc[0]:
            near &= block[:, None] < right
        a, b = np.nonzero(near)
        root = _local_roots(np.append(block[a], np.arange(size)), np.append(right[b], root), size)
        near &= earlier[block] @ earlier[right].T == 0
        links[block] += near.sum(axis=1)
        links[right] += near.sum(axis=0)
    return pd.DataFrame({"row": rows, "links": links, "root": rows[root]})[
        lambda found: (found["links"] > 0) | (found["root"] != found["row"])]


def _cosines(vectors: pa.Array, aims: np.ndarray) -> np.ndarray:
    """Cosines of a column of unit vectors with each row of ``aims``."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), aims.shape[1]) @ aims.T


def _link_reach(units: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each centre the least cosine with it that a vector linked to one of
    the centre's nearest vectors can have."""
    @arrow_udf("struct<centre: int, cosine: double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        near = _cosines(vectors, centres)
        return pa.StructArray.from_arrays([pa.array(near.argmax(axis=1), pa.int32()), pa.array(near.max(axis=1))],
                                          ["centre", "cosine"])
    farthest = units.select(nearest("unit").alias("n")).groupBy("n.centre").agg(F.min("n.cosine").alias("cosine"))
    reach = np.full(len(centres), 2.0)
    for row in farthest.collect():
        angle = math.acos(max(-1.0, min(1.0, row["cosine"]))) + math.acos(SIMILARITY)
        reach[row["centre"]] = math.cos(min(math.pi, angle)) - 1e-9
    return reach


def _search_shards(work: Workspace, units: DataFrame, centres: np.ndarray, overlap: int,
                   beam: int) -> DataFrame:
    """Per vector its number of links, and per link group its smallest row:
    (row, links, root).  A vector can have several rows.  Without ``overlap``
    shards hold all that their members can be linked with, and are compared directly."""
    reach = np.full(len(centres), REACH) if overlap else _link_reach(units, centres)

    @arrow_udf("struct<core: int, shards: array<int>>")
    def place(vectors: pa.Array) -> pa.Array:
        near = _cosines(vectors, centres)
        close = near.max(axis=1, initial=-1) >= CORE
        rank = np.argsort(np.argsort(-near, axis=1), axis=1)
        held = (near >= reach) | (rank < np.where(close, 1, max(1, overlap))[:, None])
        return pa.array([{"core": int(r.argmin()) if c else -1, "shards": np.flatnonzero(h)}
                         for r, c, h in zip(rank, close, held)],
                        pa.struct([("core", pa.int32()), ("shards", pa.list_(pa.int32()))]))

    placed = work.store(units.select("row", "unit", place("unit").alias("p")).select("row", "unit", "p.*"))
    spread = placed.withColumn("shard", F.explode("shards"))
    own = F.col("core") == F.col("shard")
    # Where cores meet, most pairs are links, and a graph search saves nothing.
    sizes = work.store(spread.groupBy("shard").agg(
        F.count_if(own).alias("own"), F.count_if(~own).alias("others"),
        F.count_if(~own & (F.col("core") >= 0)).alias("guests")).select(
        "shard", ((F.col("own") + F.col("others") <= MOST_ROWS) & (F.col("guests") == 0) & F.lit(overlap > 0))
        .alias("whole"),
        F.ceil(F.col("others") / PART_ROWS).cast("int").alias("n_others"),
        F.ceil(F.col("own") / MOST_ROWS).cast("int").alias("n_own")))
    sized = spread.join(F.broadcast(sizes), "shard")
    members = work.store(sized.where("whole").select("shard", "row", "unit", "core", "shards"))
    edges = (members.select("shard", "row", "unit").groupBy("shard")
             .applyInPandas(_shard_edges, "row long, edges array<long>")
             .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    found = members.join(edges, "row").groupBy("shard").applyInPandas(
        _shard_links(beam), "row long, links long, root long")
    # Parts of the shard's own core come last and do not meet each other.
    dealt = F.xxhash64("row")
    part = F.when(own, F.col("n_others") + F.pmod(dealt, F.col("n_own"))).otherwise(
        F.pmod(dealt, F.col("n_others"))).cast("int")
    met = sized.where("not whole").withColumn("part", part).withColumn("other", F.explode(F.filter(
        F.sequence(F.lit(0), F.col("n_others") + F.col("n_own") - 1),
        lambda i: (i < F.col("n_others")) | (F.col("part") < F.col("n_others")))))
    direct = met.select("shard", "row", "unit", "core", "shards", "part", F.least("part", "other").alias("low"),
                        F.greatest("part", "other").alias("high")).groupBy("shard", "low", "high").applyInPandas(
        _part_links, "row long, links long, root long")
    core = with_key_totals(placed.where("core >= 0").select("row", "core"), ["core"], F.col("row"), {
        "n": (F.count(F.lit(1)), F.sum), "root": (F.min("row"), F.min)})
    return work.store(found.unionByName(direct).unionByName(
        core.select("row", (F.col("n") - 1).alias("links"), "root")))


def audit_recall(units: DataFrame, found: DataFrame, sample: pd.DataFrame) -> float:
    """Share of a vector's true links, by comparison with all vectors, that
    ``found`` (row, links) has, on average over the linked vectors of ``sample``."""
    aims = np.stack(sample["unit"].to_numpy())

    @arrow_udf("array<int>")
    def near(vectors: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(hits) for hits in _cosines(vectors, aims) >= SIMILARITY],
                        pa.list_(pa.int32()))

    true = units.select(F.explode(near("unit")).alias("i")).groupBy("i").count().toPandas()
    wanted = pd.Series(true["count"].to_numpy() - 1, sample["row"].to_numpy()[true["i"]])
    chosen = found.where(F.col("row").isin(sample["row"].tolist())).groupBy("row").agg(
        F.sum("links").alias("links")).toPandas().set_index("row")["links"]
    wanted = wanted[wanted > 0]
    have = np.minimum(wanted, chosen.reindex(wanted.index, fill_value=0))
    return float((have / wanted).mean()) if len(wanted) else 1.0


def _link_units(work: Workspace, units: DataFrame, count: int) -> tuple[DataFrame, float]:
    """Links of ``count`` unit vectors of one length, as ``_search_shards`` gives
    them, and their audited recall."""
    drawn = units.orderBy(F.xxhash64("row")).limit(CENTROID_SAMPLE).toPandas()
    centres = fit_centroids(np.stack(drawn["unit"].to_numpy()), math.ceil(count / SHARD_ROWS))
    for widening in (1, 2, 4):
        found = _search_shards(work, units, centres, min(widening * OVERLAP, len(centres)), widening * BEAM)
        recall = audit_recall(units, found, drawn.head(AUDIT_SAMPLE))
        if recall >= LEAST_RECALL:
            return found, recall
    return _search_shards(work, units, centres, 0, BEAM), 1.0


def _link_few(units: DataFrame) -> DataFrame:
    """Links of unit vectors of unusual lengths, each shared by at most
    ``MOST_ROWS``, by direct comparison within each length."""
    one = F.lit(0)
    return units.select(F.size("unit").alias("shard"), "row", "unit", F.lit(-1).alias("core"),
                        F.array(F.size("unit")).alias("shards"), one.alias("part"), one.alias("low"),
                        one.alias("high")).groupBy("shard").applyInPandas(
        _part_links, "row long, links long, root long")


def link_near_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Link vectors whose cosine is at least 0.9.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the
    smallest id reachable over links), ``kept`` (whether that is the vector's own
    id) and ``audited_recall`` (the least of all vector lengths).  Only vectors of the
    same length are linked.  Vectors that are NULL or zero or that have NULL or
    non-finite components link with nothing.
    """
    work = Workspace(vectors.sparkSession, "near-vectors")
    rows = work.store(vectors.select(F.col(vec_id).alias("vec_id"), unit_vector(F.col(vector)).alias("unit"))
                      .withColumn("row", F.monotonically_increasing_id()))
    lengths = rows.where("unit is not null").groupBy(F.size("unit").alias("n")).count().orderBy(
        F.desc("count"), "n").collect()
    large = {r["n"]: r["count"] for i, r in enumerate(lengths) if i == 0 or r["count"] > MOST_ROWS}
    found, recall = _link_few(rows.where(F.col("unit").isNotNull() & ~F.size("unit").isin(list(large)))), 1.0
    for length, count in large.items():
        linked, share = _link_units(work, rows.where(F.size("unit") == length).select("row", "unit"), count)
        found, recall = found.unionByName(linked), min(recall, share)
    found = work.store(found)
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    roots = connected_components(work, found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    classed = rows.select("vec_id", "row").join(links, "row", "left").join(
        roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    return with_key_totals(classed, ["root"], F.col("row"), {
        "component_id": (F.min("vec_id"), F.min)}).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"))
