"""Near-duplicate documents by DartMinHash signatures and banding.

A document is a weighted set of word shingles.  Every distinct shingle weighs
the same: a line that is repeated many times would otherwise make documents
similar that share nothing else.  Each shingle owns a region of
the plane, as wide as its weight, on which darts fall by a fixed random
process.  A document throws only the darts that arrive early, about the same
number whatever its length, and keeps the earliest one for each coordinate of
its signature.  Two signatures agree in a coordinate with a probability equal
to the weighted Jaccard similarity of the documents.

Documents that agree in a whole band of coordinates meet in a bucket.  Small
buckets compare all members.  Large ones compare every member with a few
central members and are then split by further coordinates, until small.
Candidates are verified on their full shingle sets, and verified links are
joined into classes.

A large bucket can then still hold several classes, such as texts that share a
template and little else.  Two similar texts always share one of their rarest
shingles, so members of such a bucket that have one in common are verified too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlake.llm.bloom import build_filter, passing
from claimlake.llm.common import SLICES, Workspace, packed, with_key_totals
from claimlake.llm.components import connected_components
from claimlake.llm.hashing import byte_chunks, counted, mixed, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
# Members that are all compared with each other.
SMALL_BUCKET = 12
# Darts per document; with so many, few signatures need a second throw.
DARTS = COORDINATES * (np.log(COORDINATES) + 3)
# Counters for how common shingles are; those that share one count together.
COUNTERS = 1 << 20
# Texts with a common shingle that one task compares with others.
SHARED_ROWS = 1_000
# 64-bit words of a text's sketch.
SKETCH_WORDS = 8


def plain_words(text: Column) -> Column:
    """Lower-case words separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mixed(seed) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray,
                    owners: int, coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures (owners x coordinates, 32-bit) of weighted sets given as rows
    (owner, element, weight > 0).  Sets without elements have a zero row."""
    result = np.zeros((owners, coordinates), np.int32)
    total = np.bincount(owner, weight, owners)
    # The region of an element is cut into cells of width one; the last may be narrower.
    cells = np.ceil(weight).astype(np.int64)
    at = np.repeat(np.arange(len(owner)), cells)
    cell = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
    width = np.minimum(1.0, weight[at] - cell)
    seed = mixed(element[at] + cell.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    owner = owner[at]
    waiting = total > 0
    until = np.divide(DARTS, total, out=np.zeros(owners), where=waiting)
    while waiting.any():
        live = np.flatnonzero(waiting[owner])
        time, number = np.zeros(len(live)), 0
        slots, times, darts = [], [], []
        while len(live):
            # The next dart of each cell arrives after an exponential wait.
            draw = seed[live] + np.uint64((2 * number + 1) * 0xA0761D6478BD642F % (1 << 64))
            time = time - np.log(_uniform(draw))
            early = time <= until[owner[live]]
            live, time, draw = live[early], time[early], draw[early]
            dart = mixed(draw ^ np.uint64(0xE7037ED1A0B428DB))
            inside = _uniform(dart) < width[live]
            slots.append(owner[live][inside] * coordinates
                         + (dart[inside] % np.uint64(coordinates)).astype(np.int64))
            times.append(time[inside])
            darts.append(dart[inside])
            number += 1
        slot, time, dart = map(np.concatenate, (slots, times, darts))
        latest_first = np.argsort(-time, kind="stable")
        filled = np.zeros(owners * coordinates, bool)
        filled[slot] = True
        kept = np.zeros(owners * coordinates, np.uint64)
        kept[slot[latest_first]] = dart[latest_first]
        done = waiting & filled.reshape(owners, coordinates).all(axis=1)
        result[done] = (kept.reshape(owners, coordinates)[done] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        waiting &= ~done
        until *= 2
    return result


def text_signature(words: Column) -> Column:
    """Array column with the signature of a text prepared by ``plain_words``;
    NULL for texts without words."""
    @arrow_udf("array<int>")
    def sign(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in byte_chunks(texts):
            text, value, _ = counted(*shingles(data, offsets, SHINGLE_WORDS))
            rows = dart_signatures(text, value, np.ones(len(text)), len(offsets) - 1)
            lengths = np.where(np.diff(offsets) > 0, COORDINATES, 0)
            parts.append(pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(lengths)), pa.int32()),
                pa.array(rows[lengths > 0].ravel(), pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return sign(words)


def shingle_similarity(first: Column, second: Column) -> Column:
    """Jaccard similarity of the shingles of two prepared texts."""
    @arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        found = np.zeros(len(left))
        begin = 0
        while begin < len(left):
            # As many pairs as the first column's chunk holds.
            _, data, offsets = next(byte_chunks(left[begin:]))
            size = len(offsets) - 1
            sets = [counted(*shingles(data, offsets, SHINGLE_WORDS))[:2]]
            for first_text, data, offsets in byte_chunks(right[begin:begin + size]):
                text, value, _ = counted(*shingles(data, offsets, SHINGLE_WORDS))
                sets.append((text + first_text, value))
            text, value = map(np.concatenate, zip(*sets))
            distinct, _, held = counted(text, value)
            common = np.bincount(distinct[held > 1], minlength=size)
            union = np.bincount(distinct, minlength=size)
            found[begin:begin + size] = np.divide(common, union, out=np.zeros(size), where=union > 0)
            begin += size
        return pa.array(found, pa.float64())
    return similarity(first, second)


def _candidates(work: Workspace, signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b) of texts that meet in a bucket, and the members
    (t, bucket) of buckets too large to compare all of them."""
    band = F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.slice("signature", i * BAND_ROWS + 1, BAND_ROWS))))
    buckets = with_key_totals(
        signatures.select("t", band.alias("band", "bucket")), ["bucket"], F.col("t"),
        {"n": (F.count(F.lit(1)), F.sum)}, at_least=F.col("n") > 1).where("n is not null")
    met = work.store(buckets)
    # Texts near the middle of a large group share more buckets with its other members.
    central = met.groupBy("t").agg(F.sum("n").alias("shared"))
    members = met.join(central, "t")
    pairs, depth = [], 1
    while True:
        small = members.where(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(
            F.sort_array(F.collect_list("t")).alias("ts"))
        first = small.select("ts", F.posexplode("ts").alias("i", "a"))
        pairs.append(first.select("a", F.explode(F.slice(
            "ts", F.col("i") + 2, F.lit(SMALL_BUCKET))).alias("b")))
        large = members.where(F.col("n") > SMALL_BUCKET).select("t", "band", "bucket", "shared")
        hubs = work.store(with_key_totals(large, ["bucket"], F.col("t"), {
            "middle": (F.max(F.struct("shared", "t")), F.max), "low": (F.min("t"), F.min),
            "high": (F.max("t"), F.max)}))
        # The same few members are central to most buckets of a text.
        partners = hubs.groupBy("t").agg(F.array_distinct(F.concat(
            F.collect_set("middle.t"), F.collect_set("low"), F.collect_set("high"))).alias("partners"))
        pairs.append(partners.select("t", F.explode("partners").alias("h")).where("h <> t").select(
            F.least("h", "t").alias("a"), F.greatest("h", "t").alias("b")))
        if 2 * depth > BANDS or hubs.isEmpty():
            break
        # As many further bands as the key has by now, beginning after them.
        more = F.flatten(F.transform(
            F.sequence(F.lit(depth), F.lit(2 * depth - 1)),
            lambda i: F.slice("signature", (F.col("band") + i) % BANDS * BAND_ROWS + 1, BAND_ROWS)))
        deeper = hubs.select("t", "band", "bucket", "shared").join(signatures, "t").select(
            "t", "band", "shared", F.xxhash64("bucket", more).alias("bucket"))
        members = work.store(with_key_totals(
            deeper, ["bucket"], F.col("t"), {"n": (F.count(F.lit(1)), F.sum)}).where("n > 1"))
        depth *= 2
    result = pairs[0]
    for more in pairs[1:]:
        result = result.unionByName(more)
    return work.store(result.distinct()), met.where(F.col("n") > SMALL_BUCKET).select("t", "bucket")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many of the texts (column ``words``) hold a shingle of each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in byte_chunks(batch.column(0)):
                _, value, _ = counted(*shingles(data, offsets, SHINGLE_WORDS))
                total += np.bincount((value % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])

    found = texts.select("words").mapInArrow(count, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def sketches(text: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """Bits (texts x SKETCH_WORDS, 64 each) that every distinct shingle (text,
    value) flips one of.  Two texts' bits differ in at most as many places as
    there are shingles that only one of the texts has."""
    bits = np.zeros((texts, SKETCH_WORDS), np.uint64)
    place = mixed(value) % np.uint64(64 * SKETCH_WORDS)
    np.bitwise_xor.at(bits, (text, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bits


def rarest_shingles(words: Column, counts: np.ndarray) -> Column:
    """Number of distinct shingles of a prepared text, its sketch, and the rarest
    shingles, rarest first, each with the number of parts its texts are dealt into.

    Of two similar texts, the one with more shingles has one of the other's
    first ``_own_share`` among these.
    """
    kind = pa.struct([("value", pa.int64()), ("parts", pa.int32())])
    whole = pa.struct([("size", pa.int32()), ("sketch", pa.list_(pa.int64())), ("rarest", pa.list_(kind))])

    @arrow_udf("struct<size: int, sketch: array<bigint>, rarest: array<struct<value: bigint, parts: int>>>")
    def rarest(texts: pa.Array) -> pa.Array:
        sizes, bits, lengths, values, parts = [], [], [], [], []
        for _, data, offsets in byte_chunks(texts):
            text, value, _ = counted(*shingles(data, offsets, SHINGLE_WORDS))
            common = counts[(value % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((value, common, text))
            size = np.bincount(text, minlength=len(offsets) - 1)
            place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
            # Similar texts share at least SIMILARITY of the shingles of either.
            taken = order[place <= np.floor(size * (1 - SIMILARITY) + 1e-6)[text]]
            sizes.append(size)
            bits.append(sketches(text, value, len(size)).view(np.int64))
            lengths.append(np.bincount(text[taken], minlength=len(size)))
            values.append(value[taken].view(np.int64))
            parts.append(1 + common[taken] // SHARED_ROWS)
        if not sizes:
            return pa.array([], whole)
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(np.concatenate(lengths))), pa.int32()),
            pa.StructArray.from_arrays([pa.array(np.concatenate(values)),
                                        pa.array(np.concatenate(parts), pa.int32())], fields=list(kind)))
        sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * SKETCH_WORDS, pa.int32()),
                                          pa.array(np.concatenate(bits).ravel()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int32()), sketch, lists],
                                          fields=list(whole))
    return rarest(words)


def _own_share(size: Column) -> Column:
    """How many of its rarest shingles a text needs to meet all similar texts
    that have at least as many shingles: they share 2s / (1 + s) of its own."""
    return F.floor(size * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6) + 1


def _can_be_similar(x: str, y: str) -> Column:
    """False only for texts (aliases with ``size`` and ``sketch``) whose sizes or
    sketches differ too much for ``SIMILARITY``."""
    small, large = (f(F.col(f"{x}.size"), F.col(f"{y}.size")) for f in (F.least, F.greatest))
    differ = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]))
                  for i in range(SKETCH_WORDS)), F.lit(0))
    # Similar texts have at most this share of all their shingles to themselves.
    alone = (small + large) * ((1 - SIMILARITY) / (1 + SIMILARITY))
    return (small >= large * SIMILARITY - 1e-6) & (differ <= alone + 1e-6)


def _still_apart(work: Workspace, large: DataFrame, roots: DataFrame, words: DataFrame) -> DataFrame | None:
    """Pairs (a, b) of different classes that can be similar, among members of
    large buckets; None if no such bucket holds more than one class."""
    classed = work.store(large.join(roots.withColumnRenamed("node", "t"), "t", "left").select(
        "t", "bucket", F.coalesce("root", "t").alias("root")))
    sized = with_key_totals(classed, ["root"], F.col("t"), {"held": (F.count(F.lit(1)), F.sum)})
    ranked = with_key_totals(sized, ["bucket"], F.col("t"), {
        "main": (F.max(F.struct("held", "root")), F.max), "low": (F.min("root"), F.min),
        "high": (F.max("root"), F.max)})
    # Of two texts of different classes, one at least is outside the bucket's main class.
    apart = work.store(ranked.where("low <> high").groupBy("t", "root").agg(
        F.max(F.col("root") != F.col("main.root")).alias("outside")))
    if apart.isEmpty():
        return None
    members = work.store(apart.join(words, "t"))
    keys = work.store(members.select("t", "root", "outside", rarest_shingles(
        F.col("words"), _shingle_counts(members)).alias("r")).select(
        "t", "root", "outside", "r.size", "r.sketch", F.posexplode("r.rarest").alias("place", "key")).select(
        "t", "root", "outside", "size", "sketch", "place", "key.*"))
    # Texts outside are copied to all parts of a shingle, the others dealt into them.
    outside = keys.where("outside").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = keys.withColumn("part", F.pmod(F.xxhash64("t"), F.col("parts")).cast("int"))
    x, y = outside.alias("x"), dealt.alias("y")
    own_x = F.col("x.place") < _own_share(F.col("x.size"))
    own_y = F.col("y.place") < _own_share(F.col("y.size"))
    met = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.part") == F.col("y.part"))
                 & (F.col("x.root") != F.col("y.root")) & _can_be_similar("x", "y")
                 & F.when(F.col("x.size") <= F.col("y.size"), own_x).otherwise(own_y))
    return work.store(met.select(F.least("x.t", "y.t").alias("a"), F.greatest("x.t", "y.t").alias("b")).distinct())


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose texts are similar enough.  A text that is in very many pairs
    is copied to the slices that hold them."""
    of_a = pairs.join(texts.select(F.col("t").alias("a"), F.col("words").alias("first")), "a")
    slice_of = F.pmod(F.xxhash64("a"), F.lit(SLICES))
    hubs = pairs.select("b", slice_of.alias("slice")).distinct().join(
        texts.select(F.col("t").alias("b"), F.col("words").alias("second")), "b")
    both = of_a.withColumn("slice", slice_of).join(hubs, ["b", "slice"])
    return both.where(shingle_similarity(F.col("first"), F.col("second")) >= SIMILARITY).select("a", "b")


def mark_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                         carry: list[str] | None = None) -> DataFrame:
    """Put documents that are linked, directly or through others, by a shingle
    similarity of at least 0.8 into one class.

    Returns ``document`` (struct of the ``carry`` columns, all by default),
    ``class_id`` (smallest id in the class), ``class_size`` and ``kept`` (true
    for exactly one row of each class, one with that id).  Equal texts are
    always in one class, NULL counts as empty.  NULL ids sort above all others.
    """
    work = Workspace(docs.sparkSession, "near-dedup")
    columns = carry if carry is not None else docs.columns
    key = F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))
    rows = work.store(docs.select(packed(columns).alias("document"), F.col(doc_id).alias("id"),
                                  key.alias("t"), F.monotonically_increasing_id().alias("row")))
    texts = docs.select(key.alias("t"), F.col(text).alias("text"))
    signatures = work.store(texts.select("t", text_signature(plain_words(F.col("text"))).alias("signature"))
                            .where(F.size("signature") > 0).dropDuplicates(["t"]))
    pairs, large = _candidates(work, signatures)
    wanted = work.store(pairs.select(F.explode(F.array("a", "b")).alias("t")).distinct())
    # Few texts are in any pair; a filter keeps most of the others out of the join.
    bloom = build_filter(wanted.select(F.hex("t").alias("key")), wanted.count(), signatures.count())
    paired = passing(texts, F.hex("t"), bloom).join(wanted, "t", "left_semi").dropDuplicates(["t"])
    words = work.store(paired.select("t", plain_words(F.col("text")).alias("words")))
    links = work.store(_verified(pairs, words))
    roots = connected_components(work, links)
    more = _still_apart(work, large, roots, words)
    if more is not None:
        roots = connected_components(work, links.unionByName(_verified(more, words)))
    classed = rows.join(roots.withColumnRenamed("node", "t"), "t", "left").withColumn(
        "root", F.coalesce("root", "t"))
    lowest = F.struct(F.col("id").isNull().alias("unknown"), "id", "row")
    return with_key_totals(classed, ["root"], F.col("row"), {
        "class_size": (F.count(F.lit(1)), F.sum), "low": (F.min(lowest), F.min)}).select(
        "document", F.col("low.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("low.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each class, with its columns unchanged."""
    return mark_near_duplicates(docs, text, doc_id).where("kept").select("document.*")
