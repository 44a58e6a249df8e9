"""Removal of passages that occur more than once, down to the byte.

A passage is repeated if a string of ``LENGTH`` bytes that starts in it starts
anywhere else too.  Every such string is filed under its smallest gram (the
shorter string inside it with the smallest hash), which equal strings share and
which neighbouring strings mostly share, so about one suffix in eighty needs an
entry: a sparse suffix array, ordered by the fingerprints of the grams.

The index is a family of sorted levels.  Documents arrive in batches; the
entries of a batch are matched with each other and with all levels, and join
the family as a new level.  Levels of equal size are merged, so an entry is
rewritten a logarithmic number of times.

Only strings filed under a matched gram are then compared, together with the
text around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlake.llm.bloom import build_filter, passing
from claimlake.llm.common import Workspace, packed, with_key_totals
from claimlake.llm.hashing import RangeHasher, byte_chunks, counted

LENGTH = 200
GRAM = 32
BATCHES = 4
# Entries of one gram that are compared in one task; more are dealt by content.
MOST_TOGETHER = 100_000
# A task compares its strings in so many portions, to bound its memory.
PORTIONS = 16
_POSITION_BITS = 24


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def filed_strings(data: np.ndarray, offsets: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, gram, first, last, moves): runs of neighbouring strings that start
    at ``first`` to ``last`` in ``data`` and share their smallest gram, and
    whether that gram occurs in more than one place of the run."""
    sizes = np.maximum(0, np.diff(offsets) - LENGTH + 1)
    if not sizes.sum():
        none = np.empty(0, np.int64)
        return none, none.astype(np.uint64), none, none, none.astype(bool)
    begin = np.arange(len(data) - GRAM + 1)
    grams = RangeHasher(data)(begin, begin + GRAM)
    bits = np.uint64(max(_POSITION_BITS, len(data).bit_length()))
    ranked = grams >> bits << bits | begin.astype(np.uint64)
    least = _window_minima(ranked, LENGTH - GRAM + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[text]
    at = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    gram = grams[at]
    first = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(text)) - 1
    return text[first], gram[first], start[first], start[last], at[first] != at[last]


def _entries(text: Column) -> Column:
    """Distinct grams of a text, and whether several runs of it share one."""
    @arrow_udf("array<struct<gram: long, again: boolean>>")
    def entries(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in byte_chunks(texts):
            text, gram, _, _, moves = filed_strings(data, offsets)
            # A gram that moves within a run counts twice.
            text, gram, count = counted(np.append(text, text[moves]), np.append(gram, gram[moves]))
            ends = np.searchsorted(text, np.arange(len(offsets)))
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(count > 1)], ["gram", "again"])))
        return pa.concat_arrays(parts)
    return entries(text)


class SuffixIndex:
    """Levels of distinct grams, each ``2 ** rank`` batches large."""

    def __init__(self, work: Workspace):
        self.work = work
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, entries: DataFrame) -> DataFrame:
        """File a batch of entries (t, gram, again).  Returns the grams that occur
        in several places of the batch or both in it and in the index."""
        batch = self.work.store(entries.groupBy("gram").agg(
            ((F.min("t") != F.max("t")) | F.max("again")).alias("repeated")))
        matched = batch.where("repeated").select("gram")
        for _, level in self.levels:
            matched = matched.unionByName(batch.join(level, "gram").select("gram"))
        found = self.work.store(matched.distinct())
        self.levels.append((0, batch.select("gram")))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((rank + 1, self.work.store(older.unionByName(newer).distinct())))
        return found


def _contexts(text: Column, grams: Column) -> Column:
    """Strings of a text filed under ``grams``, as runs with the bytes they cover."""
    @arrow_udf("array<struct<gram: long, begin: long, context: binary>>")
    def contexts(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for index, data, offsets in byte_chunks(texts):
            text, gram, first, last, _ = filed_strings(data, offsets)
            ends = np.searchsorted(text, np.arange(len(offsets)))
            for i in range(len(offsets) - 1):
                own = slice(ends[i], ends[i + 1])
                keep = np.isin(gram[own].view(np.int64), wanted[index + i].values.to_numpy())
                found.append([{"gram": g, "begin": b - offsets[i], "context": data[b:e + LENGTH].tobytes()}
                              for g, b, e in zip(gram[own][keep].view(np.int64), first[own][keep], last[own][keep])])
        return pa.array(found, pa.list_(pa.struct([
            ("gram", pa.int64()), ("begin", pa.int64()), ("context", pa.binary())])))
    return contexts(text, grams)


def _string_hashes(contexts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, context, offset) of every string in the contexts."""
    hashes, owners, places = [], [], []
    for index, data, offsets in byte_chunks(pa.array(contexts, pa.large_binary())):
        sizes = np.diff(offsets) - LENGTH + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begin = place + offsets[owner]
        hashes.append(RangeHasher(data)(begin, begin + LENGTH))
        owners.append(owner + index)
        places.append(place)
    return tuple(map(np.concatenate, (hashes, owners, places)))


def _repeated_spans(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans (t, begin, end) covered by strings that occur twice in a partition."""
    whole = pd.concat(list(parts), ignore_index=True)
    for _, rows in whole.groupby(whole["gram"] % PORTIONS):
        value, owner, place = _string_hashes(rows["context"])
        order = np.argsort(value, kind="stable")
        same = value[order][1:] == value[order][:-1]
        twice = np.zeros(len(value), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        owner, place = owner[twice], place[twice]
        opens = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))[:len(owner)]
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(owner))[:len(first)] - 1
        begin = rows["begin"].to_numpy()[owner[first]]
        yield pd.DataFrame({"t": rows["t"].to_numpy()[owner[first]], "begin": begin + place[first],
                            "end": begin + place[last] + LENGTH})


def _string_values(context: Column) -> Column:
    """Hashes of all strings in a context."""
    @arrow_udf("array<long>")
    def values(contexts: pa.Array) -> pa.Array:
        value, owner, _ = _string_hashes(contexts)
        ends = np.searchsorted(owner, np.arange(len(contexts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))
    return values(context)


def _spans(held: DataFrame) -> DataFrame:
    """(t, begin, end) of everything repeated.  Strings filed under ``grams`` are
    compared in the task of their gram, those under ``crowded`` ones counted."""
    def contexts(grams: str) -> DataFrame:
        return held.where(F.size(grams) > 0).select("t", F.explode(
            _contexts(F.col("body"), F.col(grams))).alias("c")).select("t", "c.*")

    found = contexts("grams").repartition("gram").mapInPandas(
        _repeated_spans, "t long, begin long, end long")
    strings = contexts("crowded").select(
        "t", "begin", F.posexplode(_string_values(F.col("context"))).alias("at", "value"))
    again = with_key_totals(strings, ["value"], F.struct("t", "begin", "at"), {
        "n": (F.count(F.lit(1)), F.sum)}, at_least=F.col("n") > 1).where("n is not null")
    begin = F.col("begin") + F.col("at")
    return found.unionByName(again.select("t", begin.alias("begin"), (begin + LENGTH).alias("end")))


def _merged(spans: list[dict]) -> list[list[int]]:
    joined: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if joined and begin <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([begin, end])
    return joined


def _cut(text: Column, spans: Column) -> Column:
    """Size and number of the removed runs, and the remaining bytes."""
    @arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, own in zip(texts, spans):
            text, at, kept = text.as_py(), 0, []
            joined = _merged(own.as_py())
            for begin, end in joined:
                kept.append(text[at:begin])
                at = end
            kept = b"".join([*kept, text[at:]])
            found.append({"n_removed": len(text) - len(kept), "n_spans": len(joined), "kept": kept})
        return pa.array(found, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))
    return cut(text, spans)


def find_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 carry: list[str] | None = None, together: int = MOST_TOGETHER) -> DataFrame:
    """Find what is left of each document without its repeated passages.

    Returns one row per input row: ``document`` (struct of the ``carry`` columns,
    all by default), ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes; ``kept`` is NULL where nothing was removed.
    NULL counts as empty, and texts under 200 bytes always stay whole.
    """
    work = Workspace(docs.sparkSession, "repeats")
    columns = carry if carry is not None else docs.columns
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    t = F.xxhash64(body, F.octet_length(body))
    who = F.xxhash64(F.col(doc_id))
    rows = work.store(docs.select(packed(columns).alias("document"), t.alias("t"), who.alias("who"),
                                  F.octet_length(body).cast("long").alias("n_bytes")))
    entries = work.store(docs.select(t.alias("t"), F.explode(_entries(body)).alias("e")).select("t", "e.*"))
    index, matched = SuffixIndex(work), None
    for batch in range(BATCHES):
        found = index.add(entries.where(F.pmod("t", F.lit(BATCHES)) == batch))
        matched = found if matched is None else matched.unionByName(found)

    # One document stands for all with the same text.
    texts = rows.where(F.col("n_bytes") >= LENGTH).groupBy("t").agg(
        F.count(F.lit(1)).alias("copies"), F.min("who").alias("who"))
    shared = with_key_totals(
        entries.join(matched.distinct(), "gram").select("t", "gram").distinct(), ["gram"], F.col("t"),
        {"entries": (F.count(F.lit(1)), F.sum)})
    few = F.col("entries") <= together
    wanted = work.store(shared.groupBy("t").agg(
        F.collect_list(F.when(few, F.col("gram"))).alias("grams"),
        F.collect_list(F.when(~few, F.col("gram"))).alias("crowded")).join(texts, "t"))
    name = F.concat_ws(" ", "t", "who")
    bloom = build_filter(wanted.select(name.alias("key")), wanted.count(), rows.count())
    bodies = passing(docs.select(t.alias("t"), who.alias("who"), body.alias("body")), name, bloom)
    held = work.store(bodies.join(wanted, ["t", "who"]).select("t", "body", "grams", "crowded").dropDuplicates(["t"]))
    spans = _spans(held).groupBy("t").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    cut = work.store(held.select("t", "body").join(spans, "t").select(
        "t", _cut(F.col("body"), F.col("spans")).alias("cut")).select("t", "cut.*"))

    # All of a text that has a copy is repeated.
    copied = rows.join(texts.where("copies > 1").select("t", "copies"), "t", "left")
    whole = F.col("copies").isNotNull()
    single = copied.where(~whole).drop("copies").join(cut, "t", "left").select(
        "document", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), "kept")
    return single.unionByName(copied.where(whole).select(
        "document", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.lit(b"").alias("kept")))
