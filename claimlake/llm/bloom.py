"""Bloom filters that are built and applied by Spark."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# 16 MB, the most that a filter takes on the driver and in each task.
MOST_BITS = 1 << 27


class Bloom:
    """Bits of one filter; ``level`` makes its hashes differ from other levels'."""

    def __init__(self, level: int, size: int, hashes: int, words: np.ndarray):
        self.level, self.size, self.hashes, self.words = level, size, hashes, words

    @staticmethod
    def positions(key: str, level: int, size: int, hashes: int) -> list[int]:
        value = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"), seed=level)
        step, start = value >> 64 | 1, value & (1 << 64) - 1
        return [(start + i * step) % size for i in range(hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.words[p >> 6] >> np.uint64(p & 63) & np.uint64(1)
                   for p in self.positions(key, self.level, self.size, self.hashes))


def build_filter(keys: DataFrame, count: int, others: int, level: int = 0) -> Bloom:
    """A filter for the column ``key``, which has ``count`` rows.  Of ``others``
    further keys about ``count`` pass wrongly, at most half, unless the filter
    would exceed ``MOST_BITS``; then more do."""
    rate = min(0.5, max(count, 1) / max(others, 1))
    bits = min(MOST_BITS, max(64.0, -count * math.log(rate) / math.log(2) ** 2))
    size = 64 * math.ceil(bits / 64)
    hashes = min(max(1, round(-math.log2(rate))), max(1, round(size / max(count, 1) * math.log(2))))

    @arrow_udf("array<long>")
    def positions(column: pa.Array) -> pa.Array:
        return pa.array([Bloom.positions(k.as_py(), level, size, hashes) for k in column],
                        pa.list_(pa.int64()))

    bits = keys.select(F.explode(positions("key")).alias("p"))
    words = bits.groupBy(F.floor(F.col("p") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")).toPandas()
    packed = np.zeros(size // 64, np.uint64)  # the filter itself, no list of keys
    packed[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return Bloom(level, size, hashes, packed)


def passing(rows: DataFrame, key: Column, bloom: Bloom) -> DataFrame:
    """The rows whose ``key`` (a string) passes the filter."""
    @arrow_udf("boolean")
    def passes(column: pa.Array) -> pa.Array:
        return pa.array([k.as_py() in bloom for k in column], pa.bool_())
    return rows.where(passes(key))
