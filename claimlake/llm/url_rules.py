"""Allow and block rules for URLs, stored as cascades of Bloom filters.

A rule is a host and the beginning of a path.  A URL can only match the keys
made of one of its host's suffixes with as many labels as some rule's host and one
of its path's beginnings that is as long as some rule's.  All keys of the corpus together are the key universe.

The first filter of a cascade holds the listed keys.  Keys of the universe that
pass it without being listed go into a second filter, listed keys that pass
the second one into a third, and so on until no key passes wrongly.  The depth
at which a key stops passing tells exactly whether it is listed.  Pages are
judged with the filters alone, without a join.

Filter sizes depend on the number of rules; the size of the universe only adds
bits in proportion to its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlake.llm.bloom import Bloom, build_filter, passing
from claimlake.llm.common import Workspace

VERDICTS = ("block", "allow")


class Rule(NamedTuple):
    """``host`` without a leading dot, ``path`` as the URL has it."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [i for i in map(rest.find, "?#") if i >= 0]
    rest = rest[:min(ends, default=len(rest))]
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


def url_keys(url: str | None, labels: Iterable[int], lengths: Iterable[int]) -> list[str]:
    """All keys that a rule for this URL can have, the longest first, for rules
    whose hosts have so many ``labels`` and whose paths have such ``lengths``."""
    host, path = split_url(url)
    if not host:
        return []
    parts = host.split(".")
    hosts = [".".join(parts[-n:]) for n in labels if n <= len(parts)]
    keys = [(h, path[:n]) for h in hosts for n in lengths if n <= len(path)]
    return [h + p for h, p in sorted(keys, key=lambda k: (-len(k[0]) - len(k[1]), -len(k[0])))]


class Cascade:
    """Exact membership for the keys of the universe it was built over."""

    def __init__(self, filters: list[Bloom]):
        self.filters = filters

    def __contains__(self, key: str) -> bool:
        for depth, bloom in enumerate(self.filters):
            if key not in bloom:
                return depth % 2 == 1
        return len(self.filters) % 2 == 1


def build_cascade(work: Workspace, listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that tells the listed keys from the rest of ``universe``; both
    have one column ``key`` with distinct values."""
    inside = work.store(listed)
    outside = work.store(universe.join(listed, "key", "left_anti"))
    counts = [inside.count(), outside.count()]
    sides, filters = [inside, outside], []
    while counts[0]:
        bloom = build_filter(sides[0], counts[0], counts[1], len(filters))
        filters.append(bloom)
        wrong = work.store(passing(sides[1], F.col("key"), bloom))
        sides, counts = [wrong, sides[0]], [wrong.count(), counts[0]]
    return Cascade(filters)


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> Column:
    """Struct column for ``pages`` with the URL's ``host``, ``path``, the key of
    its longest matching ``rule`` (NULL without one) and the ``verdict``.
    URLs that no rule lists are allowed."""
    spark = pages.sparkSession
    work = Workspace(spark, "url-rules")
    labels = sorted({rule.host.count(".") + 1 for rule in rules})
    lengths = sorted({len(rule.path) for rule in rules})

    @arrow_udf("array<string>")
    def keys(urls: pa.Array) -> pa.Array:
        return pa.array([url_keys(u.as_py(), labels, lengths) for u in urls], pa.list_(pa.string()))

    universe = work.store(pages.select(F.explode(keys(url)).alias("key")).distinct())
    cascades = {}
    for verdict in VERDICTS:
        listed = sorted({(rule.key,) for rule in rules if rule.verdict == verdict})
        cascades[verdict] = build_cascade(work, spark.createDataFrame(listed, "key string"), universe)

    @arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def judge(urls: pa.Array) -> pa.Array:
        found = []
        for address in (u.as_py() for u in urls):
            host, path = split_url(address)
            rule, verdict = next(((key, verdict) for key in url_keys(address, labels, lengths)
                                  for verdict in VERDICTS if key in cascades[verdict]), (None, "allow"))
            found.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
        return pa.array(found, pa.struct([(n, pa.string()) for n in ("host", "path", "rule", "verdict")]))
    return judge(url)
