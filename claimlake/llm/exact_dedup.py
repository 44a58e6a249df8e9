"""Exact deduplication by most-significant-digit radix partitioning.

Texts are split by successive byte ranges.  Every pass splits each open group
by the next range of bytes; a group closes when it has one member or when its
texts have ended, and only members of open groups take part in the next pass.
Texts are equal because all their bytes were compared, no digest is involved.

The leading digit is the text's length followed by its first bytes, so after
the first pass little more than true copies is left.  Ranges grow
geometrically, which bounds the passes by the logarithm of the longest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import Workspace, packed, with_key_totals

FIRST_DIGIT_BYTES = 64
NEXT_DIGIT_BYTES = 4096
DIGIT_GROWTH = 16


def mark_equal_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     carry: list[str] | None = None) -> DataFrame:
    """Find groups of documents whose texts are equal byte for byte.

    Returns one row per input row: ``document`` (a struct of the ``carry``
    columns, all by default, so no name can clash), ``keep_id`` (largest id of
    the group), ``group_size`` and ``kept`` (true for exactly one row of each
    group).  A NULL text counts as empty.  NULL ids sort below all others;
    among rows that repeat both id and text, one is kept.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    columns = carry if carry is not None else docs.columns
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    start = docs.select(packed(columns).alias("document"), F.col(doc_id).alias("id"),
                        body.alias("body"), F.octet_length(body).cast("long").alias("node"))

    digit = F.substring("body", 1, FIRST_DIGIT_BYTES)
    split = with_key_totals(
        start.withColumn("digit", digit), ["node", "digit"], F.col("id"),
        {"n": (F.count(F.lit(1)), F.sum)}, at_least=F.col("n") > 1)
    table = work.store(split.select(
        "document", "id", "node", F.when(F.col("n") > 1, F.col("body")).alias("body"),
        F.monotonically_increasing_id().alias("row")))
    done = [table.where(F.col("body").isNull()).select(
        "document", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))]
    rows = table.where(F.col("body").isNotNull())

    begin, width = 0, NEXT_DIGIT_BYTES
    while not rows.isEmpty():
        end = begin + width
        cut = rows.withColumn("digit", F.substring("body", begin + 1, width)).withColumn(
            "body", F.when(F.octet_length("body") > end, F.col("body")))
        split = with_key_totals(
            cut, ["node", "digit"], F.col("row"),
            {"n": (F.count(F.lit(1)), F.sum), "top": (F.max(F.struct("id", "row")), F.max)})
        closed = (F.col("n") == 1) | F.col("body").isNull()
        table = work.store(split.select(
            "document", "id", "row", "n", "top", F.col("top.row").alias("node"),
            F.when(~closed, F.col("body")).alias("body")))
        done.append(table.where(F.col("body").isNull()).select(
            "document", F.col("top.id").alias("keep_id"), F.col("n").alias("group_size"),
            (F.col("row") == F.col("top.row")).alias("kept")))
        rows = table.where(F.col("body").isNotNull()).select("document", "id", "row", "node", "body")
        begin, width = end, width * DIGIT_GROWTH

    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def drop_equal_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without exact copies, with their columns unchanged."""
    marked = mark_equal_texts(docs, text, doc_id)
    return marked.where("kept").select("document.*")
