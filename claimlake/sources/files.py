"""Statement and registry CSV files on shared storage, of any size.

Quoted fields may hold line breaks, so a line is not always a record.  Files are
read line by line in splits, and the running count of quotes tells which lines
begin a record: those with an even count before them.  Counts are kept per split
and added up per file, so no file has to pass through one task.  Lines are put
together where they are read; only records that a split cuts are shuffled.

Files may order their columns differently.  Every record is split into its fields
by position and bound to names through its own file's header.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.text import strip_text
from claimlake.session import job_folder
from claimlake.sources.delimited import (REGISTRY_KEYS, STATEMENT_COLUMNS,
                                         STATEMENT_NULL_TOKENS, line_fields)

# Tasks, and stored files, that many small splits share; larger clusters get more.
MOST_PARTS = 200
PIECES = "split long, number long, begun boolean, ended boolean, text binary"


def _with_line_feeds(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all lines, each followed by a line feed, and where each begins."""
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:lines.offset + len(lines) + 1].astype(np.int64)
    begins = offsets - offsets[0] + np.arange(len(offsets))
    data = np.full(begins[-1], ord("\n"), np.uint8)
    if offsets[-1] > offsets[0]:
        inside = np.ones(len(data), bool)
        inside[begins[1:] - 1] = False
        data[inside] = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, begins


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put lines (``split``, ``odd``: whether the split begins inside quotes, ``value``)
    together to records.  The first piece of a split may go on from an earlier
    one (not ``begun``), and the last may go on in the next (not ``ended``)."""
    def piece_rows(numbers, begun, ended, texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(texts), split)), pa.array(numbers, pa.int64()), pa.array(begun, pa.bool_()),
             pa.array(ended, pa.bool_()), texts], ["split", "number", "begun", "ended", "text"])

    def last_piece() -> pa.RecordBatch:
        return piece_rows([number], [begun], [not odd], pa.array([b"".join(waiting)], pa.binary()))

    split, odd, number, begun, waiting = None, False, 0, True, []
    for batch in batches:
        splits = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(splits[1:] != splits[:-1]) + 1), len(splits)]
        for first, end in zip(edges[:-1], edges[1:]):
            if first == end:
                continue
            if splits[first] != split:
                if waiting:
                    yield last_piece()
                split, odd, number, waiting = splits[first], batch.column(1)[int(first)].as_py(), 0, []
                begun = not odd
            data, begins = _with_line_feeds(batch.column(2).slice(first, end - first))
            quotes = np.searchsorted(np.flatnonzero(data == ord('"')), begins)
            starts = np.flatnonzero((quotes[:-1] + odd) % 2 == 0)
            odd = bool((quotes[-1] + odd) % 2)
            if not len(starts):
                waiting.append(data.tobytes())
                continue
            at = begins[starts]
            if waiting or at[0]:
                waiting.append(data[:at[0]].tobytes())
                yield piece_rows([number], [begun], [True], pa.array([b"".join(waiting)], pa.binary()))
                number += 1
            if len(at) > 1:
                texts = pa.Array.from_buffers(pa.binary(), len(at) - 1, [
                    None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
                whole = np.ones(len(texts), bool)
                yield piece_rows(number + np.arange(len(texts)), whole, whole, texts)
                number += len(texts)
            begun, waiting = True, [data[at[-1]:].tobytes()]
    if waiting:
        yield last_piece()


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Non-empty records of Latin-1 text files: ``file``, ``at`` (sorts a file's
    records as they stand in it) and ``record``, without the line end.

    Quotes must stand around fields or be doubled inside them.  A quote that is
    never closed makes the rest of its file one record.  The records are stored
    below the shared checkpoint folder, so files are read only once for them."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    file, block = F.input_file_name(), F.input_file_block_start()
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.select(file.alias("file"), block.alias("block"), quotes.alias("quotes"))
              .groupBy("file", "block").agg(F.sum("quotes").alias("n"))
              .select("file", "block", F.xxhash64("file", "block").alias("split"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1).alias("odd")))
    folder = job_folder(spark, "text_records")
    splits.write.parquet(f"{folder}/splits")
    # One row per split; a broadcast leaves the lines in the order they are read.
    known = F.broadcast(spark.read.parquet(f"{folder}/splits"))
    put_together = (lines.select(F.xxhash64(file, block).alias("split"), F.col("value").cast("binary").alias("value"))
                    .join(known.select("split", "odd"), "split").select("split", "odd", "value")
                    .coalesce(max(MOST_PARTS, 4 * spark.sparkContext.defaultParallelism)).mapInArrow(_pieces, PIECES))
    # No line is shorter than its line feed, and the line at a split's end belongs to that split.
    at = F.col("block") + F.col("number") + F.when(F.col("block") > 0, 1).otherwise(0)
    put_together.join(known.drop("odd"), "split").select(
        "file", at.alias("at"), "begun", "ended", "text").write.option(
        "compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Pieces of a cut record follow each other, from one that begins it.
    so_far = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    parts = F.array_sort(F.collect_list(F.struct("at", F.decode("text", "ISO-8859-1").alias("text"))))
    mended = (pieces.where("not (begun and ended)").withColumn("nth", F.count_if("begun").over(so_far))
              .groupBy("file", "nth").agg(F.min("at").alias("at"), F.array_join(parts["text"], "").alias("record"))
              .select("file", "at", "record"))
    whole = pieces.where("begun and ended").select("file", "at", F.decode("text", "ISO-8859-1").alias("record"))
    return whole.unionByName(mended).withColumn(
        "record", F.regexp_replace("record", r"\r?\n\z", "")).where("record <> ''")


def read_positional(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of all files as ``file``, ``fields`` and ``header`` (the file's
    first record, names stripped); the header itself is not a row.

    Headers are one small row per file, so no file's rows are gathered in one task."""
    raw = read_records(spark, paths)
    first = raw.groupBy("file").agg(F.min("at").alias("at"))
    headers = raw.join(F.broadcast(first), ["file", "at"]).select(
        "file", F.col("at").alias("header_at"),
        F.transform(line_fields(F.col("record")), lambda h: F.coalesce(strip_text(h), F.lit(""))).alias("header"))
    return raw.join(F.broadcast(headers), "file").where(F.col("at") != F.col("header_at")).select(
        "file", line_fields(F.col("record")).alias("fields"), "header")


def _bind(name: str) -> Column:
    index = F.array_position(F.col("header"), name).cast("int")
    return F.when(index > 0, F.try_element_at(F.col("fields"), index))


def read_statement_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Statement lines of ';'-separated Latin-1 CSV files, bound by each file's header;
    empty fields and the usual missing-value tokens are NULL."""
    bound = read_positional(spark, paths)

    def value(name: str) -> Column:
        v = _bind(name)
        return F.when(~v.isin(STATEMENT_NULL_TOKENS), v).alias(name)

    return bound.select("file", *[value(c) for c in STATEMENT_COLUMNS])


def read_registry_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Registry records of ';'-separated CSV files: the id column is
    REGISTRO_OPERADORA when a file has it, else Registro_ANS (headers stripped)."""
    bound = read_positional(spark, paths)
    has_first = F.array_position("header", REGISTRY_KEYS[0]) > 0
    key = F.when(has_first, _bind(REGISTRY_KEYS[0])).otherwise(_bind(REGISTRY_KEYS[1]))
    return bound.select("file", key.alias("registro_ans"), _bind("CNPJ").alias("cnpj"),
                        _bind("Razao_Social").alias("razao_social"), _bind("UF").alias("uf"))
