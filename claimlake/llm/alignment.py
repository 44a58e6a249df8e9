"""Where the tokens of two tokenizers end together in the same text.

The first tokenizer is a byte-level BPE of the ``tokenizers`` library, the
second a ``sentencepiece`` model, which puts a space before every text; the
first reads the text with that space.  Both libraries name the characters each
token covers.  These spans give the ends of all tokens but those that end
inside a character (bytes of a character that has no token of its own); their
ends follow from the tokens' own bytes.

Two tokens that end together are linked.  How often the same two ids are linked
in the whole corpus tells how well they correspond.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from claimlake.llm.common import Workspace, packed, release_memory
from claimlake.llm.tokens import byte_characters, local_file

# Neither tokenizer joins text across a space that follows other text, so texts
# are cut there into words, and each word is aligned once.  New words go to the
# libraries together, about this many characters at a time.
CHARS_AT_ONCE = 100_000
# Words remembered within a batch.
REMEMBERED_WORDS = 300_000
# Where texts are cut: at a space that follows other text, unless nothing else comes after it.
# That space belongs to the next word; as every word has one, words are kept without it.
_CUT = re.compile(r" (?<=\S )(?=\s*\S)")
ROWS_AT_ONCE = 200


class Aligned(NamedTuple):
    """Number of tokens of both kinds, the groups that common ends cut them into
    (``a1,a2|b1;a3|b2,b3``), and the linked id pairs (packed, see ``pair_key``)."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


class TokenAligner:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        to_byte = {char: byte for byte, char in enumerate(byte_characters())}
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for shown, token in self.first.get_vocab(with_added_tokens=False).items():
            self.first_bytes[token] = bytes(map(to_byte.__getitem__, shown))
        self.second_bytes = [self._piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, known)), np.int64)
                                               for known in (self.first_bytes, self.second_bytes))
        # A piece that went on after a space could join words; texts then stay whole.
        self.by_word = not any("\u2581" in self.second.id_to_piece(i).lstrip("\u2581")
                               for i in range(self.second.get_piece_size()))
        largest = max(len(self.first_bytes), len(self.second_bytes))
        # Every id before each mark, to write groups from; a line ends with a word.
        self.written = [f"{i}{mark}" for i in range(largest) for mark in ",|;\n"]
        self.known: dict[str, Aligned | None] = {}

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        fallback = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(fallback[1]) if fallback else piece.replace("\u2581", " ").encode()

    def _ends(self, spans: Iterable[tuple[int, int]], sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where tokens end, in bytes.  ``at`` is the byte at which each character starts."""
        spans = np.fromiter(itertools.chain.from_iterable(spans), np.int64, 2 * len(sizes)).reshape(-1, 2)
        ends = at[spans[:, 1]]
        # Tokens that share a character: all but the last of them end inside it.
        inside = np.flatnonzero((spans[1:, 0] < spans[:-1, 1]) | (ends[1:] <= ends[:-1]))
        empty = np.flatnonzero(spans[:, 0] == spans[:, 1])
        refined = np.union1d(inside, empty)
        if len(refined):
            ends[refined] = np.cumsum(sizes)[refined]
        return ends

    def _learn(self, words: list[str]) -> None:
        """Align new words, joined to one text.  None stands for words that their
        tokens don't spell."""
        text = " " + " ".join(words)
        encoding = self.first.encode(text, add_special_tokens=False)
        pieces = self.second.encode(text[1:], return_type="offset_mapping", return_bytes=True, num_threads=1)
        body = text.encode()
        if (b"".join(map(self.first_bytes.__getitem__, encoding.ids)) != body
                or b"".join(map(self.second_bytes.__getitem__, pieces["ids"])) != body):
            half = len(words) // 2
            if half:
                self._learn(words[:half])
                self._learn(words[half:])
            else:
                self.known[words[0]] = None
            return
        a, b = np.array(encoding.ids, np.int64), np.array(pieces["ids"], np.int64)
        starts = np.flatnonzero(np.frombuffer(body + b" ", np.uint8) & 0xC0 != 0x80)
        a_ends = self._ends(encoding.offsets, self.first_sizes[a], starts)
        # The second library counts bytes from after the space that it adds.
        b_ends = self._ends(pieces["offsets"], self.second_sizes[b], np.arange(1, len(body) + 1))
        ends, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        word_last = np.searchsorted(ends, np.cumsum([1 + len(word.encode()) for word in words]))
        links = pair_key(a[a_last], b[b_last]).tobytes()
        counts = [np.diff(last[word_last], prepend=-1).tolist() for last in (a_last, b_last)]
        begin = 0
        for word, n_a, n_b, groups, end in zip(words, *counts, self._write(a, b, a_last, b_last, word_last),
                                               (8 * (word_last + 1)).tolist()):
            self.known[word] = Aligned(n_a, n_b, groups, links[begin:end])
            begin = end

    def _write(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray,
               word_last: np.ndarray) -> list[str]:
        """Each word's groups as text.  An id is put after all tokens of earlier
        groups, first tokens before second ones."""
        marked = np.empty(len(a) + len(b), np.int64)
        a_place, b_place = np.arange(len(a)), np.arange(len(b))
        a_place += np.concatenate([[0], b_last + 1])[np.searchsorted(a_last, a_place)]
        b_place += a_last[np.searchsorted(b_last, b_place)] + 1
        marked[a_place], marked[b_place] = a * 4, b * 4
        marked[a_place[a_last]] += 1
        marked[b_place[b_last]] += 2
        marked[b_place[b_last[word_last]]] += 1
        return "".join(map(self.written.__getitem__, marked.tolist())).split("\n")[:-1]

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """The alignment of each text, read with a space before it."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [(_CUT.split(text) if self.by_word else [text]) if text else [] for text in texts]
        fresh, size = [], 0
        for word in dict.fromkeys(word for words in split for word in words if word not in self.known):
            if word[-1].isspace():
                self._learn([word])  # the end of a text; white space would join what follows
                continue
            fresh.append(word)
            size += len(word)
            if size > CHARS_AT_ONCE:
                self._learn(fresh)
                fresh, size = [], 0
        if fresh:
            self._learn(fresh)
        return [self._joined([self.known[word] for word in words]) for words in split]

    @staticmethod
    def _joined(words: list[Aligned | None]) -> Aligned:
        if not words or None in words:
            return Aligned(0, 0, "", b"")
        n_a, n_b, groups, links = zip(*words)
        return Aligned(sum(n_a), sum(n_b), ";".join(groups), b"".join(links))


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a << 32 | b


@functools.cache
def load_aligner(first: str, second: str) -> TokenAligner:
    """Both tokenizers, loaded once per worker process."""
    return TokenAligner(local_file(first), local_file(second))


def token_groups(docs: DataFrame, first: str, second: str, text: str = "text",
                 carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``document`` (struct of the ``carry`` columns, all
    by default), ``n_a`` and ``n_b`` (tokens of the first and second tokenizer),
    ``groups`` (their ids, cut where tokens of both end together) and ``links``
    (the packed id pairs that end together, one per group).

    ``first`` and ``second`` are the paths of a ``tokenizers`` and a
    ``sentencepiece`` file.  Special tokens written out in a text are ordinary
    text.  Texts that are NULL, empty, or not spelled by their tokens (because a
    tokenizer changes them) have no tokens, groups or links."""
    rows = docs.select(packed(docs.columns if carry is None else carry).alias("document"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(first, second)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                found = zip(*aligner.align(rows["text"].to_pylist()))
                columns = [pa.array(values, kind) for values, kind in zip(
                    found, [pa.int64(), pa.int64(), pa.string(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([rows["document"], *columns],
                                                 ["document", "n_a", "n_b", "groups", "links"])
            aligner.known.clear()
            release_memory()

    return rows.mapInArrow(align, StructType([
        rows.schema["document"], StructField("n_a", LongType()), StructField("n_b", LongType()),
        StructField("groups", StringType()), StructField("links", BinaryType())]))


def _counted(links: DataFrame) -> DataFrame:
    """(pair, count) over all rows of packed ``links``, totalled per task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 5 * ROWS_AT_ONCE):
                rows = batch["links"].slice(start, 5 * ROWS_AT_ONCE)
                new, times = np.unique(np.frombuffer(b"".join(rows.to_pylist()), np.int64), return_counts=True)
                both = np.union1d(pairs, new)
                total = np.zeros(len(both), np.int64)
                total[np.searchsorted(both, pairs)] = counts
                total[np.searchsorted(both, new)] += times
                pairs, counts = both, total
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])

    return links.mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` of ``token_groups`` by what the whole corpus says about them.

    Adds ``n_links``; ``n_best``, the links whose pair is linked at least as
    often as any other pair with the same second id; and ``count_sum``, the sum
    over links of how often their pair is linked.  Other columns are kept.

    The table of pairs is sent to all tasks.  It cannot outgrow the
    vocabularies: of two tokens that end together in a text, one ends with the
    other, so each token has at most as many partners of another spelling as it
    has bytes (about half a million pairs for two vocabularies of 50,000)."""
    spark = aligned.sparkSession
    stored = Workspace(spark, "token-alignment").store(aligned)
    partners = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    pairs = (_counted(stored.select("links"))
             .withColumn("best", F.col("count") == F.max("count").over(partners)).toArrow().sort_by("pair"))
    known = spark.sparkContext.broadcast({name: pairs[name].to_numpy() for name in pairs.column_names})

    @arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
    def weigh(links: pa.Array) -> pa.Array:
        pairs = known.value
        sums = []
        for row in links:
            place = np.searchsorted(pairs["pair"], np.frombuffer(row.as_py(), np.int64))
            sums.append((len(place), int(pairs["best"][place].sum()), int(pairs["count"][place].sum())))
        names = ["n_links", "n_best", "count_sum"]
        return pa.StructArray.from_arrays([pa.array([s[i] for s in sums], pa.int64()) for i in range(3)], names)

    others = [name for name in aligned.columns if name != "links"]
    return stored.select(*others, weigh(F.col("links")).alias("weighed")).select(*others, "weighed.*")
