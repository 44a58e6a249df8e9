"""Byte-level BPE encoding and decoding over Arrow batches.

A rank file in the ``.tiktoken`` format lists each token's bytes and id.  The
``tokenizers`` library merges characters, not bytes, so every byte is shown to
it as one printable character; decoding reverses that table.  Words that are
tokens themselves are looked up; only the others are merged.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import models

from claimlake.llm.common import packed, release_memory

# The split pattern that belongs to the rank files.  Letters come first, before the
# endings after an apostrophe: no word fits both, and most words are letters.
SPLIT_PATTERN = (r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The split pattern never matches across a space that follows other text, so a
# text may be cut there.  Longer texts are worked off in parts of about this size.
PART_CHARS = 1_000_000
_CUT = regex.compile(r"(?<=\S)(?= )")
# Words remembered within a batch beside the vocabulary, and the longest one.
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 48


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters, cut before a space that
    follows other text."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Words(dict):
    """Answers by word: those of the vocabulary for good, and a bounded number
    of others, which ``work_out`` gives."""

    def __init__(self, vocabulary: dict, work_out: Callable[[str], object]):
        super().__init__(vocabulary)
        self.vocabulary, self.work_out = vocabulary, work_out

    def __missing__(self, word: str):
        answer = self.work_out(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= len(self.vocabulary) + REMEMBERED_WORDS:
                self.forget()
            self[word] = answer
        return answer

    def forget(self) -> None:
        """Drop all words but the vocabulary, so that an idle process holds no more."""
        self.clear()
        self.update(self.vocabulary)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable in Latin-1, otherwise the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary read from a rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank)
                          for token, rank in (line.split() for line in lines if line.strip())}
        self.to_char = dict(enumerate(byte_characters()))
        self.token_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.token_bytes[rank] = token
        merges = [tuple(map(self._shown, self._halves(token)))
                  for token in self.token_bytes if len(token) > 1]
        self.model = models.BPE(vocab={self._shown(t): r for t, r in self.ranks.items()},
                                merges=merges, ignore_merges=True)
        self.words = regex.compile(SPLIT_PATTERN)
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(self.token_bytes))]
        whole = {}
        for token, rank in self.ranks.items():
            try:  # with ``ignore_merges`` a word that is a token is never split
                whole[token.decode()] = self.packed[rank]
            except UnicodeDecodeError:
                continue  # part of a character, which no word is
        self.known = Words(whole, self._merge)

    def _shown(self, token: bytes) -> str:
        return token.decode("latin-1").translate(self.to_char)

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge gives ``token``: what remains when only
        merges of lower rank are applied to its bytes."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.token_bytes)), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _merge(self, word: str) -> bytes:
        # Of printable ASCII characters, only the space is shown as another one.
        shown = (word.replace(" ", self.to_char[32]) if word.isascii() and word.isprintable()
                 else self._shown(word.encode()))
        return b"".join([self.packed[token.id] for token in self.model.tokenize(shown)])

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, packed as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(map(self.known.__getitem__, self.words.findall(part))) for part in parts(text))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of packed ids.  A token may hold part of a character, so only
        the joined bytes of a whole text are sure to be valid UTF-8."""
        return b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I")))

    def starts(self, ids: bytes) -> list[int]:
        """For each id the index of the character that its first byte belongs
        to.  Tokens inside one character share that character's index."""
        found, characters = [], -1
        for token in map(self.token_bytes.__getitem__, memoryview(ids).cast("I")):
            opens = [byte & 0xC0 != 0x80 for byte in token]
            found.append(characters + 1 if opens[0] else characters)
            characters += sum(opens)
        return found


def local_file(path: str) -> str:
    """``path`` as a worker reads it.  A bare file name is looked up among the
    files shipped with ``SparkContext.addFile``."""
    return path if os.path.dirname(path) else SparkFiles.get(path)


@functools.cache
def load_vocabulary(path: str) -> ByteBpe:
    """The vocabulary at ``path``, built once per worker process."""
    return ByteBpe(local_file(path))


def encode_text(text: Column, vocabulary: str) -> Column:
    """Binary column of packed little-endian 32-bit ids; NULL counts as empty."""
    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load_vocabulary(vocabulary)
        ids = pa.array([bpe.encode(t.as_py() or "") for t in texts], pa.binary())
        bpe.known.forget()
        release_memory()
        return ids
    return encode(text)


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """Binary column with the bytes that packed ids stand for."""
    @arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        release_memory()
        bpe = load_vocabulary(vocabulary)
        return pa.array([bpe.decode(p.as_py() or b"") for p in packed], pa.binary())
    return decode(ids)


def token_starts(ids: Column, vocabulary: str) -> Column:
    """Array column: the character of the text at which each token starts."""
    @arrow_udf("array<int>")
    def starts(packed: pa.Array) -> pa.Array:
        bpe = load_vocabulary(vocabulary)
        return pa.array([bpe.starts(p.as_py() or b"") for p in packed], pa.list_(pa.int32()))
    return starts(ids)


def tokenize_documents(docs: DataFrame, vocabulary: str, text: str = "text",
                       carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``document`` (struct of the ``carry`` columns, all
    by default), ``ids`` (packed ids) and ``decoded`` (their bytes, equal to the
    text in UTF-8).  NULL and empty texts give no ids."""
    columns = carry if carry is not None else docs.columns
    encoded = docs.select(packed(columns).alias("document"),
                          encode_text(F.col(text), vocabulary).alias("ids"))
    return encoded.withColumn("decoded", decode_ids(F.col("ids"), vocabulary))
