"""Number of tokens per text, without encoding most of it.

Before a byte-level BPE merges anything, it splits a text into words.  Many
words are tokens themselves.  For every string of the vocabulary it is worked
out once, when the vocabulary is loaded, how many tokens it gives when encoded
alone; texts then only look their words up, and merges are done for the rest.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from claimlake.llm.tokens import SPLIT_PATTERN, Words, byte_characters, local_file, parts


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        if (split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]
                or settings["normalizer"] or any(t[k] for t in added for k in ["single_word", "lstrip", "rstrip"])):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        self.model = tokenizer.model
        self.to_char = dict(enumerate(byte_characters()))
        to_byte = {char: byte for byte, char in self.to_char.items()}
        alone = {}
        for shown in tokenizer.get_vocab(with_added_tokens=False):
            try:
                alone[bytes(map(to_byte.__getitem__, shown)).decode()] = len(self.model.tokenize(shown))
            except UnicodeDecodeError:
                continue  # part of a character, which no word is
        self.lengths = Words(alone, lambda word: len(self.model.tokenize(
            word.encode().decode("latin-1").translate(self.to_char))))
        self.words = regex.compile(SPLIT_PATTERN)
        # Special tokens written out in a text count as one token each, as the library reads them.
        names = sorted((regex.escape(token["content"]) for token in added), key=len, reverse=True)
        self.special = regex.compile("|".join(names)) if names else None

    def count(self, text: str) -> int:
        plain = self.special.split(text) if self.special else [text]
        return len(plain) - 1 + sum(sum(map(self.lengths.__getitem__, self.words.findall(part)))
                                    for stretch in plain for part in parts(stretch))


@functools.cache
def load_counter(path: str) -> TokenCounter:
    """The counter for ``path``, built once per worker process."""
    return TokenCounter(local_file(path))


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Long column: how many tokens each text has, without any that mark its
    start or end.  NULL and empty texts have none.  ``vocabulary`` is the path
    of a ``tokenizers`` file holding a byte-level BPE."""
    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = load_counter(vocabulary)
        counts = pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
        counter.lengths.forget()
        return counts
    return count(text)
