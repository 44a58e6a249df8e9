"""Token counts, token alignment and the dataset manifest against plain Python versions, over made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm import alignment, manifest, queries, token_counts, tokens

TEXTS = [None, "", " ", "  two  spaces ", "plain words, don't stop", "tabs\tand\r\n\nlines \n", "ação 日本語テキスト",
         "𝒳𝒴 👩‍👩‍👧‍👧 ﷽ e\u0301", "x" * 5000, "<|endoftext|>", "a<|endoftext|>b <|endoftext|>", "<s>word</s> <0x0A> <unk>",
         "\u2581lower block", "no\u00a0break\u3000space\u2028line", "\x00\x1f\x7f", "same words, same words " * 300]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "own") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "again"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, `n.a` string").repartition(3)


def test_counts_equal_the_library(docs, folder):
    path = os.path.join(folder, queries.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    for row in docs.select("text", token_counts.count_tokens(F.col("text"), path).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert docs.limit(0).select(token_counts.count_tokens(F.col("text"), path)).count() == 0
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(folder, "word_bpe_49k.json"))


def test_parts_are_cut_where_words_end():
    text = " one two  three\nfour five" * 50
    for size in (1, 7, 100, 10_000):
        cut = list(tokens.parts(text, size))
        assert "".join(cut) == text and all(part[0] == " " for part in cut)
    assert list(tokens.parts("x" * 100, 10)) == ["x" * 100]


class ByHand:
    """Both tokenizers, their tokens' bytes and the groups between common ends."""

    def __init__(self, folder):
        self.a = Tokenizer.from_file(os.path.join(folder, queries.TOKENIZER_FILE))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, queries.PIECES_FILE))
        self.shown = {token: text for text, token in self.a.get_vocab().items()}
        self.byte = {char: byte for byte, char in enumerate(tokens.byte_characters())}

    def _piece(self, token):
        piece = self.b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(token) else piece.replace("\u2581", " ").encode()

    def groups(self, text):
        if not text:
            return []
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        spelled = [[bytes(self.byte[c] for c in self.shown[t]) for t in a], [self._piece(t) for t in b]]
        if any(b"".join(pieces) != (" " + text).encode() for pieces in spelled):
            return []
        ends = []
        for pieces in spelled:
            at, last = 0, {}
            for i, piece in enumerate(pieces):
                at += len(piece)
                last[at] = i + 1
            ends.append(last)
        found, a_from, b_from = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            a_to, b_to = ends[0][end], ends[1][end]
            found.append((a[a_from:a_to], b[b_from:b_to]))
            a_from, b_from = a_to, b_to
        return found


def test_alignment(docs, folder):
    hand = ByHand(folder)
    groups = {text: hand.groups(text) for text in set(TEXTS) | {"no id"}}
    rows = docs.collect()
    counts = collections.Counter((a[-1], b[-1]) for row in rows for a, b in groups[row.text])
    best = collections.defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    aligned = alignment.with_link_counts(alignment.token_groups(
        docs, os.path.join(folder, queries.TOKENIZER_FILE), os.path.join(folder, queries.PIECES_FILE)))
    found = aligned.collect()
    assert len(found) == len(rows) and any(r.n_a == 0 for r in found if r.document.text)
    for row in found:
        want = groups[row.document.text]
        links = [(a[-1], b[-1]) for a, b in want]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in want)
        assert (row.n_a, row.n_b, row.n_links, row.n_best, row.count_sum) == (
            sum(len(a) for a, _ in want), sum(len(b) for _, b in want), len(want),
            sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
    empty = docs.limit(0).select("doc_id", "text")
    assert alignment.with_link_counts(alignment.token_groups(
        empty, os.path.join(folder, queries.TOKENIZER_FILE), os.path.join(folder, queries.PIECES_FILE))).count() == 0


def test_words_align_as_in_the_whole_text(folder, monkeypatch):
    aligner = alignment.TokenAligner(os.path.join(folder, queries.TOKENIZER_FILE),
                                     os.path.join(folder, queries.PIECES_FILE))
    texts = [*TEXTS, "".join(TEXTS[3:8]) * 20, " ".join(map(str, TEXTS))]
    by_word = aligner.align(texts)
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", 50)
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 3)
    assert [aligner.align([text])[0] for text in texts] == by_word
    aligner.by_word = False
    aligner.known.clear()
    assert aligner.align(texts) == by_word and by_word[-2].n_a > 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, at):
    for level in tree[:-1]:
        run = level[at - at % 16:at - at % 16 + 16]
        yield "".join(run[:at % 16]), "".join(run[at % 16 + 1:])
        at //= 16


def test_manifest(spark):
    """A group over two builders, one that ends with a single leaf, small groups, and repeated and missing values."""
    rows = [(i, "big", f"text {i}") for i in range(4097 + 300)] + [(i, "even", "ünïcode") for i in range(17)]
    rows += [(1, None, "a"), (None, None, None), (None, None, None), (3, "one", ""), (3, "Ω", "same"), (3, "Ω", "same")]
    rows += [(i, f"group {i}", "x") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn(
        "sent.back", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).when(F.col("doc_id") == 5, "changed")
        .otherwise(F.col("text"))).repartition(5)
    found = manifest.prove_rows(docs, ["doc_id", "text"], received={"text": "sent.back"}).collect()

    def leaf(doc_id, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    groups = collections.defaultdict(list)
    for doc_id, source, text in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, text)))
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: levels([leaf for *_, leaf in sorted(groups[source])]) for source in order}
    top = levels([trees[source][-1][0] for source in order])
    want = collections.Counter()
    for doc_id, source, text in rows:
        at = trees[source][0].index(leaf(doc_id, text))
        if source in (None, "Ω"):
            continue  # equal leaves take places in any order
        path = [*siblings(trees[source], at), *siblings(top, order.index(source))]
        folded = leaf(doc_id, "changed" if doc_id == 5 else text)
        for left, right in path:
            folded = digest(left + folded + right)
        want[(doc_id, source, trees[source][0][at], trees[source][-1][0], top[-1][0],
              digest("".join(left + right for left, right in path)), folded, folded == top[-1][0])] += 1
    assert len(found) == len(rows)
    assert collections.Counter((r.document.doc_id, r.document.source, *r[1:]) for r in found
                               if r.document.source not in (None, "Ω")) == want
    assert all(r.verified for r in found if r.document.source in (None, "Ω"))
    assert manifest.prove_rows(docs.limit(0), ["doc_id", "text"]).count() == 0


@pytest.mark.parametrize("size", [1, 2, 16, 17, 256, 300, 4096, 4097, 5000])
def test_log_places_count_through(size):
    places, level = [], 0
    while True:
        count = (size - 1 >> 4 * level) + 1
        places += [(manifest.log_position(level, i, size), min((i + 1) << 4 * level, size), level) for i in range(count)]
        if count == 1:
            break
        level += 1
    assert sorted(place for place, *_ in places) == list(range(len(places)))
    # A node comes after everything that ends earlier, and after the nodes below it.
    assert sorted(places) == sorted(places, key=lambda node: node[1:])
