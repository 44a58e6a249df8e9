"""Operators on document texts against plain Python versions, over small made-up rows."""

from __future__ import annotations

import collections
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from claimlake.llm import exact_dedup, near_text, repeats, tokens
from claimlake.llm.common import release_memory
from claimlake.llm.queries import VOCABULARY_FILE

SCHEMA = "doc_id long, text string, source string, kept string"


def made_up_documents():
    """Random words with copies, near copies, a common passage and odd rows."""
    random.seed(5)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(900)]
    passage = " ".join(random.choices(words, k=70))
    rows = []
    for i in range(120):
        text = random.choices(words, k=random.choice([3, 40, 120, 300]))
        if i % 5 == 0:
            text[len(text) // 2:len(text) // 2] = [passage]
        rows.append((i, " ".join(text)))
        if i % 6 == 0:
            rows.append((1000 + i, " ".join(text)))
        if i % 7 == 0 and len(text) > 100:
            text[10] = "changed"
            rows.append((2000 + i, " ".join(text)))
    rows += [(None, None), (5000, ""), (5001, "  "), (None, "only here"), (5002, "x" * 3000),
             (5002, "x" * 3000), (5003, "é" * 150), (5004, "ab " * 400), (5005, rows[0][1])]
    return [(i, t, None if (i or 0) % 3 else "s", "own column") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def by_text(rows):
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    return groups


def test_exact_copies(docs, rows):
    found = exact_dedup.mark_equal_texts(docs).collect()
    groups = by_text(rows)
    assert len(found) == len(rows)
    for row in found:
        group = groups[row.document.text or ""]
        assert row.group_size == len(group)
        assert row.keep_id == max((i for i in group if i is not None), default=None)
    kept = [row.document for row in found if row.kept]
    assert sorted(d.text or "" for d in kept) == sorted(groups)
    assert exact_dedup.drop_equal_texts(docs).columns == docs.columns


def test_exact_copies_split_late(spark):
    long = "a" * 70_000
    frame = spark.createDataFrame([(1, long + "b"), (2, long + "c"), (3, long + "b")], "doc_id long, text string")
    found = {r.document.doc_id: r.keep_id for r in exact_dedup.mark_equal_texts(frame).collect()}
    assert found == {1: 3, 2: 2, 3: 3}


def shingle_sets(texts):
    for text in texts:
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        yield {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(docs, rows):
    texts = sorted(by_text(rows))
    sets, root = list(shingle_sets(texts)), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    expected = collections.defaultdict(list)
    for doc_id, text in rows:
        expected[root[texts.index(text)]].append(doc_id)
    found = collections.defaultdict(list)
    marked = near_text.mark_near_duplicates(docs).collect()
    for row in marked:
        found[row.class_id, row.class_size].append(row.document.doc_id)
    order = lambda ids: sorted(ids, key=lambda i: (i is None, i))
    assert collections.Counter(tuple(order(v)) for v in expected.values()) == collections.Counter(
        tuple(order(v)) for v in found.values())
    assert all(order(ids)[0] == low and len(ids) == size for (low, size), ids in found.items())
    assert sum(row.kept for row in marked) == len(expected)


def test_near_copies_within_a_template(spark):
    """Texts that share a template are just not similar; some have one near copy."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=8))
    template, texts = [word() for _ in range(170)], []
    for _ in range(150):
        own = [word() for _ in range(24)]
        texts += [" ".join(template[:80] + own + template[80:]),
                  " ".join(template[:80] + own[:12] + [word() for _ in range(12)] + template[80:])]
    sets = list(shingle_sets(texts))
    similar = {(j, i) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)}
    assert similar == {(i, i + 1) for i in range(0, len(texts), 2)}
    marked = near_text.mark_near_duplicates(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.document.doc_id: r.class_id for r in marked} == {i: i - i % 2 for i in range(len(texts))}


def test_texts_that_only_share_a_template_are_not_compared_in_full(spark, monkeypatch):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=8))
    template = [word() for _ in range(170)]
    texts = [" ".join(template[:80] + [word() for _ in range(30)] + template[80:]) for _ in range(200)]
    compared, verified = [], near_text._verified
    monkeypatch.setattr(near_text, "_verified", lambda pairs, words: (
        compared.append(pairs.count()) or verified(pairs, words)))
    marked = near_text.mark_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert marked.where("class_size > 1").count() == 0
    assert len(compared) == 2 and compared[1] < len(texts)


def test_sketches_differ_no_more_than_shingles():
    values = np.random.default_rng(8).integers(1, 1 << 62, 3000).astype(np.uint64)
    for common, own in [(0, 1), (100, 0), (100, 10), (1000, 250), (0, 1000)]:
        first, second = values[:common + own], np.append(values[:common], values[-own:] if own else [])
        bits = near_text.sketches(np.repeat([0, 1], common + own), np.concatenate([first, second]).astype(np.uint64), 2)
        differ = sum(int(word).bit_count() for word in bits[0] ^ bits[1])
        assert min(own, 50) <= differ <= 2 * own


def test_signatures_agree_like_weighted_sets():
    random = np.random.default_rng(3)
    first, second = random.integers(1, 5, 400).astype(float), random.integers(1, 5, 400).astype(float)
    second[100:] = first[100:]
    second[:50] += 0.5
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    agreed = []
    for _ in range(30):
        element = random.integers(1, 1 << 62, 400).astype(np.uint64)
        rows = near_text.dart_signatures(np.repeat([0, 1], 400), np.tile(element, 2),
                                         np.concatenate([first, second]), 2)
        agreed.append((rows[0] == rows[1]).mean())
    assert np.mean(agreed) == pytest.approx(similarity, abs=0.03)


def without_repeats(texts):
    """(removed bytes, removed runs, rest) of each text, from a count of all strings."""
    size = repeats.LENGTH
    count = collections.Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - size + 1):
            if count[text[i:i + size]] > 1:
                gone[i:i + size] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        yield int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("together", [repeats.MOST_TOGETHER, 2])
def test_repeated_passages(docs, rows, together):
    texts = [text.encode() for _, text in rows]
    expected = collections.Counter(
        (doc_id, len(text), *cut) for (doc_id, _), text, cut in zip(rows, texts, without_repeats(texts)))
    found = repeats.find_repeats(docs, together=together).collect()
    assert expected == collections.Counter(
        (r.document.doc_id, r.n_bytes, r.n_removed, r.n_spans,
         bytes(r.kept if r.kept is not None else (r.document.text or "").encode())) for r in found)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_tokens_equal_tiktoken(spark, docs, rows, vocabulary):
    bpe = tokens.load_vocabulary(vocabulary)
    other = tiktoken.Encoding("same", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    odd = ["a\x1cb !\x1c? \u200b\u3000x", "it's I'LL  we'll\n\n\n end ", "日本語のテキスト 12٣४½²", "👩‍👩‍👧 café\u0301", "\r\n\t x\u00a0\u00a0y"]
    every = ["".join(f"a{chr(c)}1{chr(c)} {chr(c)}! " for c in range(start, start + 997)
                     if not 0xD800 <= c < 0xE000 and c < 0x110000) for start in range(0, 0x30000, 997)]
    for text in odd + every:
        ids = bpe.encode(text)
        assert memoryview(ids).cast("I").tolist() == other.encode_ordinary(text)
        assert bpe.decode(ids).decode() == text
    found = tokens.tokenize_documents(docs, vocabulary).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.decoded).decode() == (row.document.text or "")


def test_token_starts_with_split_characters(vocabulary):
    bpe = tokens.load_vocabulary(vocabulary)
    text = "a 👩x 𒀀b"
    ids = bpe.encode(text)
    pieces = [bpe.token_bytes[i] for i in memoryview(ids).cast("I")]
    at = 0
    for piece, start in zip(pieces, bpe.starts(ids), strict=True):
        assert start == len(text.encode()[:at].decode(errors="ignore"))
        at += len(piece)


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_equal_texts(none).count() == 0
    assert near_text.mark_near_duplicates(none).count() == 0
    assert repeats.find_repeats(none).count() == 0
    assert tokens.tokenize_documents(none, vocabulary).count() == 0


def test_split_pattern_finds_the_same_words_as_the_published_one():
    published = regex.compile(
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    own = regex.compile(tokens.SPLIT_PATTERN)
    draw = random.Random(6)
    odd = "".join(draw.choices("'stremvld aé1²五  \n\t\u00a0\u0301.,_", k=100_000))
    assert own.findall(odd) == published.findall(odd)


def test_freed_arrays_are_given_back():
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    blocks = [np.ones(8_000) for _ in range(3_000)]  # 192 MB
    before, last = held(), blocks[-1]
    del blocks
    release_memory()
    assert held() < before - 150_000_000 and last[0] == 1
