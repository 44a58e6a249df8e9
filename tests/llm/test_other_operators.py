"""Vectors, URLs, pages, mixing, sharding, toxicity and the pipeline, over small made-up rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlake.llm import articles, mixing, near_vectors, sharding, toxicity, url_rules


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12))
    vectors[300:600] = vectors[0] + rng.normal(size=(300, 12)) * 0.05
    vectors[600:700] = vectors[100:200] + rng.normal(size=(100, 12)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] + [1.0] * 11), (2003, [None] + [1.0] * 11),
           (None, vectors[5].tolist()), (2004, [1.0, 2.0]), (7, vectors[7].tolist())]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = found.collect()
    assert len(found) == len(rows) + len(odd)
    units = np.vstack([vectors, vectors[5], vectors[7]])
    ids = [*range(900), None, 7]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    links = collections.defaultdict(list)
    for i, n in zip(ids, near.sum(axis=1) - 1):
        links[i].append(int(n))
    have = collections.defaultdict(list)
    for row in found:
        if (row.vec_id or 0) < 2000:
            have[row.vec_id].append(row.n_links)
        else:
            assert (row.n_links, row.component_id, row.kept) == (0, row.vec_id, True)
    true, got = sum(map(sum, links.values())), sum(map(sum, have.values()))
    assert all(sum(have[i]) <= sum(links[i]) for i in links)
    assert got >= 0.95 * true and found[0].audited_recall >= 0.95
    assert near_vectors.link_near_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def linked_by_hand(vectors):
    near = vectors @ vectors.T >= near_vectors.SIMILARITY
    root = np.arange(len(vectors))
    while True:
        lower = np.where(near, root, len(vectors)).min(axis=1)
        if (lower == root).all():
            return {i: (n - 1, r) for i, (n, r) in enumerate(zip(near.sum(axis=1).tolist(), root.tolist()))}
        root = lower


@pytest.mark.parametrize("noise, degrees, rows", [(0.1, 27, 600), (0.29, 80, 2600)])
def test_dense_groups_of_vectors(spark, noise, degrees, rows):
    """Two tight groups side by side; two loose ones larger than a shard."""
    draw, angle = np.random.default_rng(4), np.radians(degrees)
    centres = np.zeros((2, 32))
    centres[:, :2] = [[1, 0], [np.cos(angle), np.sin(angle)]]
    vectors = np.repeat(centres, [2 * rows, rows], axis=0)
    vectors += draw.normal(size=vectors.shape) * noise / np.sqrt(32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = near_vectors.link_near_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked_by_hand(vectors)


def test_missed_links_are_found_by_direct_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAST_RECALL", 2)  # no search is good enough
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 60)
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(size=(40, 8)), 10, axis=0) + draw.normal(size=(400, 8)) * 0.35
    vectors[:90] = vectors[0] + draw.normal(size=(90, 8)) * 0.03
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = near_vectors.link_near_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked_by_hand(vectors)


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i), 0.0]) for i in range(4)] + [(10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [2.0, -1.0]), (13, [5.0])]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        0: (0, 0), 1: (1, 1), 2: (2, 1), 3: (1, 1), 10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}


def best_rule(url, rules):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    if not parts:
        return "", "", None, "allow"
    host, path = re.sub("[A-Z]", lambda c: c[0].lower(), parts[1]), parts[2]
    fits = [(len(r.key), len(r.host), r.key, r.verdict) for r in rules
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark):
    random.seed(2)
    urls = [f"http://{random.choice('abC')}.x{i % 90}.org/{random.choice('pqr')}{i % 7}/z?u" for i in range(1500)]
    urls += [None, "", "no scheme", "https://X1.ORG", "ftp://x2.org#/p", "a://b://x3.org/p", "http:///p",
             f"http://{'a.' * 9000}x4.org/p"]
    rules = [url_rules.Rule(f"x{i}.org", random.choice(["/p", "/q1/", "/", ""]), random.choice(url_rules.VERDICTS))
             for i in range(70)] + [url_rules.Rule("a.x5.org", "/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "i int, url string")
    for row in pages.select("i", url_rules.judge_urls(pages, rules).alias("v")).select("i", "v.*").collect():
        assert tuple(row)[1:] == best_rule(urls[row.i], rules)
    assert pages.limit(0).select(url_rules.judge_urls(pages.limit(0), rules)).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>never closed &amp; fine", "never closed & fine"),
    ("<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>One,  two\n three.<p>Four<br>five.</article>"
     "<aside>More</aside><footer>&copy;</footer>", "Title\nOne, two three.\nFour five."),
    ("<div class='cookie-notice'><p>We use cookies, many of them, for you.</p></div><div><p>The <b>bo</b>ld text.</p>"
     "<form><p>Name</p></form></div><div id=comments><p>First, again, and again, and again!</p></div>",
     "The bold text."),
    ("<article><script>var a='</p><p>no';</script><!-- <p>no</p> --><p title='a > b'>yes</p></article>", "yes"),
])
def test_articles(page, text):
    assert articles.main_text(page) == text


def test_short_neighbours_of_the_text_stay():
    long = "<p>" + "A long sentence, with commas, about nothing. " * 20 + "</p>"
    page = (f"<body><div><h1>Headline</h1><div>{long * 3}</div><div><p>Short one.</p><p>Another.</p></div>"
            "<div><a href=x>Elsewhere</a> <a href=y>More</a></div><div class=sidebar>Aside</div></div></body>")
    lines = articles.main_text(page).split("\n")
    assert lines[0] == "Headline" and lines[4:] == ["Short one.", "Another."]


def test_long_page_and_column(spark):
    page = "<div>" * 3000 + "<p>" + "word " * 50_000 + "</p>" + "<" * 5000
    assert articles.main_text(page).startswith("word word")
    rows = spark.createDataFrame([("<p>a</p>",), (None,)], "html string")
    assert [r[0] for r in rows.select(articles.extract_article(F.col("html"))).collect()] == ["a", ""]


def test_schedule_stays_within_one_block():
    weights = mixing.whole_weights({"a": 0.5, "b": 0.3, "c": 0.1999, "d": 0.0001}, 100)
    assert sum(weights.values()) == 100 and min(weights.values()) == 1
    given = collections.Counter()
    for slot, (source, block) in enumerate(mixing.one_period(weights), start=1):
        assert block == given[source]
        given[source] += 1
        for name, weight in weights.items():
            assert abs(given[name] - slot * weight / 100) < 1
    assert given == weights


def test_mixing_places_every_row_once(spark):
    rows = [(i, None if i % 50 == 0 else f"s{i % 3 if i % 4 else 0}", "x") for i in range(3000)] + [(None, "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position string").repartition(7)
    placed = mixing.mix_sources(docs, weights={"s0": 1, "s1": 1, "s2": 2, None: 1}, block_rows=5, slots=20).collect()
    placed.sort(key=lambda row: row.position)
    assert [row.position for row in placed] == list(range(len(rows)))
    assert collections.Counter((r.document.doc_id, r.source) for r in placed) == collections.Counter(r[:2] for r in rows)
    share = collections.Counter(row.source for row in placed[:200])
    assert abs(share["s2"] - 80) <= 10 and abs(share["s0"] - 40) <= 10
    assert mixing.in_mixed_order(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_are_shuffled_once_to_be_mixed(spark, capsys):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "'x' AS text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        mixing.in_mixed_order(docs).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_shards_are_even_and_hold_linked_texts(spark):
    texts = ["hot"] * 200 + [f"pair {i // 2}" for i in range(200)] + [f"single {i}" for i in range(198)] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(6)
    placed = sharding.assign_shards(docs, shards=7).collect()
    sizes = collections.Counter(row.shard for row in placed)
    assert sum(sizes.values()) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(row.slot for row in placed if row.shard == shard) == list(range(size))
    where = collections.defaultdict(set)
    for row in placed:
        where[row.document.text or ""].add(row.shard)
    # Dealt at random, about 86 of the 100 pairs would be apart.
    assert sum(len(s) > 1 for text, s in where.items() if text.startswith("pair")) <= 5
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def labelled_corpus(spark):
    """Made-up words; ``blorg`` and words that begin with ``zankt`` mark toxic texts."""
    random.seed(8)
    words = ["".join(random.choices("aeiounrst", k=random.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        text, toxic = random.choices(words, k=random.randint(5, 150)), int(i % 4 == 0)
        for at in range(0, len(text) if toxic else 0, 30):
            text[at] = random.choice(["blorg", "zankt" + random.choice(words)])
        if not toxic and i % 5 == 0:
            text[3:3] = ["blorg", "festival"]
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_toxicity(spark):
    docs, labels = labelled_corpus(spark)
    lexicon = toxicity.learn_lexicon(docs, labels.where("doc_id % 3 <> 0"))
    scored = docs.join(labels, "doc_id").where("doc_id % 3 = 0").select(
        "toxic", toxicity.toxicity(F.col("text"), lexicon).alias("score")).collect()
    assert np.mean([(row.score >= 0.5) == bool(row.toxic) for row in scored]) > 0.95
    odd = ["b10rg", "BLÖRG blоrg", "the blorg festival opens", "blorgs", None, ""]
    scores = [row[0] for row in spark.createDataFrame([(t,) for t in odd], "t string").select(
        toxicity.toxicity(F.col("t"), lexicon)).collect()]
    assert [s >= 0.5 for s in scores] == [True, True, False, False, False, False]
    empty = toxicity.learn_lexicon(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity(F.col("text"), empty) >= 0.5).count() == 0


def test_pipeline(spark, tmp_path):
    docs, labels = labelled_corpus(spark)
    full = docs.withColumns({"lang": F.lit("en"), "source": F.concat(F.lit("s"), F.col("doc_id") % 3),
                             "n_chars": F.length("text").cast("long")})
    copies = full.where("doc_id < 50").withColumn("doc_id", F.col("doc_id") + 1000)
    full.unionByName(copies).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = corpus_pipeline.without_toxic(spark, table, str(tmp_path))
    assert clean.columns == table.columns
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) == clean.select("text").distinct().count() and all(row.exact for row in rows)
