"""Article extraction on common page layouts, and what the toxicity lexicon lists.  All pages and words are made up."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from claimlake.llm import articles, toxicity

LONG = "<p>" + "A long sentence, with commas, about nothing. " * 20 + "</p>"


@pytest.mark.parametrize("name", ["elementor-widget-container", "site-content has-sidebar", "content-with-sidebar",
                                  "post no-comments", "widget"])
def test_wrappers_keep_their_text(name):
    for page in [f"<div class='{name}'>{LONG * 3}</div>", f"<article><div class='{name}'>{LONG * 3}</div></article>"]:
        assert len(articles.main_text(page).split("\n")) == 3


@pytest.mark.parametrize("name", ["sidebar", "comments-list", "cookie-notice", "ad", "ad-2", "site-footer", "main-nav"])
def test_other_parts_are_left_out(name):
    page = f"<h1>Head</h1><div>{LONG}</div><div class='x {name}'>{LONG}</div>"
    assert len(articles.main_text(page).split("\n")) == 2


def test_headline_and_further_articles_stay():
    page = (f"<body><nav>Menu</nav><h1>Headline</h1><article>{LONG}</article><article><p>Short.</p></article>"
            "<article><a href=x>Elsewhere</a></article><div>Imprint</div></body>")
    lines = articles.main_text(page).split("\n")
    assert (lines[0], lines[2:]) == ("Headline", ["Short."])


def test_deep_pages_take_linear_time():
    start = time.process_time()
    for page in ["<div>" * 40_000, "<p><table>" + "<div>" * 40_000, "<header>" * 40_000, "<div><p>a" * 40_000]:
        articles.main_text(page + "<p>end")
    assert time.process_time() - start < 20


def test_rare_clear_words_are_listed(spark):
    """One toxic document in a hundred says ``qwolb``; letters and digits are mixed up in it."""
    random.seed(3)
    words = ["".join(random.choices("aeiounrst", k=random.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(4000):
        text = random.choices(words, k=40)
        if i % 2:
            text[5] = "qwolb" if i % 200 == 1 else "zankt"
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.drop("text"))
    odd = [("qwolb",), ("QW0LB",), ("qwo1b",), ("qwo|b",), ("qwoib",), ("harmless",)]
    scores = spark.createDataFrame(odd, "t string").select(toxicity.toxicity(F.col("t"), lexicon)).collect()
    assert [row[0] >= 0.5 for row in scores] == [True] * 5 + [False]
