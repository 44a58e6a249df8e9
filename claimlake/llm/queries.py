"""One entry point per corpus job.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables
``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import (
    alignment, articles, exact_dedup, mixing, near_text, near_vectors, repeats, sharding, tokens, toxicity,
    url_rules)
from claimlake.llm import token_counts as counting
from claimlake.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
URL_RULES = [
    url_rules.Rule("com", "/", "allow"),
    url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"),
    url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
]


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents (CRC-32 of the id divisible by 5) that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learning_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of documents outside the held-out fifth."""
    return read_table(spark, base_dir, "labels").where(~held_out())


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its toxicity score, from a lexicon learned outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(docs, learning_labels(spark, base_dir))
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the id that stays for its text, the group's size and the
    SHA-256 of its text.  Of equal texts the largest doc_id stays."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    marked = exact_dedup.mark_equal_texts(docs, carry=["doc_id", "text_sha256"])
    return marked.select("document.doc_id", "keep_id", "group_size", "kept",
                         "document.text_sha256")


def document_tokens(spark: SparkSession, base_dir: str,
                    vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the text
    decoded from them.  ``vocabulary`` is the path of a rank file, by default
    the multilingual one in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encoded = tokens.tokenize_documents(read_table(spark, base_dir, "documents"), vocabulary,
                                        carry=["doc_id"])
    return encoded.select(
        "document.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its size, its number of tokens and whether it is longer
    than ``CONTEXT_TOKENS``.  ``vocabulary`` is the path of a ``tokenizers``
    file, by default the one in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, base_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        counting.count_tokens(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def aligned_tokens(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per document: how the tokens of two tokenizers line up in its text, and
    how usual the linked pairs of ids are in the whole table.  ``folder`` holds
    both tokenizers' files, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    groups = alignment.token_groups(read_table(spark, base_dir, "documents"), os.path.join(folder, TOKENIZER_FILE),
                                    os.path.join(folder, PIECES_FILE), carry=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    links = alignment.with_link_counts(groups.select("document.doc_id", "n_a", "n_b", "links",
                                                     digest.alias("groups_sha256")))
    # Every group ends with one link.
    return links.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        "groups_sha256")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: the article's text, one block per line, and its length."""
    pages = read_table(spark, base_dir, "pages")
    extracted = pages.select("page_id", "url", articles.extract_article(F.col("html")).alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its place in an order in which every source keeps its
    target weight (square root of its size) at any point."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, carry=["doc_id"]).select(
        "document.doc_id", "source", "block", "slot", "position")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: one of 8 shards with equal row counts, and its slot there.
    Documents with equal texts share a shard as far as the counts allow."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, shards=8, carry=["doc_id", "size", "text_crc32"])
    return placed.select("document.*", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the class of near-duplicates it belongs to (smallest
    doc_id in it), the class size and whether the document stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    marked = near_text.mark_near_duplicates(docs, carry=["doc_id"])
    return marked.select("document.doc_id", "class_id", "class_size", "kept")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: host and path of its URL, the longest of ``URL_RULES`` that
    fits, and whether the page is allowed or blocked."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return pages.select("page_id", url_rules.judge_urls(pages, URL_RULES).alias("v")).select(
        "page_id", "v.*")


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: how many others have a cosine of at least 0.9 with it,
    and the smallest vec_id it is linked with over any number of steps."""
    return near_vectors.link_near_vectors(read_table(spark, base_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size, what is removed because a string of 200 bytes
    also starts elsewhere, and the SHA-256 of the rest."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    found = repeats.find_repeats(docs, carry=["doc_id", "text_sha256"])
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(
        F.sha2("kept", 256), "document.text_sha256").alias("kept_sha256"))
