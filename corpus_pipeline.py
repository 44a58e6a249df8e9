"""The corpus pipeline: from raw documents to token ids in training order.

``STAGES`` lists the steps.  Each one takes ``(spark, docs, base_dir)`` and
returns a DataFrame that is written as Parquet and read again as the next
step's ``docs``; all but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import exact_dedup, mixing, near_text, tokens, toxicity
from claimlake.llm.common import Workspace
from claimlake.llm.queries import VOCABULARY_FILE, learning_labels
from claimlake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the lexicon scores as toxic.  The lexicon is learned
    from the labelled documents of the ``documents`` table."""
    labelled = read_table(spark, base_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(labelled, learning_labels(spark, base_dir))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts, the one with the largest id."""
    return exact_dedup.drop_equal_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    return near_text.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sort all documents so that sources keep their target weights throughout."""
    return mixing.in_mixed_order(docs)


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids per document (packed little-endian 32-bit), and whether they
    decode to the document's text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    text = F.coalesce("text", F.lit("")).cast("binary")
    encoded = docs.select("doc_id", "lang", "source", text.alias("body"),
                          tokens.encode_text(F.col("text"), vocabulary).alias("ids"))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          "ids", (tokens.decode_ids(F.col("ids"), vocabulary) == F.col("body")).alias("exact"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base_dir``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, base_dir))
    return docs
