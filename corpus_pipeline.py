"""Cleaning of a document corpus for language-model training.

``run`` applies the stages in order. Each stage's result is written as Parquet
and read again as the next one's documents, so a stage that fails can be
repeated from its input. All stages but the last return rows of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import byte_pairs, corpus, decontamination, near_duplicates, quality, toxicity
from ordersight.session import scratch_dir

REJECT_TOXIC_FROM = 0.3
REJECT_QUALITY_BELOW = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    model = toxicity.fit(docs, corpus.read(spark, sf_dir, "labels"), F.lit(True))
    scored = toxicity.with_score(docs, model, out="_toxicity")
    return scored.where(F.col("_toxicity") < REJECT_TOXIC_FROM).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line field finds good enough."""
    field = quality.fit(docs, corpus.read(spark, sf_dir, "labels"), F.lit(True))
    scored = quality.with_score(docs, field, out="_quality")
    return scored.where(F.col("_quality") >= REJECT_QUALITY_BELOW).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.with_matches(docs, corpus.read(spark, sf_dir, "benchmark"), out="_matches")
    return found.where(F.size("_matches") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids) of every document, by the 50k byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (byte_pairs.with_ids(docs.select("doc_id", "source", "text"), ranks)
            .select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result kept in the shared checkpoint folder."""
    docs = corpus.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_dir(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
