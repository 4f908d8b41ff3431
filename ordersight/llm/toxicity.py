"""Toxicity scores from class-conditional Kneser-Ney models.

Two word models, one learned from toxic documents and one from ordinary ones,
give every word a log-likelihood ratio: how much likelier toxic writing is to
use it. Each class counts words, then word beginnings, and backs off from there
to continuation counts that both classes share (how many different words begin
that way). An expression too rare to tell the classes apart is thus carried by
the shared counts and scores near zero.

A document is judged by length-normalized ratios: the mean over all of its
words, and the highest means of short runs of words (one insult in a long text
is still an insult). A logistic curve, fitted on documents that the models had
not seen, maps them to a score between 0 and 1.

Nulls count as empty texts; an empty text gets the score of ratios of zero.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import compress
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus

BEGINNING = 5      # characters of a word's beginning
DISCOUNT = 0.75
RUNS = (1, 3)      # words in the short runs
FOLDS = 5          # parts of the sample, each judged by models of the others
CACHE = 400_000    # words whose ratio a Python worker remembers
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


@dataclass
class Ratios:
    """log P(word | toxic) - log P(word | ordinary) of the words and the word beginnings learned from."""

    words: dict[str, float]
    beginnings: dict[str, float]

    def of(self, word: str) -> float:
        word = EDGES.sub("", word)
        known = self.words.get(word)
        return self.beginnings.get(word[:BEGINNING], 0.0) if known is None else known


def fit_ratios(words: list[str], toxic: list[int], ordinary: list[int]) -> Ratios:
    """Interpolated Kneser-Ney estimates of both classes from word counts."""
    kinds = Counter(w[:BEGINNING] for w in words)
    levels = []
    for counts in (toxic, ordinary):
        starts: Counter = Counter()
        for w, n in zip(words, counts):
            starts[w[:BEGINNING]] += n
        total = max(1, sum(counts))
        levels.append((counts, starts, total, DISCOUNT * sum(n > 0 for n in counts) / total or 1.0,
                       DISCOUNT * sum(n > 0 for n in starts.values()) / total or 1.0))

    def begins(level, start: str) -> float:
        _, starts, total, _, backoff = level
        return max(starts[start] - DISCOUNT, 0) / total + backoff * kinds[start] / len(words)

    begun = {s: tuple(begins(level, s) for level in levels) for s in kinds}
    known = {}
    for i, w in enumerate(words):
        start = w[:BEGINNING]
        p, q = (max(counts[i] - DISCOUNT, 0) / total + backoff * b / kinds[start]
                for (counts, _, total, backoff, _), b in zip(levels, begun[start]))
        known[w] = log(p / q)
    shift = log(levels[0][3] / levels[1][3])
    return Ratios(known, {s: log(p / q) + shift for s, (p, q) in begun.items()})


_remembered: dict = {}


def document_ratios(model: Ratios, token: str, texts: list[str]) -> np.ndarray:
    """Per text: the mean ratio of its words, and the highest mean over a run of each length in RUNS."""
    if _remembered.get("model") != token:
        _remembered.clear()
        _remembered.update(model=token, words={})
    known = _remembered["words"]
    out = np.zeros((len(texts), 1 + len(RUNS)))
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        if len(known) > CACHE:
            known.clear()
        for w in set(words).difference(known):
            known[w] = model.of(w)
        r = np.fromiter(map(known.__getitem__, words), dtype=float, count=len(words))
        out[i, 0] = r.mean()
        sums = np.concatenate([np.zeros(max(RUNS)), np.cumsum(r)])
        for k, run in enumerate(RUNS, 1):
            out[i, k] = (sums[max(RUNS):] - sums[max(RUNS) - run:len(sums) - run]).max() / run
    return out


@dataclass
class ToxicityModel:
    ratios: Ratios
    weights: np.ndarray
    token: str

    def score(self, texts: list[str]) -> np.ndarray:
        x = document_ratios(self.ratios, self.token, texts)
        return corpus.logistic(x @ self.weights[:-1] + self.weights[-1])


def _counted(words: DataFrame) -> tuple[list[str], np.ndarray]:
    """The words, and how often each fold's toxic and ordinary documents use them."""
    table = words.groupBy("word").agg(*[
        F.sum(F.when((F.col("fold") == fold) & (F.col("label") == label), F.col("n")).otherwise(0)).alias(f"n{fold}_{label}")
        for fold in range(FOLDS) for label in (1, 0)]).toArrow()
    counts = np.stack([column.to_numpy() for column in table.columns[1:]])
    return table.column(0).to_pylist(), counts.reshape(FOLDS, 2, -1)


def _fit_from(words: list[str], counts: np.ndarray, fold: int | None) -> Ratios:
    """Ratios learned from all folds but one."""
    used = counts.sum(axis=0) - (0 if fold is None else counts[fold])
    known = used.any(axis=0)
    return fit_ratios(list(compress(words, known)), *used[:, known].tolist())


def fit(docs: DataFrame, labels: DataFrame, where, per_class: int = 3000) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    The curve is fitted on ratios that each fold of the sample gets from models
    of the other folds. With a class missing, every score is that class's share.
    """
    spark = docs.sparkSession
    sample = corpus.labelled_sample(docs, labels, "toxic", where, per_class).withColumn(
        "fold", (F.xxhash64("doc_id", F.lit("fold")) % FOLDS + FOLDS) % FOLDS)
    words, counts = _counted(
        sample.select("fold", "label", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .withColumn("word", F.regexp_replace("word", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
        .where(F.col("word") != "").groupBy("fold", "label", "word").agg(F.count(F.lit(1)).alias("n")))
    token = f"{id(spark)}-{sample.semanticHash()}"
    x, y = [], []
    for fold in range(FOLDS):
        ratios = spark.sparkContext.broadcast(_fit_from(words, counts, fold))
        name = f"{token}-{fold}"

        def judge(batches, ratios=ratios, name=name):
            for b in batches:
                r = document_ratios(ratios.value, name, b.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(list(r)), b.column("label")], ["ratios", "label"])

        scored = (sample.where(F.col("fold") == fold).select("text", "label")
                  .mapInArrow(judge, "ratios array<double>, label int").toPandas())
        x.append(np.array(scored["ratios"].tolist()).reshape(-1, 1 + len(RUNS)))
        y.append(scored["label"].to_numpy())
        ratios.destroy()
    x, y = np.concatenate(x), np.concatenate(y)
    if len(set(y.tolist())) < 2:
        share = y.mean() if len(y) else 0.0
        weights = np.array([0.0] * (1 + len(RUNS)) + [40.0 * (2 * share - 1)])
    else:
        weights = corpus.fit_logistic(x, y, penalty=0.003)
    return ToxicityModel(_fit_from(words, counts, None), weights, token)


def with_score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the toxicity of the whole ``text`` in ``out``; other columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()))

    return docs.withColumn(out, toxicity(F.coalesce(F.col(text), F.lit(""))))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; documents whose hashed id leaves remainder 2 of 4 are never learned from."""
    docs = corpus.read(spark, data_dir, "documents")
    model = fit(docs, corpus.read(spark, data_dir, "labels"), corpus.id_remainder("doc_id", 4) != 2)
    return (with_score(docs.select("doc_id", "text"), model)
            .select("doc_id", (corpus.id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
