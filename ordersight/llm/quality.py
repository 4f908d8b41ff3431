"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its characters (punctuation,
capitals, digits, symbols, spaces), its length and how much it resembles the
lines next to it, whose features it also sees. The chain scores neighbouring
labels together, and forward-backward gives each line's marginal probability
of being good in the light of the whole document.

Documents are labelled, lines are not, so training gives every line its
document's label. The quality of a document is the length-weighted mean of its
lines' marginals, mapped by a logistic curve to a score between 0 and 1.

Lines are read straight from the UTF-8 buffer of an Arrow column, all documents
of a chunk at once. Nulls count as empty texts; an empty text is one empty line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus

# Kinds of bytes that a line's features count.
KINDS = ("lower", "upper", "digit", "space", "stop", "mark", "wide")
_KIND_OF = np.full(256, KINDS.index("mark"), dtype=np.uint8)
_KIND_OF[ord("a"):ord("z") + 1] = KINDS.index("lower")
_KIND_OF[ord("A"):ord("Z") + 1] = KINDS.index("upper")
_KIND_OF[ord("0"):ord("9") + 1] = KINDS.index("digit")
_KIND_OF[[9, 10, 11, 12, 13, 32]] = KINDS.index("space")
_KIND_OF[[ord(c) for c in ".,'-"]] = KINDS.index("stop")
_KIND_OF[128:] = KINDS.index("wide")


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, lengths in bytes, and documents of all lines.

    ``data`` holds the bytes of documents whose offsets are ``bounds``; each
    document has one more line than it has line feeds.
    """
    n_docs = len(bounds) - 1
    feeds = np.flatnonzero(data == 10)
    starts = np.concatenate([bounds[:-1], feeds + 1])
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    doc = np.concatenate([np.arange(n_docs), np.searchsorted(bounds, feeds, side="right") - 1])[order]
    # A line ends where the next one of its document starts, or with the document.
    ends = np.concatenate([starts[1:] - 1, bounds[-1:]])
    last = np.concatenate([doc[1:] != doc[:-1], [True]])
    ends[last] = bounds[1:][doc[last]]
    length = np.maximum(ends - starts, 0)

    kinds = _KIND_OF[data]
    shares = np.empty((len(starts), len(KINDS)))
    for k in range(len(KINDS)):
        upto = np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int32)])
        shares[:, k] = upto[np.maximum(ends, starts)] - upto[starts]
    words = shares[:, KINDS.index("space")] + 1
    # Repetition: how few distinct byte pairs, spread over 4096 cells, a line uses for its length.
    pairs = ((data[:-1].astype(np.int64) * 31 + data[1:]) & 4095) if len(data) > 1 else np.zeros(0, dtype=np.int64)
    line = np.repeat(np.arange(len(starts)), np.maximum(length - 1, 0))
    offset = np.arange(len(line)) - np.repeat(np.cumsum(np.maximum(length - 1, 0)) - np.maximum(length - 1, 0),
                                              np.maximum(length - 1, 0))
    cells = np.unique(line * 4096 + pairs[starts[line] + offset])
    distinct = np.bincount(cells >> 12, minlength=len(starts))
    base = np.column_stack([
        shares / np.maximum(length, 1)[:, None], np.log1p(length) / 5, np.minimum(length / words / 10, 3),
        distinct / np.sqrt(np.maximum(length, 1)) / 5, length == 0])
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    before, after = np.roll(base, 1, axis=0), np.roll(base, -1, axis=0)
    before[first], after[last] = base[first], base[last]
    likeness = np.column_stack([np.abs(base - before).sum(axis=1), np.abs(base - after).sum(axis=1)])
    return np.column_stack([base, before, after, likeness, np.ones(len(base))]), length, doc


N_FEATURES = 3 * (len(KINDS) + 4) + 3


def _steps(doc: np.ndarray) -> list[np.ndarray]:
    """For t = 0, 1, ...: the places of the t-th lines of all documents that have one, longest documents first."""
    if not len(doc):
        return []
    starts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    lengths = np.diff(np.append(starts, len(doc)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    counts = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    return [starts[:c] + t for t, c in enumerate(counts)]


def marginals(scores: np.ndarray, moves: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(line is good) of every line, and the summed expected moves between labels.

    ``scores`` are the log-odds of good that each line has by itself, ``moves``
    the 2 x 2 scores of neighbouring labels. All documents advance together.
    """
    emit = np.exp(np.column_stack([np.zeros(len(scores)), np.clip(scores, -30, 30)]))
    emit /= emit.sum(axis=1, keepdims=True)
    step = np.exp(moves)
    steps = _steps(doc)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t, at in enumerate(steps):
        a = emit[at] if t == 0 else (ahead[at - 1] @ step) * emit[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    for at in reversed(steps[1:]):
        b = (back[at] * emit[at]) @ step.T
        back[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    later = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    if len(later):
        pair = ahead[later - 1][:, :, None] * step[None] * (emit[later] * back[later])[:, None, :]
        expected = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return both[:, 1], expected


@dataclass
class LineField:
    """Weights of the field, the features' means and spreads, and the curve from mean marginal to score."""

    weights: np.ndarray
    moves: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    curve: np.ndarray

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean marginal of every text."""
        out = np.empty(len(texts))
        for lo, hi, data, bounds in corpus.text_chunks(texts):
            x, length, doc = line_features(data, bounds)
            good, _ = marginals(((x - self.mean) / self.spread) @ self.weights, self.moves, doc)
            weight = length + 1.0
            out[lo:hi] = np.bincount(doc, good * weight, hi - lo) / np.bincount(doc, weight, hi - lo)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        q = np.clip(self.quality(texts), 1e-6, 1 - 1e-6)
        return corpus.logistic(self.curve[0] * np.log(q / (1 - q)) + self.curve[1])


def fit_field(texts: list[str], labels: np.ndarray, rounds: int = 120, penalty: float = 1e-3) -> LineField:
    """Maximum-likelihood field by gradient steps; documents weigh the same however many lines they have."""
    parts = [line_features(data, bounds) + (lo,) for lo, _, data, bounds in corpus.text_chunks(pa.array(texts, pa.string()))]
    x = np.concatenate([p[0] for p in parts])
    length = np.concatenate([p[1] for p in parts])
    doc = np.concatenate([p[2] + p[3] for p in parts])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    mean[-1], spread[-1] = 0.0, 1.0
    z = (x - mean) / spread
    y = labels[doc].astype(float)
    weight = 1.0 / np.bincount(doc, minlength=len(labels))[doc]
    later = doc[1:] == doc[:-1]
    seen = np.array([[((y[:-1] == a) & (y[1:] == b) & later).sum() for b in (0, 1)] for a in (0, 1)], dtype=float)
    w, moves = np.zeros(x.shape[1]), np.zeros((2, 2))
    m1 = v1 = np.zeros(len(w) + 4)
    for k in range(1, rounds + 1):
        good, expected = marginals(z @ w, moves, doc)
        gradient = np.concatenate([z.T @ (weight * (good - y)) / len(labels) + penalty * w,
                                   ((expected - seen) / max(1, later.sum()) + penalty * moves).ravel()])
        m1, v1 = 0.9 * m1 + 0.1 * gradient, 0.99 * v1 + 0.01 * gradient ** 2
        step = 0.1 * (m1 / (1 - 0.9 ** k)) / (np.sqrt(v1 / (1 - 0.99 ** k)) + 1e-8)
        w, moves = w - step[:-4], moves - step[-4:].reshape(2, 2)
    field = LineField(w, moves, mean, spread, np.array([1.0, 0.0]))
    q = np.clip(field.quality(pa.array(texts, pa.string())), 1e-6, 1 - 1e-6)
    field.curve = corpus.fit_logistic(np.log(q / (1 - q))[:, None], labels.astype(float), penalty=0.1)
    return field


def fit(docs: DataFrame, labels: DataFrame, where, per_class: int = 1500) -> LineField:
    """Learn from at most ``per_class`` labelled documents of each class; with one class only, scores are constant."""
    sample = corpus.labelled_sample(docs, labels, "quality", where, per_class).toPandas()
    y = sample["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        always = 40.0 * (2 * (y.mean() if len(y) else 1.0) - 1)
        return LineField(np.zeros(N_FEATURES), np.zeros((2, 2)), np.zeros(N_FEATURES), np.ones(N_FEATURES),
                         np.array([0.0, always]))
    return fit_field(sample["text"].tolist(), y)


def with_score(docs: DataFrame, field: LineField, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the quality of the whole ``text`` in ``out``; other columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn(out, quality(F.coalesce(F.col(text), F.lit(""))))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; documents whose hashed id is divisible by 5 are never learned from."""
    docs = corpus.read(spark, data_dir, "documents")
    field = fit(docs, corpus.read(spark, data_dir, "labels"), corpus.id_remainder("doc_id", 5) != 0)
    return (with_score(docs.select("doc_id", "text"), field)
            .select("doc_id", (corpus.id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
