"""Helpers shared by the corpus jobs: table access, hashed splits, bounded label samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_remainder(column: str | Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split that depends on nothing but the id."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")) % divisor


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, where: Column, per_class: int) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` labelled documents of each class.

    The ids are drawn from the labels alone, in hash order, so the sample has a
    fixed size and the texts are picked out of one scan by a broadcast of those
    ids instead of a shuffle of the corpus. ``where`` tells on ``doc_id`` which
    rows may be learned from.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & where)
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")))
    order = F.xxhash64(F.col("doc_id"), F.lit(label))
    picked = [known.where(F.col("_label") == v).orderBy(order, "doc_id").limit(per_class) for v in (0, 1)]
    ids = saved(picked[0].unionByName(picked[1]))
    return saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                 .join(F.broadcast(ids), "doc_id")
                 .select("doc_id", "text", F.col("_label").alias("label")))


def text_chunks(texts: pa.Array, size: int = 2_000_000):
    """(first row, row after the last, bytes, offsets) of runs of rows of about ``size`` bytes each."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + size, side="right")) - 1)
        yield lo, hi, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        lo = hi


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 60) -> np.ndarray:
    """Weights (bias last) of a penalized logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        gradient = x.T @ (p - y) + ridge * w
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))
