"""Incremental removal of repeated lines, with documents that can be taken back.

A :class:`LineIndex` knows which documents hold which lines. Of every line that
several documents hold, the one with the smallest id keeps it and the others
lose it. Documents can be added and removed in batches at any time; the outcome
is the same as if only the present ones had ever been there.

Lines are told apart by a 128-bit digest of the line without white space at its
ends and with A-Z lower-cased. Those shorter than ten characters are kept
everywhere. The digests are dealt over shards, each with a cuckoo filter that
says which lines a document may hold already. Only lines that pass it are
looked up in the exact table of reference counts, so most of a batch, which is
new, never meets the table. A line leaves its filter with its last document.

An index is a value: adding or removing gives a new one, whose tables stand
beside the old one's, so a failed batch leaves nothing to repair.

Null texts count as empty. Documents that share an id count as one, also those
without an id, which come after all others. Repeated rows change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus
from ordersight.plans.writes import write_table
from ordersight.session import scratch_dir

SHORTEST = 10        # characters from which a line counts
BLANKS = " \t\n\v\f\r"
BUCKETS = 1 << 16    # of a shard's filter, with four slots each
SHARD_LINES = 80_000  # lines per shard of a new filter; twice as many before it is dealt anew
SPREAD = 10_000      # lines held more often than this part of all references are joined by broadcast

REFERENCES = "step int, key binary, doc_id long"
REMOVED = "step int, doc_id long"
COUNTS = "step int, key binary, n long, first long"
FILTERS = "shard int, slots binary"


def line_key(line: str) -> bytes | None:
    """What repeats of a line have in common; None if it is too short to count."""
    bare = line.strip(BLANKS)
    return blake2b(bare.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest() if len(bare) >= SHORTEST else None


class CuckooFilter:
    """A set of digests, kept as 16-bit fingerprints in one of two buckets each; entries can be removed."""

    def __init__(self, slots: bytes | None = None):
        self.slots = (np.zeros((BUCKETS, 4), np.uint16) if slots is None
                      else np.frombuffer(slots, np.uint16).reshape(BUCKETS, 4).copy())

    @staticmethod
    def _places(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), np.uint32).reshape(-1, 4)
        return np.maximum(words[:, 0] & 0xFFFF, 1).astype(np.uint16), (words[:, 1] % BUCKETS).astype(np.int64)

    @staticmethod
    def _other(fingerprint: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (fingerprint.astype(np.int64) * 0x5BD1E995 >> 7) % BUCKETS

    def contains(self, keys: list[bytes]) -> np.ndarray:
        mark, bucket = self._places(keys)
        return ((self.slots[bucket] == mark[:, None]) | (self.slots[self._other(mark, bucket)] == mark[:, None])).any(axis=1)

    def add(self, keys: list[bytes]) -> None:
        """Enter keys that are not in the set; an entry without room pushes another to its second bucket."""
        mark, bucket = self._places(keys)
        for turn in range(2000):
            if not len(mark):
                return
            _, now = np.unique(bucket, return_index=True)
            here, entering = bucket[now], mark[now]
            free = self.slots[here] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % 4)
            pushed = self.slots[here, slot]
            self.slots[here, slot] = entering
            later = np.ones(len(mark), bool)
            later[now] = False
            homeless = pushed != 0
            mark = np.concatenate([mark[later], pushed[homeless]])
            bucket = np.concatenate([bucket[later], self._other(pushed[homeless], here[homeless])])
        raise RuntimeError("the filter is too full")

    def remove(self, keys: list[bytes]) -> None:
        """Take out keys that are in the set."""
        mark, bucket = self._places(keys)
        while len(mark):
            other = self._other(mark, bucket)
            # Equal entries leave one at a time.
            _, now = np.unique(np.minimum(bucket, other) << 16 | mark, return_index=True)
            first = (self.slots[bucket[now]] == mark[now, None]).any(axis=1)
            here = np.where(first, bucket[now], other[now])
            self.slots[here, (self.slots[here] == mark[now, None]).argmax(axis=1)] = 0
            later = np.ones(len(mark), bool)
            later[now] = False
            mark, bucket = mark[later], bucket[later]


def _references(docs: DataFrame) -> DataFrame:
    """(key, doc_id) of every distinct line of every document."""
    def split(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                ids, texts = (batch.column(name).slice(lo, 1000) for name in ("doc_id", "text"))
                held = [set(map(line_key, (text.as_py() or "").split("\n"))) - {None} for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for keys in held for key in keys], pa.binary()),
                     ids.take(pa.array(np.repeat(np.arange(len(held)), [len(keys) for keys in held])))], ["key", "doc_id"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(split, "key binary, doc_id long")


def _cut(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, keys in zip(text, dropped):
        whole = whole or ""
        lines = whole.count("\n") + 1
        if keys is None:
            rows.append((whole, lines, 0))
        else:
            keys = set(keys)
            kept = [line for line in whole.split("\n") if line_key(line) not in keys]
            rows.append(("\n".join(kept), lines, lines - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


@dataclass(frozen=True)
class LineIndex:
    """The documents present and the lines they hold. The fields name its tables; an empty index has none."""

    spark: SparkSession
    step: int = 0
    references: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()
    filters: str | None = None
    shards: int = 0
    lines: int = 0

    def _read(self, paths: tuple[str, ...], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str) -> str:
        path = scratch_dir(self.spark, f"line-{name}")
        write_table(df, path)
        return path

    def _sharded(self, keys: DataFrame, shards: int) -> DataFrame:
        return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))

    def _present(self) -> DataFrame:
        """References of the documents that were not removed since."""
        gone = self._read(self.removed, REMOVED).groupBy("doc_id").agg(F.max("step").alias("gone"))
        return (self._read(self.references, REFERENCES).join(gone, "doc_id", "left")
                .where("gone IS NULL OR step > gone").select("key", "doc_id"))

    def _newest(self, keys: DataFrame | None = None) -> DataFrame:
        """(key, old_n, old_first) of ``keys``, or of all lines, as they stand now."""
        counts = self._read(self.counts, COUNTS)
        if keys is not None:
            counts = counts.join(keys, "key", "left_semi")
        return (counts.groupBy("key").agg(F.max_by(F.struct("n", "first"), "step").alias("now"))
                .select("key", F.col("now.n").alias("old_n"), F.col("now.first").alias("old_first")).where("old_n > 0"))

    def _possibly_known(self, keys: DataFrame) -> DataFrame:
        """``keys`` (key, n, first) with ``maybe``: what the filters say about each."""
        if not self.filters:
            return keys.withColumn("maybe", F.lit(False))

        def probe(keys: pa.Table, filters: pa.Table) -> pa.Table:
            slots = filters.column("slots").to_pylist()
            known = (CuckooFilter(slots[0]).contains(keys.column("key").to_pylist()) if slots and len(keys)
                     else np.zeros(len(keys), bool))
            return keys.select(["key", "n", "first"]).append_column("maybe", pa.array(known))

        filters = self.spark.read.schema(FILTERS).parquet(self.filters)
        return (self._sharded(keys, self.shards).groupBy("shard").cogroup(filters.groupBy("shard"))
                .applyInArrow(probe, "key binary, n long, first long, maybe boolean"))

    def _filtered(self, keys: DataFrame, change: str, shards: int, filters: str | None) -> str:
        """Filters after ``keys`` were added to or removed from those at ``filters``."""
        def update(keys: pa.Table, filters: pa.Table) -> pa.Table:
            slots = filters.column("slots").to_pylist()
            changed = CuckooFilter(slots[0] if slots else None)
            getattr(changed, change)(keys.column("key").to_pylist())
            shard = (keys if len(keys) else filters).column("shard")[0].as_py()
            return pa.table({"shard": pa.array([shard], pa.int32()), "slots": pa.array([changed.slots.tobytes()], pa.binary())})

        before = self._read((filters,) if filters else (), FILTERS)
        return self._write(self._sharded(keys.select("key"), shards).groupBy("shard").cogroup(before.groupBy("shard"))
                           .applyInArrow(update, FILTERS), "filters")

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the documents (doc_id, text) added."""
        return self._with_references(_references(docs))

    def _with_references(self, references: DataFrame) -> LineIndex:
        step = self.step + 1
        path = self._write(references.select(F.lit(step).alias("step"), "key", "doc_id"), "references")
        batch = (self.spark.read.schema(REFERENCES).parquet(path).groupBy("key")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")))
        batch = corpus.saved(self._possibly_known(batch))
        known = self._newest(batch.where("maybe").select("key"))
        merged = corpus.saved(batch.join(known, "key", "left").select(
            "key", (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("n"), F.least("first", "old_first").alias("first"),
            F.col("old_n").isNull().alias("new")))
        counts = self._write(merged.select(F.lit(step).alias("step"), "key", "n", "first"), "counts")
        after = replace(self, step=step, references=self.references + (path,), counts=self.counts + (counts,),
                        lines=self.lines + merged.where("new").count())
        if after.lines > 2 * SHARD_LINES * self.shards:
            shards = -(-after.lines // SHARD_LINES)
            return replace(after, shards=shards, filters=self._filtered(after._newest(), "add", shards, None))
        return replace(after, filters=self._filtered(merged.where("new"), "add", self.shards, self.filters))

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is in ``ids``; unknown ids change nothing."""
        step = self.step + 1
        removed = self._write(ids.select(F.lit(step).alias("step"), F.col("doc_id").cast("long").alias("doc_id"))
                              .where("doc_id IS NOT NULL").distinct(), "removed")
        after = replace(self, step=step, removed=self.removed + (removed,))
        touched = corpus.saved(self._present().join(self.spark.read.schema(REMOVED).parquet(removed), "doc_id", "left_semi")
                               .select("key").distinct())
        left = (after._present().join(touched, "key", "left_semi").groupBy("key")
                .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")))
        recounted = corpus.saved(touched.join(left, "key", "left").select(
            F.lit(step).alias("step"), "key", F.coalesce("n", F.lit(0)).alias("n"), "first"))
        unheld = recounted.where("n = 0")
        return replace(after, counts=self.counts + (self._write(recounted, "counts"),), lines=self.lines - unheld.count(),
                       filters=self.filters and self._filtered(unheld, "remove", self.shards, self.filters))

    def repeats(self) -> DataFrame:
        """(key, doc_id) of every line that a document loses because one with a smaller id holds it."""
        held = self._newest().where("old_n > 1 AND old_first IS NOT NULL")
        total = self._read(self.counts, COUNTS).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        references = self._present()
        # At most SPREAD lines can be this common. The others have too few references to fill a task.
        common = F.broadcast(held.where(F.col("old_n") * SPREAD > total))
        rare = held.where(F.col("old_n") * SPREAD <= total)
        return (references.join(common, "key")
                .unionByName(references.join(common.select("key"), "key", "left_anti").join(rare, "key"))
                .where(~F.col("doc_id").eqNullSafe(F.col("old_first"))).select("key", "doc_id"))

    def cleaned(self, docs: DataFrame, out: str = "cleaned") -> DataFrame:
        """``docs`` with a struct ``out``: ``text`` without the lines they lose, ``n_lines`` before, ``n_dropped``.

        Documents that are not in the index keep all lines. A column named ``out`` is replaced.
        """
        dropped = self.repeats().groupBy("doc_id").agg(F.collect_set("key").alias("dropped"))
        cut = F.pandas_udf(_cut, "text string, n_lines long, n_dropped long")
        rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
        return (rows.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")), "left")
                .select("row", cut("text", "dropped").alias("cut"))
                .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != out], F.col("cut").alias(out)))


def deduplicated_lines(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """All documents without the lines that an earlier one holds.

    They enter the index in ``batches`` parts, as they would arrive over time.
    """
    docs = corpus.read(spark, data_dir, "documents")
    references = write_table(_references(docs), scratch_dir(spark, "line-references"))
    index = LineIndex(spark)
    for number in range(batches):
        index = index._with_references(references.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == number))
    return index.cleaned(docs).select("doc_id", "cleaned.n_lines", "cleaned.n_dropped",
                                      F.sha2("cleaned.text", 256).alias("kept_sha256"))
