"""The best-matching documents of every query item, by reversed search.

Instead of an index over the documents, the items' terms are indexed: they are
few and known beforehand, while documents only stream past. Items go in blocks
of bounded size. For each block, every document's counts of the block's terms
are taken once from its whole text; document frequencies follow from them;
then the counts stream through the block's inverted index, and every task keeps
a heap of the best documents per item. The heaps are merged at the end.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, with
A-Z lower-cased. A document's score for an item sums, over the item's distinct
terms, ``weight * (10**9 * tf div (1000 * tf + 8 * length))``: the weight grows
with the term's rarity, the divisor with the document's length in terms
relative to the mean, so long documents gain less from each occurrence.

Null texts have no terms. Items without any known term have no result. Rows of
items that are equal in id and text count once; every document row counts, also
one that repeats another's id. Equal scores are ordered by ascending
``doc_id``, with documents that have none last. Columns besides ids and texts
play no part.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm import corpus
from ordersight.plans.writes import write_table
from ordersight.session import scratch_dir

BLOCK_BYTES = 4_000_000  # text of the items searched for together
NO_ID = 2 ** 63 - 1      # stands for a missing doc_id, so that it sorts last
CELLS = 1_000_000        # gains and scores held at once in a task

# Bytes of a UTF-8 text that belong to terms; the others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def item_blocks(items: DataFrame, size: int = BLOCK_BYTES):
    """(item_id, text) rows of ``items`` in lists of about ``size`` bytes of text, read one after another."""
    block, held = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text or "") + 100
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, term, tf) of every document with at least one term.

    ``length`` counts all its terms; ``term`` and ``tf`` list the numbers of
    those in ``vocabulary`` and how often each occurs.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        number = known.value.get
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                ids, lengths, found, times, ends = [], [], [], [], [0]
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                    words = terms(text.as_py())
                    if not words:
                        continue
                    counts = Counter(map(number, words))
                    counts.pop(None, None)
                    ids.append(doc_id)
                    lengths.append(len(words))
                    found.extend(counts)
                    times.extend(counts.values())
                    ends.append(len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int32()))],
                    ["doc_id", "length", "term", "tf"])

    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
            .mapInArrow(count, "doc_id long, length long, term array<int>, tf array<int>"))


class ItemIndex:
    """Inverted index over a block of items: for each term, the items that hold it, and its weight."""

    def __init__(self, texts: list[str | None]):
        self.items = len(texts)
        self.vocabulary: dict[bytes, int] = {}
        postings: list[list[int]] = []
        for item, text in enumerate(texts):
            for term in dict.fromkeys(terms(text)):
                number = self.vocabulary.setdefault(term, len(postings))
                if number == len(postings):
                    postings.append([])
                postings[number].append(item)
        self.ends = np.cumsum([0, *map(len, postings)])
        self.postings = np.fromiter((item for held in postings for item in held), np.int64, self.ends[-1])
        self.weights = np.zeros(len(postings), np.int64)

    def weigh(self, frequencies: dict[int, int], documents: int) -> None:
        """Set every term's weight from the number of documents that hold it."""
        for number in range(len(self.weights)):
            self.weights[number] = math.floor(
                1000 * math.log((2 * documents + 2) / (2 * frequencies.get(number, 0) + 1)))

    def chunks(self, ends: np.ndarray, term: np.ndarray):
        """(first document, document after the last) of runs that take about ``CELLS`` numbers to score."""
        gains = np.cumsum(np.append(0, self.ends[term + 1] - self.ends[term]))[ends]
        cost = gains + self.items * np.arange(len(ends))
        lo = 0
        while lo < len(ends) - 1:
            hi = max(lo + 1, int(np.searchsorted(cost, cost[lo] + CELLS, side="right")) - 1)
            yield lo, hi
            lo = hi

    def scores(self, ends: np.ndarray, term: np.ndarray, tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Scores of consecutive documents (rows) for all items (columns).

        ``ends`` bounds each document's part of ``term`` and ``tf``; ``norm`` is its length factor.
        """
        doc = np.repeat(np.arange(len(norm)), np.diff(ends))
        tf = tf.astype(np.int64)
        gain = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[doc]))
        first, sizes = self.ends[term], self.ends[term + 1] - self.ends[term]
        upto = np.cumsum(sizes) - sizes
        reached = self.postings[np.repeat(first - upto, sizes) + np.arange(sizes.sum())]
        total = np.zeros(len(norm) * self.items, np.int64)
        np.add.at(total, np.repeat(doc * self.items, sizes) + reached, np.repeat(gain, sizes))
        return total.reshape(len(norm), self.items)


def _search_block(docs: DataFrame, block: list[tuple], top: int) -> DataFrame:
    """(item_id, doc_id, score) candidates of a block: the best ``top`` documents per item and task."""
    spark = docs.sparkSession
    index = ItemIndex([text for _, text in block])
    counts = write_table(term_counts(docs, index.vocabulary), scratch_dir(spark, "term-counts"))
    documents, length = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    # As many rows as the block has terms.
    held = counts.select(F.explode("term").alias("term")).groupBy("term").count().collect()
    index.weigh({row["term"]: row["count"] for row in held}, documents)
    shared = spark.sparkContext.broadcast((index, [item_id for item_id, _ in block]))

    def stream(batches):
        index, item_ids = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in item_ids]
        floor = np.zeros(len(item_ids), np.int64)  # a score has to reach this to enter a full heap
        for batch in batches:
            ids, lengths = (batch.column(name).to_numpy() for name in ("doc_id", "length"))
            term, tf = (batch.column(name).flatten().to_numpy() for name in ("term", "tf"))
            ends = np.append(0, np.cumsum(batch.column("term").value_lengths().to_numpy()))
            norm = 10 + 90 * lengths * documents // length
            for lo, hi in index.chunks(ends, term):
                held = slice(ends[lo], ends[hi])
                scores = index.scores(ends[lo:hi + 1] - ends[lo], term[held], tf[held], norm[lo:hi])
                for item in np.flatnonzero((scores >= np.maximum(floor, 1)).any(axis=0)):
                    heap, column = heaps[item], scores[:, item]
                    for row in np.flatnonzero(column >= max(floor[item], 1)):
                        entry = (int(column[row]), -int(ids[lo + row]))
                        if len(heap) < top:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
                    if len(heap) == top:
                        floor[item] = heap[0][0]
        best = [(item_id, -doc, score) for item_id, heap in zip(item_ids, heaps) for score, doc in heap]
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*best)],
                                             ["item_id", "doc_id", "score"])

    return write_table(counts.mapInArrow(stream, "item_id long, doc_id long, score long"),
                       scratch_dir(spark, "item-heaps"))


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents of every item with a score above 0."""
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in item_blocks(items, block_bytes):
        found = found.unionAll(_search_block(docs, block, top))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of every benchmark item."""
    return search(corpus.read(spark, data_dir, "documents"), corpus.read(spark, data_dir, "benchmark"))
