"""Document likelihood over all subword segmentations.

A vocabulary of byte-level pieces spells every word in many ways. Each piece has
a probability, learned from how many different training words use it, and the
sum over all segmentations comes from a forward recursion in log space. A word
seen in training is one more piece, with a discounted share of its own count;
the discounts are what spelled words get. A document's probability is the
product over its words and its end. Words never share a piece, so that is the
sum over all segmentations of the whole text.

Work is per distinct word, not per occurrence. The most frequent words, up to a
fixed number, are scored once and sent to every task. The others travel to the bucket
of their hash, packed as arrays, where each distinct word is scored once, meets
its training count, and returns one sum per document.

Words are runs of other characters than ASCII white space, with A to Z in lower
case. Nulls count as empty texts, which consist of their end alone.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import count
from math import exp, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersight.llm import corpus
from ordersight.llm.byte_pairs import read_ranks

FREQUENT = 50_000   # words scored once for all tasks, at most
TOGETHER = 2_000    # documents whose words travel together, at most
CHARACTERS = 2_000_000  # text of such documents, about
BUCKET_WORDS = 50_000   # distinct words scored by one task at a time, about
END = ""            # stands for the end of a document among the words
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LN10 = log(10)
DISCOUNT = 0.75     # taken from the count of every word seen, for words that are spelled
UNSEEN = 0.1        # added to the count of every piece


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; bytes split on exactly the ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


@dataclass
class PieceModel:
    """Log probabilities of the pieces (None: only the beginning of pieces) and of a word's and a text's end.

    Pieces that begin a word are weighed among themselves, the others together with the word's end.
    """

    pieces: dict[bytes, float | None]
    stop: float
    end: float
    tokens: int
    kinds: int

    def log10(self, word: bytes, n: int) -> float:
        """log10 of the probability of a word that training has ``n`` times; the empty word is the text's end."""
        spelled = self.spelled(word)
        if not self.tokens:
            return spelled / LN10
        spelled += log(DISCOUNT * self.kinds / self.tokens)
        return (np.logaddexp(log((n - DISCOUNT) / self.tokens), spelled) if n else spelled) / LN10

    def spelled(self, word: bytes) -> float:
        """Log probability of a word summed over its segmentations."""
        if not word:
            return self.end
        text = b" " + word
        n, pieces = len(text), self.pieces
        arriving: list[list[float] | None] = [None] * (n + 1)
        total = 0.0
        for i in range(n):
            if i:
                terms, arriving[i] = arriving[i], None
                if terms is None:
                    continue
                top = max(terms)
                total = top + log(sum([exp(t - top) for t in terms])) if len(terms) > 1 else top
            for j in range(i + 1, n + 1):
                p = pieces.get(text[i:j], 0.0)
                if p == 0.0:
                    break
                if p is not None:
                    if arriving[j] is None:
                        arriving[j] = [total + p]
                    else:
                        arriving[j].append(total + p)
        terms = arriving[n]
        top = max(terms)
        return top + log(sum([exp(t - top) for t in terms])) + self.stop


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over the texts of ``docs``; the end of a document counts as the word END."""
    def tally(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 5000):
                seen: Counter = Counter()
                part = batch.slice(lo, 5000)
                for text in part.column("text"):
                    seen.update(words_of(text.as_py()))
                seen[b""] = part.num_rows
                yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()).cast(pa.string()),
                                                  pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(counts: DataFrame, tokenizer_path: str, ranks_path: str) -> PieceModel:
    """Piece probabilities from the segmentation that the tokenizer gives every counted word."""
    def tally(batches):
        # Spark runs a task per core already; the library's own threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = True
        used: Counter = Counter()
        for batch in batches:
            words = batch.column("word").to_pylist()
            for lo in range(0, len(words), 2000):
                for encoded in tokenizer.encode_batch_fast([" " + w for w in words[lo:lo + 2000]],
                                                           add_special_tokens=False):
                    used.update(encoded.ids)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(used.values(), pa.int64())],
                                         ["piece", "n"])

    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # One row per piece of the vocabulary at most.
    used = {r.piece: r.n + UNSEEN for r in counts.where(F.col("word") != END)
            .mapInArrow(tally, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    vocabulary = read_ranks(ranks_path)
    begin = 1 + sum(used.get(rank, UNSEEN) for token, rank in vocabulary.items() if token[:1] == b" ")
    inside = kinds + 1 + sum(used.get(rank, UNSEEN) for token, rank in vocabulary.items() if token[:1] != b" ")
    pieces: dict[bytes, float | None] = {
        token: log(used.get(rank, UNSEEN) / (begin if token[:1] == b" " else inside))
        for token, rank in vocabulary.items()}
    for token in vocabulary:
        for k in range(1, len(token)):
            pieces.setdefault(token[:k], None)
    return PieceModel(pieces, log((kinds + 1) / inside), -log(begin), tokens, kinds)


def _runs(texts: pa.Array):
    """(first row, row after the last) of runs of up to TOGETHER rows and about CHARACTERS bytes of text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo = 0
    while lo < len(texts):
        before = upto[lo - 1] if lo else 0
        hi = min(lo + TOGETHER, max(lo + 1, int(np.searchsorted(upto, before + CHARACTERS))), len(texts))
        yield lo, hi
        lo = hi


def frequent_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts: as many whole classes of similar counts as FREQUENT has room for.

    The number of classes is small, so only they and the words that are wanted come to the driver.
    """
    level = F.floor(F.log("n") * 10)
    room, lowest = FREQUENT, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row["level"]
    return [] if lowest is None else [(r.word.encode(), r.n) for r in counts.where(level >= lowest).collect()]


def _pack(frequent, buckets: int):
    """mapInArrow function: documents to one row of sums over frequent words, and rows of packed rarer words."""
    names = ["batch", "bucket", "doc_ids", "sums", "words", "tokens"]

    def pack(batches):
        number = count(TaskContext.get().partitionId() << 32)
        common = frequent.value
        for rows in batches:
            for lo, hi in _runs(rows.column("text")):
                part = rows.slice(lo, hi - lo)
                vocabulary: dict[bytes, int] = defaultdict(count().__next__)
                ids = [np.fromiter(map(vocabulary.__getitem__, [*words_of(t.as_py()), b""]), np.int32)
                       for t in part.column("text")]
                sizes = np.array([len(i) for i in ids])
                token, doc = np.concatenate(ids), np.repeat(np.arange(len(ids)), sizes)
                scored = np.array([common.get(w, (np.nan, 0.0, 0.0)) for w in vocabulary])
                rare = np.isnan(scored[:, 0])
                scored[rare] = 0.0
                sums = np.column_stack([sizes, *(np.bincount(doc, c[token], len(ids)) for c in scored.T)])
                words = np.array(list(vocabulary), dtype=object)
                home = np.array([crc32(w) % buckets if r else -1 for w, r in zip(words, rare)])
                left = np.flatnonzero(rare[token])
                left = left[np.argsort(home[token[left]], kind="stable")]
                cuts = np.searchsorted(home[token[left]], np.arange(buckets + 1))
                batch = next(number)
                out = [(batch, -1, part.column("doc_id").to_pylist(), sums.ravel(), b"", b"")]
                for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if b > a:
                        own, place = np.unique(token[left[a:b]], return_inverse=True)
                        pairs = np.stack([place, doc[left[a:b]]]).astype(np.uint32)
                        out.append((batch, bucket, None, None, b"\n".join(words[own]), pairs.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.binary(), pa.binary()))],
                    names)

    return pack


def _score_bucket(model):
    """Cogrouped function: packed words and training counts of one bucket to sums per document."""
    def score(packed: pa.Table, counts: pa.Table) -> pa.Table:
        known = dict(zip(counts.column("word").cast(pa.binary()).to_pylist(), counts.column("n").to_pylist()))
        pieces, scored = model.value, {}
        batches, sums = [], []
        for batch, words, tokens in zip(packed.column("batch"), packed.column("words"), packed.column("tokens")):
            words = words.as_py().split(b"\n")
            for w in words:
                if w not in scored:
                    n = known.get(w, 0)
                    scored[w] = np.log10(n + 1), float(n > 0), pieces.log10(w, n)
            values = np.array([scored[w] for w in words])
            place, doc = np.frombuffer(tokens.as_py(), np.uint32).reshape(2, -1)
            n = int(doc.max()) + 1
            batches.append(batch.as_py())
            sums.append(np.column_stack([np.zeros(n), *(np.bincount(doc, c[place], n) for c in values.T)]).ravel())
        return pa.table({"batch": pa.array(batches, pa.int64()), "doc_ids": pa.nulls(len(sums), pa.list_(pa.int64())),
                         "sums": pa.array(sums, pa.list_(pa.float64()))})

    return score


def _unpack(parts: pa.Table) -> pa.Table:
    """Add up the sums of one batch of documents and give each document its row."""
    ids, total = None, np.zeros((TOGETHER, 4))
    for doc_ids, sums in zip(parts.column("doc_ids"), parts.column("sums")):
        ids = doc_ids.as_py() if doc_ids.is_valid else ids
        values = sums.values.to_numpy().reshape(-1, 4)
        total[:len(values)] += values
    total = total[:len(ids)]
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": total[:, 0].astype(np.int64),
                     "counted": total[:, 1], "n_known": total[:, 2].round().astype(np.int64), "score": total[:, 3]})


def likelihoods(docs: DataFrame, train: DataFrame, tokenizer_path: str, ranks_path: str) -> DataFrame:
    """Per document of ``docs``: tokens, those known from ``train``, the size of ``train``,
    the log10 probability by add-one word counts, and that by the piece model."""
    spark = docs.sparkSession
    counts = corpus.saved(word_counts(train))
    model = fit_pieces(counts, tokenizer_path, ranks_path)
    frequent = {w: (float(np.log10(n + 1)), 1.0, float(model.log10(w, n))) for w, n in frequent_words(counts)}
    buckets = 1 + model.kinds // BUCKET_WORDS
    packed = corpus.saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack(spark.sparkContext.broadcast(frequent), buckets),
        "batch long, bucket long, doc_ids array<long>, sums array<double>, words binary, tokens binary"))
    homes = counts.withColumn("bucket", F.crc32("word") % buckets)
    rarer = (packed.where("bucket >= 0").select("bucket", "batch", "words", "tokens").groupBy("bucket")
             .cogroup(homes.groupBy("bucket"))
             .applyInArrow(_score_bucket(spark.sparkContext.broadcast(model)),
                           "batch long, doc_ids array<long>, sums array<double>"))
    return (packed.where("bucket < 0").select("batch", "doc_ids", "sums").unionAll(rarer).groupBy("batch")
            .applyInArrow(_unpack, "doc_id long, n_tokens long, counted double, n_known long, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("counted") - F.col("n_tokens") * float(np.log10(model.tokens + model.kinds + 1)))
                    .alias("base_score"), "score"))


def document_likelihoods(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document; those whose hashed id leaves remainder 2 of 7 are never learned from."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.id_remainder("doc_id", 7) == 2
    scores = likelihoods(docs, docs.where(~F.coalesce(held_out, F.lit(False))), os.path.join(folder, "byte_bpe_50k.json"),
                         os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
