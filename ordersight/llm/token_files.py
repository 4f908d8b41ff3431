"""Token ids of a corpus in binary files with Elias-Fano document boundaries.

The ids of all documents, in id order and each with an end id, form one long
array, cut into shards at document boundaries. A shard is one binary value:

    magic "EFT1", bytes per id (uint32), documents, ids (uint64),
    low bits per boundary, samples (uint32 each), then four padded sections:
    low bits, high bits, ones before every 512th high bit (uint32), ids

Boundary i is split: its low bits are packed, its high part h sets bit h + i of
the high bits. That takes about 2 + log2(ids / documents) bits for a document
instead of 64; ``Shard.offset`` finds a boundary by selecting the i-th set bit
from the samples. Ids take two bytes each if the vocabulary allows.

Shards are stored in Parquet files, one row each with its place in the order,
so Spark commits the files whole or not at all. Nulls count as empty texts.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersight.llm import corpus
from ordersight.session import scratch_dir

MAGIC = b"EFT1"
HEADER = struct.Struct("<4sIQQII")
SAMPLE = 512          # high bits between samples
SHARD_IDS = 1_000_000  # ids after which a shard ends
WORDS = 500_000       # words whose ids a Python worker remembers before it forgets the less used half
WORD_IDS = 16         # ids of a word up to which it is remembered for longer
TOGETHER = 5_000      # new words encoded as one text
SPACE = "\u0120"      # how byte-level vocabularies write a space


def _padded(section: bytes) -> bytes:
    return section + bytes(-len(section) % 8)


def pack(ids: np.ndarray, bounds: np.ndarray) -> bytes:
    """One shard from its ids and the offsets of its documents' ends."""
    n, total = len(bounds), len(ids)
    low = max(0, int(total // max(n, 1)).bit_length() - 1)
    bits = ((bounds[:, None] >> np.arange(low)) & 1).astype(np.uint8)
    high = np.zeros((total >> low) + n + 1, np.uint8)
    high[(bounds >> low) + np.arange(n)] = 1
    samples = np.concatenate([[0], np.cumsum(high, dtype=np.int64)])[:len(high):SAMPLE].astype("<u4")
    kind = "<u2" if not total or ids.max() < 1 << 16 else "<u4"
    return (HEADER.pack(MAGIC, int(kind[-1]), n, total, low, len(samples))
            + _padded(np.packbits(bits, bitorder="little").tobytes())
            + _padded(np.packbits(high, bitorder="little").tobytes())
            + _padded(samples.tobytes()) + ids.astype(kind).tobytes())


class Shard:
    """Reads a packed shard; boundaries stay packed."""

    def __init__(self, data: bytes):
        magic, width, self.documents, self.size, self.low, samples = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at, sections = HEADER.size, []
        for length in ((self.documents * self.low + 7) // 8,
                       ((self.size >> self.low) + self.documents + 8) // 8, samples * 4):
            sections.append(np.frombuffer(data, np.uint8, length, at))
            at += length + -length % 8
        self.low_bits, self.high_bits, ones = sections
        self.samples = ones.view("<u4")
        self.ids = np.frombuffer(data, f"<u{width}", self.size, at)

    def offset(self, i: int) -> int:
        """Where document i ends: its i-th set high bit and its low bits."""
        block = int(np.searchsorted(self.samples, i, side="right")) - 1
        near = np.unpackbits(self.high_bits[block * SAMPLE // 8:(block + 1) * SAMPLE // 8], bitorder="little")
        place = block * SAMPLE + int(np.flatnonzero(near)[i - int(self.samples[block])])
        first = i * self.low
        packed = int.from_bytes(self.low_bits[first // 8:(first + self.low + 7) // 8].tobytes(), "little")
        return (place - i) << self.low | packed >> first % 8 & (1 << self.low) - 1

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.offset(i - 1) if i else 0:self.offset(i)]


class Encoder:
    """Ids of whole texts by a tokenizer file, word by word.

    A byte-level tokenizer never joins a space to the character before it
    unless that is white space too, so words keep their ids wherever they
    stand, and the tokenizer sees each new word once. New words are encoded as
    one text, whose ids are cut wherever a token opens with a space. Texts in
    which white space precedes a space are encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _taken(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words with these numbers, one word after the other, and where each begins and the last ends."""
        starts = self.ends[numbers]
        sizes = self.ends[numbers + 1] - starts
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])], upto

    def _forget(self) -> None:
        """Keep the more used half of the words, the newer ones of equal use; past uses count half from now on."""
        kept = np.sort(np.argsort(self.uses, kind="stable")[-(WORDS // 2):])
        kept = kept[np.diff(self.ends)[kept] <= WORD_IDS]
        self.ids, self.ends = self._taken(kept)
        self.uses = self.uses[kept] // 2
        stays = np.zeros(len(self.numbers), bool)
        stays[kept] = True
        words = list(compress(self.numbers, stays))
        self.numbers = defaultdict(count(len(words)).__next__, zip(words, range(len(words))))

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words; those that can't stand alone get none."""
        alone = np.array([w != "" and not w[-1].isspace() for w in words], bool)
        plain = list(compress(words, alone))
        ids = np.concatenate([np.zeros(0, np.uint32), *self._encoded(
            [" " + " ".join(plain[lo:lo + TOGETHER]) for lo in range(0, len(plain), TOGETHER)])])
        sizes = np.zeros(len(words), np.int64)
        sizes[alone] = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) >= WORDS or len(self.ids) >= WORD_IDS * WORDS:
            self._forget()
        split = [t.split(" ") for t in texts]
        firsts = [words.pop(0) for words in split]
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        self._learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        self.uses = np.bincount(numbers, minlength=len(self.numbers)) + np.pad(self.uses, (0, len(self.numbers) - len(self.uses)))
        ids, upto = self._taken(numbers)
        sizes = np.diff(upto)
        words = np.cumsum([len(words) for words in split])
        whole = set(np.searchsorted(words, np.flatnonzero(sizes == 0), side="right").tolist())
        whole.update(i for i, first in enumerate(firsts) if first[-1:].isspace())
        out = [np.concatenate(pair) for pair in zip(self._encoded(firsts), np.split(ids, upto[words[:-1]]))]
        for i in whole:
            out[i] = self._encoded([texts[i]])[0]
        return out


_encoders: dict[str, Encoder] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of every document's whole text, and ``end_id`` after each, in ascending ``doc_id`` order.

    Documents without an id come first; those with equal ids are ordered by a hash of their texts.
    """
    spark = docs.sparkSession

    def shards(batches):
        # Spark runs a task per core already; the library's own threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(tokenizer_path) or _encoders.setdefault(tokenizer_path, Encoder(tokenizer_path))
        names, parts, count, number = [], [], 0, 0

        def shard():
            bounds = np.cumsum([len(p) for p in parts])
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([names], pa.list_(pa.int64())), pa.array([count]),
                 pa.array([pack(np.concatenate(parts), bounds)], pa.binary())],
                ["part", "shard", "doc_ids", "n_ids", "data"])

        part = 0
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                rows = batch.slice(lo, 200)
                part = rows.column("part")[0].as_py()
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
                    names.append(doc_id)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    count += len(parts[-1])
                if count >= SHARD_IDS:
                    yield shard()
                    names, parts, count, number = [], [], 0, number + 1
        if parts:
            yield shard()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .withColumn("tie", F.xxhash64("text")).repartitionByRange(n, "doc_id", "tie")
     .sortWithinPartitions("doc_id", "tie").select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text")
     .mapInArrow(shards, "part long, shard long, doc_ids array<long>, n_ids long, data binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition: a bounded side.
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("part", "shard", "n_ids")
              .withColumn("inside", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
              .join(parts, "part").select("part", "shard", (F.col("before") + F.col("inside")).alias("start")))

    def documents(batches):
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                shard = Shard(row["data"])
                ends = [0, *map(shard.offset, range(shard.documents))]
                crc = [zlib.crc32(shard.ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(ends[:-1]) + row["start"]),
                     pa.array(np.diff(ends)), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.select("part", "shard", "doc_ids", "data").join(starts, ["part", "shard"])
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_offsets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files and report what the files hold for each."""
    path = scratch_dir(spark, "token-files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(corpus.read(spark, data_dir, "documents"), path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path)
