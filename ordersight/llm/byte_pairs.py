"""Byte-level BPE encoding and decoding with a rank queue.

A pre-token starts as a linked list of bytes. Neighbours whose joined bytes are
in the vocabulary wait in a queue with one bucket per merge rank; two levels of
bitmaps mark the buckets in use, so find-first-set names the lowest rank
without comparing entries. A merge relinks the list and queues the new
neighbours; entries that it made stale are skipped when they come up. The work
per merge does not depend on the length of the pre-token, which keeps runs of
100,000 characters without a space as cheap per byte as short words.

The ids of a text are those of its pre-tokens, one after the other. Nulls count
as empty texts, which have no ids; decoding the ids gives back the text's bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus

# The split into pre-tokens that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = 100_000     # words whose ids each generation of a Python worker's memory holds
PIECES = 250_000    # the same for pre-tokens, which take more work
LONG = 64           # characters from which on a word is not remembered
FAN = 8             # bits of a rank that the lower bitmaps cover
LOW = (1 << FAN) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always the lowest-ranked pair next, the leftmost of equals."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    if not n:
        return []
    end = list(range(1, n + 1))          # end[i]: where the token that starts at i ends
    start_before = list(range(-1, n))    # start_before[j]: start of the token that ends at j
    waiting: list[int | None] = [None] * n  # waiting[i]: rank of the pair that starts at i
    # The bucket of a rank: its leftmost position, and a heap of the others if there are any.
    leftmost: dict[int, int] = {}
    others: dict[int, list[int]] = {}
    groups = 0                           # bit g: some rank of group g waits
    members: dict[int, int] = {}         # for each group, bit r: rank r of it waits
    get = ranks.get
    changed = range(n - 1)               # starts of the pairs to queue
    while True:
        for at in changed:
            waiting[at] = rank = get(piece[at:end[end[at]]])
            if rank is None:
                continue
            held = leftmost.get(rank)
            if held is None:
                leftmost[rank] = at
                group = rank >> FAN
                members[group] = members.get(group, 0) | 1 << (rank & LOW)
                groups |= 1 << group
            else:
                leftmost[rank] = min(at, held)
                heappush(others.setdefault(rank, []), max(at, held))
        if not groups:
            break
        group = (groups & -groups).bit_length() - 1
        bits = members[group]
        rank = (group << FAN) + (bits & -bits).bit_length() - 1
        at = leftmost[rank]
        if others and others.get(rank):
            leftmost[rank] = heappop(others[rank])
        else:
            del leftmost[rank]
            members[group] = bits = bits & bits - 1
            if not bits:
                groups &= groups - 1
        if waiting[at] != rank:
            changed = ()
            continue
        middle = end[at]
        stop = end[at] = end[middle]
        waiting[middle] = None
        start_before[stop] = at
        if stop < n:
            changed = (at, start_before[at]) if at else (at,)
        else:
            waiting[at] = None
            changed = (start_before[at],) if at else ()
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class Memory:
    """A bounded dictionary in two generations: when the newer is full it becomes the
    older one, which goes; entries still in use move up, so common words stay."""

    def __init__(self, size: int):
        self.size = size
        self.newer: dict = {}
        self.older: dict = {}

    def turn(self) -> dict:
        """The newer generation, with room for one more text's entries."""
        if len(self.newer) >= self.size:
            self.newer, self.older = {}, self.newer
        return self.newer


class Codec:
    """Encoder and decoder of one vocabulary.

    No pre-token reaches across a space that follows another character than
    white space, so most texts are looked up word by word; any other text is
    split by the pattern as a whole. Both ways give the same ids.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words, self.pieces = Memory(WORDS), Memory(PIECES)

    def __reduce__(self):
        return Codec, (self.ranks, self.pattern)

    def _whole(self, text: str) -> bytes:
        out = []
        pieces = self.pieces.turn()
        for piece in self.split.findall(text):
            ids = pieces.get(piece)
            if ids is None:
                ids = self.pieces.older.get(piece) or array("I", merge(piece.encode(), self.ranks)).tobytes()
                if len(piece) < LONG:
                    pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        first, *rest = text.split(" ")
        words, extra = self.words.turn(), {}
        for word in set(rest).difference(words):
            ids = self.words.older.get(word)
            # A word that is empty or ends in white space leaves open where a pre-token ends.
            if ids is None and word and not word[-1].isspace():
                ids = self._whole(" " + word)
            (words if len(word) < LONG else extra)[word] = ids
        found = list(map(words.get, rest))
        if extra:
            found = [extra.get(w) if ids is None else ids for w, ids in zip(rest, found)]
        if None in found or first and first[-1].isspace():
            return np.frombuffer(self._whole(text), dtype=np.uint32)
        return np.frombuffer(self._whole(first) + b"".join(found), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def with_ids(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the ids of the whole ``text`` as an array in ``out``; other columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [shared.value.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)))

    return docs.withColumn(out, encode(F.coalesce(F.col(text), F.lit(""))))


def round_trips(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: how many ids its text has, their digest, and the digest of the bytes they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

    def digest(batches):
        codec = shared.value
        names = {i: str(i) for i in codec.tokens}
        for batch in batches:
            counts, written, decoded = [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                written.append(hashlib.sha256(" ".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(written), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by the 50k byte-level vocabulary and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trips(corpus.read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
