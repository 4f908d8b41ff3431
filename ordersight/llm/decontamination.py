"""Benchmark items inside documents, found within an edit budget.

Both sides are lower-cased and runs of white space become one space. An item
may differ from a passage by a budget of single-character edits. Cut into one
piece more than the budget, at least one piece of it must survive unchanged, so
an Aho-Corasick automaton of all pieces finds every place worth a look in one
pass over a text; Myers' bit-parallel distance then decides.

Items are compared in blocks of bounded total length. A benchmark longer than one
block is compared block by block: each is released before the next is read, so a
benchmark of any size works with the same memory. Null, empty and blank texts and
items match nothing. An item with a null id is reported as such. Repeated items
count once, and repeated documents all get their matches.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus

EDITS_PER_CHARACTER = 0.05
BLOCK = 2_000_000  # characters of benchmark items compared at once
MATCHES = "array<struct<item_id: bigint, distance: int, ends_at: bigint>>"


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distance_within(pattern: str, text: str, places: dict[str, int] | None = None) -> tuple[int, int]:
    """Fewest edits that turn the pattern into some substring of the text, and where the first such one ends.

    Myers' algorithm: one column of the distance table is two bit vectors of
    vertical differences; adding one character takes a few operations on them.
    """
    places = places or positions(pattern)
    m = len(pattern)
    every, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = every, 0, m
    best, at = m, 0
    for i, c in enumerate(text, 1):
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (every & ~(diagonal | up)), up & diagonal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & every, right & diagonal
        if score < best:
            best, at = score, i
    return best, at


def positions(pattern: str) -> dict[str, int]:
    """For each character, the bits of its places in the pattern."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    return places


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int | None, str]], rate: float):
        self.items = [(item_id, t) for item_id, t in ((i, normal(t)) for i, t in items) if t]
        self.rate = rate
        self.automaton = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def _prepare(self) -> None:
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(self.items):
            parts = int(self.rate * len(text)) + 1
            cuts = [len(text) * p // parts for p in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, b))
        self.places = [positions(t) for _, t in self.items]
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[dict]:
        """The items that the text holds, each with its fewest edits and the place where that passage ends."""
        if not self.items:
            return []
        if self.automaton is None:
            self._prepare()
        text = normal(text)
        windows: dict[int, list[list[int]]] = {}
        for end, uses in self.automaton.iter(text):
            for k, offset in uses:
                size = len(self.items[k][1])
                budget = int(self.rate * size)
                lo, hi = max(0, end + 1 - offset - budget), end + 1 - offset + size + budget
                known = windows.setdefault(k, [])
                # Hits come in text order up to an item's length; overlapping windows become one.
                if known and lo <= known[-1][1]:
                    known[-1][0], known[-1][1] = min(lo, known[-1][0]), max(hi, known[-1][1])
                else:
                    known.append([lo, hi])
        found = []
        for k, spans in windows.items():
            item_id, item = self.items[k]
            best = None
            for lo, hi in spans:
                exact = text.find(item, lo, hi)
                edits, at = (0, exact + len(item) - lo) if exact >= 0 else distance_within(
                    item, text[lo:hi], self.places[k])
                if edits <= int(self.rate * len(item)) and (best is None or edits < best[0]):
                    best = edits, lo + at
                    if not edits:
                        break
            if best:
                found.append({"item_id": item_id, "distance": best[0], "ends_at": best[1]})
        return found


def _finder(matcher):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("ends_at", pa.int64())]))

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([matcher.value.matches(t.as_py()) for t in texts], kind)

    return find


def with_matches(docs: DataFrame, benchmark: DataFrame, rate: float = EDITS_PER_CHARACTER, text: str = "text",
                 out: str = "matches") -> DataFrame:
    """``docs`` with the benchmark items that the whole ``text`` holds in ``out``; other columns pass through.

    A column that is already called ``out`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.trim("text") != "").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK + 1

    def matcher(block: int):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        return spark.sparkContext.broadcast(Matcher([tuple(r) for r in held], rate))

    if blocks == 1:
        return docs.withColumn(out, _finder(matcher(0))(F.col(text)))
    digest = corpus.free_name(docs, "_digest")
    keyed = docs.withColumn(digest, F.sha2(F.col(text), 256))
    found = None
    for block in range(blocks):
        held = matcher(block)
        part = corpus.saved(keyed.select(digest, _finder(held)(F.col(text)).alias("m")).where(F.size("m") > 0)
                            .dropDuplicates([digest]))
        held.destroy()
        found = part if found is None else found.unionAll(part)
    matches = corpus.free_name(keyed, "_matches")
    found = found.groupBy(digest).agg(F.flatten(F.collect_list("m")).alias(matches))
    return (keyed.join(found, digest, "left")
            .withColumn(out, F.coalesce(matches, F.array().cast(MATCHES)))
            .select(*docs.columns, *([] if out in docs.columns else [out])))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the number of edits between them."""
    found = with_matches(corpus.read(spark, data_dir, "documents").select("doc_id", "text"),
                         corpus.read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
