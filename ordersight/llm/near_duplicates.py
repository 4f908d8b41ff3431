"""Near-duplicate texts: a MinHash forest proposes, exact Jaccard similarity decides.

A text is the set of its runs of five words (shorter texts: one run of all
their words). Each text has a MinHash signature in every tree of a forest, and
texts that share a prefix of one meet. Prefixes start at the longest length at
which texts at the threshold still meet in some tree with the least recall
accepted. They are shortened to the length for the full target recall wherever
few texts share the shorter prefix, which is nearly everywhere. So a footer that
many pages share brings few of them together.

Texts that meet are tied only if their signatures as a whole agree well enough.
Each node of a tree is covered by a few of its texts, and the others are compared
with those alone. Ties only build groups worth a look: within a group every pair
is compared exactly, by products of incidence matrices, in blocks of bounded
size, so a group may hold any share of the corpus and no pair is ever written.

Copies of one text count as one text with a number. White space separates words
and is otherwise ignored. Null, empty and blank texts link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus
from ordersight.llm.components import components

WORDS = 5
TREES = 20
LONGEST = 12          # MinHash values in a whole signature
CROWD = 2000          # texts that may share a short prefix before a longer one is asked for
NODE = 50_000         # texts of one node of a tree in one task, about
COVERED = 0.8         # share of equal signature values from which one text stands for another
BLOCK_TEXTS = 400     # texts, and word runs, on each side of a block of comparisons
BLOCK_RUNS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_random = np.random.default_rng(7)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_HASHES = _random.integers(1, 1 << 63, (TREES * LONGEST, 2), dtype=np.uint64) | np.uint64(1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix at which texts as similar as the threshold meet in some tree with probability ``recall``."""
    return next((n for n in range(LONGEST, 1, -1) if 1 - (1 - threshold ** n) ** TREES >= recall), 1)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of all word runs of the documents in a buffer, and each one's document, in order."""
    space = _SPACES[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    begins = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | edge[:-1]))
    ends = np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | edge[1:])) + 1
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(_powers[0]) <= len(data):
        for k, factor in enumerate((_BASE, _INVERSE)):
            _powers[k] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) + 1000, factor)]))
    # A word's key: its bytes weighted by powers of their place in the buffer, moved to place 0.
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers[0][:len(data)])])
    words = _mix((upto[ends] - upto[begins]) * _powers[1][begins])
    doc = np.searchsorted(bounds, begins, side="right") - 1
    count = np.bincount(doc, minlength=len(bounds) - 1)
    place = np.arange(len(words)) - (np.cumsum(count) - count)[doc]
    runs = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        inside = np.flatnonzero(place[:len(words) - k] + k < count[doc[:len(words) - k]])
        runs[inside] += words[inside + k] * _PLACES[k]
    kept = (place + WORDS <= count[doc]) | (place == 0)
    return _mix(runs[kept]), doc[kept]


def signatures(texts: pa.Array, short: int, long: int) -> pa.Array:
    """Per text, the keys of its short and long prefix in each tree, one byte of every MinHash value, and
    how many word runs it has (none: no keys)."""
    keys, values, sizes = [], [], []
    for lo, hi, data, bounds in corpus.text_chunks(texts, 1_000_000):
        runs, doc = word_runs(data, bounds)
        size = np.bincount(doc, minlength=hi - lo)
        firsts = (np.cumsum(size) - size)[size > 0]
        key = np.zeros((2, len(firsts), TREES), np.uint64)
        value = np.zeros((len(firsts), TREES * long), np.uint8)
        if len(runs):
            for tree in range(TREES):
                key[:, :, tree] = tree
                for k in range(long):
                    a, b = _HASHES[tree * LONGEST + k]
                    lowest = np.minimum.reduceat((runs * a + b) >> np.uint64(32), firsts)
                    value[:, tree * long + k] = lowest
                    for n, length in enumerate((short, long)):
                        if k < length:
                            key[n, :, tree] = _mix((key[n, :, tree] + lowest) * _BASE)
        keys.append(key)
        values += [v.tobytes() for v in value]
        sizes.append(size)
    size = np.concatenate([np.zeros(0, np.int64), *sizes])
    ends = pa.array(np.concatenate([[0], np.cumsum(np.where(size > 0, TREES, 0))]).astype(np.int32))
    flat = np.concatenate([np.zeros((2, 0, TREES), np.uint64), *keys], axis=1).reshape(2, -1).view(np.int64)
    place = np.where(size > 0, np.cumsum(size > 0) - 1, -1)
    return pa.StructArray.from_arrays(
        [*(pa.ListArray.from_arrays(ends, pa.array(f)) for f in flat),
         pa.array(values, pa.binary()).take(pa.array(place, mask=place < 0)), pa.array(size, pa.int64())],
        ["short", "long", "signature", "runs"])


def cover(node: np.ndarray, values: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of a node that hang together, as (text, first text of its group), and which texts cover others.

    ``node`` is sorted. The first text of a node that none covers yet covers all
    that are about as similar to it as the threshold. It is tied to every text
    that could be that similar to one of them: if x and y differ by at most d, and y
    and its cover too, then x and the cover differ by at most 2d. However many texts
    are tied, each is returned at most once.
    """
    width = values.shape[1]
    tied = (1 - 2 * (1 - threshold)) * width - 4 * np.sqrt(width / 4)  # four standard deviations of leeway
    covered, covers = np.zeros(len(node), bool), np.zeros(len(node), bool)
    rows, ones, others = np.arange(len(node)), [], []
    while len(rows):
        # Rows of nodes that still have a text without a cover.
        group = np.cumsum(np.concatenate([[True], node[rows][1:] != node[rows][:-1]])) - 1
        free = np.flatnonzero(~covered[rows])
        open_groups, first = np.unique(group[free], return_index=True)
        head = np.full(group[-1] + 1, -1)
        head[open_groups] = rows[free[first]]
        head = head[group]
        rows, head = rows[head >= 0], head[head >= 0]
        if not len(rows):
            break
        covers[head] = True
        equal = np.concatenate([np.count_nonzero(values[rows[k:k + 20_000]] == values[head[k:k + 20_000]], axis=1)
                                for k in range(0, len(rows), 20_000)])
        near = (equal >= tied) & (rows != head)
        ones.append(rows[near])
        others.append(head[near])
        covered[rows[(equal >= max(COVERED, threshold) * width) | (rows == head)]] = True
    one, other = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (ones, others))
    group, before = np.arange(len(node)), None
    while before is None or (group != before).any():
        before = group.copy()
        lower = np.minimum(group[one], group[other])
        np.minimum.at(group, one, lower)
        np.minimum.at(group, other, lower)
        group = group[group]
    tied_rows = np.flatnonzero(group != np.arange(len(node)))
    return tied_rows, group[tied_rows], covers


def _ties(threshold: float):
    """mapInArrow function over rows sorted by node: ties between texts. Only the covers of a node outlive a batch."""
    def ties(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            table = table.combine_chunks()
            if not table.num_rows:
                continue
            node = table.column("node").to_numpy()
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(node), -1)
            one, other, covers = cover(node, values, threshold)
            held = table.take(pa.array(np.flatnonzero(covers & (node == node[-1]))))
            digest = table.column("digest").combine_chunks()
            yield from pa.table({"digest": digest.take(pa.array(one)), "first": digest.take(pa.array(other))}).to_batches()

    return ties


def families(texts: DataFrame, threshold: float) -> DataFrame:
    """(digest, family) of the texts that may be near duplicates of another, by the forest.

    ``texts`` holds the digest and signatures of each different text. A node with
    more texts than one task should take is dealt out anew in every tree, so its texts
    are tied through other trees.
    """
    met = texts.select("digest", F.inline(F.arrays_zip("short", "long")))
    sizes = met.groupBy("short").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = met.join(sizes, "short")
    crowded = shared.where(F.col("n") > CROWD).select("digest", "long")
    deep = crowded.groupBy("long").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    deal = F.pmod(F.xxhash64("digest", "long"), F.ceil(F.col("n") / NODE))
    nodes = (shared.where(F.col("n") <= CROWD).select("digest", F.col("short").alias("node"))
             .unionAll(crowded.join(deep, "long").select("digest", F.xxhash64("long", deal).alias("node"))))
    ties = (nodes.join(texts.select("digest", "signature"), "digest").repartition("node")
            .sortWithinPartitions("node", "digest").select("node", "digest", "signature").mapInArrow(_ties(threshold), "digest binary, first binary"))
    return components(ties, "digest", "first").select(F.col("node").alias("digest"), F.col("root").alias("family"))


def compare(texts: list[str], side: np.ndarray, copies: np.ndarray, same: bool,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of a block: how many documents each text links with on the other side, and each text's group.

    ``side`` is 0 or 1; with ``same`` both sides are the same texts, all marked 0.
    """
    parts = []
    for lo, _, data, bounds in corpus.text_chunks(pa.array(texts, pa.string()), 1_000_000):
        runs, doc = word_runs(data, bounds)
        parts.append((runs, doc + lo))
    runs, doc = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((doc, runs))
    runs, doc = runs[order], doc[order]
    fresh = np.concatenate([[True], (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])])
    runs, doc = runs[fresh], doc[fresh]
    size = np.bincount(doc, minlength=len(texts)).astype(np.float64)
    column = np.cumsum(np.concatenate([[True], runs[1:] != runs[:-1]])) - 1
    often = np.bincount(column)[column] > 1
    doc, column = doc[often], np.unique(column[often], return_inverse=True)[1]
    left = np.flatnonzero(side == 0)
    right = left if same else np.flatnonzero(side == 1)
    common = np.zeros((len(left), len(right)))
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        if hi > lo:
            used = np.zeros((len(texts), min(width, column[hi - 1] - k * width + 1)), np.float32)
            used[doc[lo:hi], column[lo:hi] - k * width] = 1
            common += used[left] @ used[right].T
    linked = common >= threshold * (size[left][:, None] + size[right][None, :] - common) - 1e-9
    if same:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(texts), np.int64)
    links[left] += linked @ copies[right]
    if not same:
        links[right] += copies[left] @ linked
    group = np.arange(len(texts))
    while True:
        # Every text takes the lowest group among those it links with until none changes.
        before = group.copy()
        reach = np.where(linked, group[right][None, :], len(texts)).min(axis=1, initial=len(texts))
        group[left] = np.minimum(group[left], reach)
        reach = np.where(linked, group[left][:, None], len(texts)).min(axis=0, initial=len(texts))
        group[right] = np.minimum(group[right], reach)
        if (group == before).all():
            return links, group


def _compare_blocks(threshold: float):
    """mapInArrow function over rows sorted by block: links and group of each text of each block."""
    names = ["digest", "links", "root"]

    def judge(rows: list[dict]):
        side = np.array([r["side"] for r in rows])
        copies = np.array([r["copies"] for r in rows])
        links, group = compare([r["text"] for r in rows], side, copies, rows[0]["i"] == rows[0]["j"], threshold)
        digests = [r["digest"] for r in rows]
        return digests, links, [digests[g] for g in group]

    def blocks(batches):
        key, rows = None, []
        for batch in batches:
            out = ([], [], [])
            for row in (r for part in range(0, batch.num_rows, 500) for r in batch.slice(part, 500).to_pylist()):
                if (row["family"], row["i"], row["j"]) != key:
                    if rows:
                        for column, more in zip(out, judge(rows)):
                            column.extend(more)
                    key, rows = (row["family"], row["i"], row["j"]), []
                rows.append(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.binary()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.binary())], names)
        if rows:
            digests, links, roots = judge(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(links), pa.array(roots, pa.binary())], names)

    return blocks


def text_groups(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999,
                least_recall: float = 0.99) -> DataFrame:
    """One row per different text: digest, kept_id (the smallest id of its group), kept_digest
    (the text that stands for the group: the one with that id) and n_links (documents it links with).

    Texts at the threshold are found with probability ``recall``, and with ``least_recall`` if more than
    ``CROWD`` texts share their prefixes in every tree."""
    short, long = prefix_length(threshold, recall), prefix_length(threshold, least_recall)

    @F.arrow_udf("struct<short: array<bigint>, long: array<bigint>, signature: binary, runs: bigint>")
    def signed(texts: pa.Array) -> pa.Array:
        return signatures(texts, short, long)

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.md5("text"))
    texts = corpus.saved(
        rows.select("id", digest.alias("digest"), signed("text").alias("f")).groupBy("digest")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("f").alias("f"))
        .select("digest", "id", "copies", "f.*"))
    related = corpus.saved(families(texts, threshold))
    sizes = (related.join(texts, "digest").groupBy("family")
             .agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("runs") / BLOCK_RUNS)).alias("parts")))
    members = (related.join(sizes, "family").join(texts.select("digest", "id", "copies"), "digest")
               .withColumn("part", F.pmod(F.xxhash64("digest"), "parts")))
    wanted = (rows.withColumn("digest", digest).join(members, "digest")
              .where(rows["id"].eqNullSafe(members["id"])).drop("id").dropDuplicates(["digest"]))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = (wanted.withColumn("other", other)
              .select("family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                      (F.col("part") > F.col("other")).cast("int").alias("side"), "digest", "copies", "text"))
    found = corpus.saved(blocks.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
                         .mapInArrow(_compare_blocks(threshold), "digest binary, links long, root binary"))
    groups = components(found, "digest", "root")
    links = found.groupBy("digest").agg(F.sum("links").alias("links"))
    placed = (texts.select("digest", "id", "copies", "runs").join(links, "digest", "left")
              .join(groups.withColumnRenamed("node", "digest"), "digest", "left")
              .withColumn("root", F.coalesce("root", "digest")))
    firsts = placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "digest")).alias("f"))
    blank = F.col("runs") == 0
    return placed.join(firsts, "root").select(
        "digest", F.col("f.id").alias("kept_id"), F.col("f.digest").alias("kept_digest"), blank.alias("blank"),
        F.when(blank, 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Per document: class_id, the smallest doc_id reachable by links, and n_links, the documents it links with.

    Repeated rows link with each other. A document without an id belongs to its
    group like any other; if no member has an id, class_id is null.
    """
    groups = corpus.saved(text_groups(docs, threshold, recall))
    return (docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")).join(groups, "digest")
            .select("doc_id", F.when(F.col("blank"), F.col("doc_id")).otherwise(F.col("kept_id")).alias("class_id"),
                    "n_links"))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id; blank texts stay."""
    groups = corpus.saved(text_groups(docs, threshold, recall))
    digest, kept_id, blank = (corpus.free_name(docs, n) for n in ("_digest", "_kept_id", "_blank"))
    kept = groups.where(F.col("blank") | (F.col("digest") == F.col("kept_digest"))).select(
        F.col("digest").alias(digest), F.col("kept_id").alias(kept_id), F.col("blank").alias(blank))
    chosen = (docs.withColumn(digest, F.unhex(F.md5(F.coalesce("text", F.lit(""))))).join(kept, digest)
              .where(F.col(blank) | F.col("doc_id").eqNullSafe(F.col(kept_id))))
    copies = chosen.where(~F.col(blank)).dropDuplicates([digest])
    return copies.unionByName(chosen.where(F.col(blank))).select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_groups(corpus.read(spark, data_dir, "documents"))
