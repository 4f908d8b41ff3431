"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Every row is a leaf, known by a digest of its columns. The leaves of a group
(of a source, say) form a tree in key order, in which up to three neighbours
share a parent whose digest covers theirs; the roots of the groups' trees form
another tree in the same way. Its root stands for the whole dataset: a row's
proof lists the digests beside its path to that root, and whoever holds only
the root can check the row with them.

The trees are built level by level, each a third of the one below. Proofs come
from pointer jumping. At first a node knows the digests beside it and its
parent. Then nodes repeatedly join the nodes they point to, append what those
know and take over their pointers, so the distance covered doubles: a tree of a
billion leaves takes five joins. Only nodes that leaves or later joins start
from are kept, which leaves a third of the leaves' number in the first join and
ever fewer to point to; leaves join their parent once, at the end.

Nulls count as values of their own, in groups, keys and columns. Repeated rows
are leaves of their own, next to each other. An empty table has no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.keys import number_rows
from ordersight.llm import corpus

FANOUT = 3
LEVELS = 128  # a node's number is its first position in the level times this, plus the level


def row_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 length, a colon and the value; nulls as a dash."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in text]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The digest that ``path`` leads to from a leaf's digest: the root, if the leaf is the one that was proven."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step.before, d, step.after), 256))


def _height(leaves: int) -> int:
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def _parents(nodes: DataFrame, level: int, top: bool) -> DataFrame:
    """The next level of every tree that has more than one node, with each parent's children in order."""
    hashes = F.array_join("children.hash", "")
    return corpus.saved(
        nodes.where("size > 1").groupBy("tree", "size", F.expr(f"place div {FANOUT}").alias("parent_place"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "node", "hash", "above_leaf", "row")),
                          lambda a, b: (a.place - b.place).cast("int")).alias("children"))
        .select("tree", F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"), F.col("parent_place").alias("place"),
                ((F.col("tree") + F.col("parent_place")) * LEVELS + level).alias("node"), F.sha2(hashes, 256).alias("hash"),
                F.exists("children", lambda c: c.row.isNotNull()).alias("above_leaf"), "children",
                F.lit(top).alias("top")))


def _links(parents: DataFrame) -> DataFrame:
    """Every child with its parent and the digests before and after it."""
    return (parents.select(F.posexplode("children").alias("at", "child"), "node", "top", F.col("children.hash").alias("all"))
            .select("child.node", "child.hash", "child.above_leaf", "child.row", F.col("node").alias("next"),
                    F.array(F.struct(F.array_join(F.slice("all", F.lit(1), F.col("at")), "").alias("before"),
                                     F.array_join(F.slice("all", F.col("at") + 2, F.lit(FANOUT)), "").alias("after"),
                                     "top")).alias("path")))


def _paths_to_root(links: DataFrame, steps: int) -> DataFrame:
    """(next, rest) for every parent of a leaf: all digests from it to the root, by pointer jumping."""
    links = links.select("node", "above_leaf", "next", "path")
    level, reach = F.col("node") % LEVELS, 1
    while reach < steps:
        beyond = links.where(level > reach).select(F.col("node").alias("next"), F.col("next").alias("beyond"),
                                                   F.col("path").alias("rest"))
        links = corpus.saved(
            links.where(F.col("above_leaf") | (level > 2 * reach)).join(beyond, "next", "left")
            .select("node", "above_leaf", F.col("beyond").alias("next"),
                    F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")))
        reach *= 2
    return links.where("above_leaf").select(F.col("node").alias("next"), F.col("path").alias("rest"))


def proofs(leaves: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """(row, hash, path, root) of every row of ``leaves``; ``row`` holds all its columns.

    Groups are ordered by their value and leaves by ``key`` within theirs, nulls
    first. ``path`` lists, from the leaf up, the digests ``before`` and ``after``
    the node and whether the step is in the ``top`` tree over the groups.
    """
    rows = corpus.saved(leaves.select(F.col(group).alias("name"), F.col(key).alias("key"), F.col(digest).alias("hash"),
                                      F.struct("*").alias("row")))
    ordered = number_rows(rows, ["name", "key", "hash"], -1, out_col="position")
    trees = corpus.saved(ordered.groupBy(F.col("name").alias("tree_name"))
                         .agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")))
    groups, largest = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    nodes = (ordered.join(trees, F.col("name").eqNullSafe(F.col("tree_name")))
             .select("tree", "size", (F.col("position") - F.col("tree")).alias("place"),
                     (F.col("position") * LEVELS).alias("node"), "hash", F.lit(False).alias("above_leaf"), "row"))
    no_row = F.lit(None).cast(nodes.schema["row"].dataType).alias("row")
    if groups <= 1 and (largest or 0) <= 1:
        alone = F.array().cast("array<struct<before:string,after:string,top:boolean>>")
        return nodes.select("row", "hash", alone.alias("path"), F.col("hash").alias("root"))

    links, level = [], 0
    subroots = nodes.where("size = 1")
    for top, height in ((False, _height(largest)), (True, _height(groups))):
        if top:
            nodes = (number_rows(subroots.drop("place"), ["tree"], -1, out_col="place")
                     .withColumns({"tree": F.lit(0).cast("long"), "size": F.lit(groups)}))
        for _ in range(height):
            level += 1
            parents = _parents(nodes, level, top)
            links.append(_links(parents))
            nodes = parents.select("tree", "size", "place", "node", "hash", "above_leaf", no_row)
            if not top:
                subroots = subroots.unionByName(nodes.where("size = 1"))
    root = nodes.first().hash

    every = links[0]
    for more in links[1:]:
        every = every.unionAll(more)
    above = _paths_to_root(every.where("row IS NULL"), level - 1)
    return (every.where("row IS NOT NULL").join(above, "next", "left")
            .select("row", "hash", F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
                    .alias("path"), F.lit(root).alias("root")))


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, then check them after the line ends were deleted from those with an even id checksum.

    ``verified`` tells whether the text as it is then still leads to the root.
    """
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.when(corpus.id_remainder("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit("")))
    docs = corpus.read(spark, data_dir, "documents").select(
        "doc_id", "source", row_digest(*values).alias("leaf"),
        row_digest(*values[:-1], F.coalesce(tampered, "text")).alias("found"))
    proven = proofs(docs, "source", "doc_id", "leaf")
    within = F.filter("path", lambda step: ~step.top)
    beside = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    return (proven.select("row.doc_id", F.col("hash").alias("leaf"), folded(F.col("hash"), within).alias("subroot"), "root",
                          F.sha2(beside, 256).alias("proof_sha256"), folded(F.col("row.found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
