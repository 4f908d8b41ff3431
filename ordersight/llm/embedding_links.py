"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of
each other. Rotated to their principal dimensions, vectors are sorted by the
cells of a grid of that width on the leading dimensions. The sorted sequence is
cut into blocks, and only blocks whose cells on the first dimension are
neighbours can hold links. Such a pair of blocks is compared by halving its
intervals and skipping every pair of intervals whose bounding boxes are provably
more than epsilon apart; what remains is compared in double precision.

Equal vectors of a label count as one with a number. Vectors that are null,
empty, zero or hold null or non-finite components link with nothing, and neither
do vectors without a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus
from ordersight.llm.components import components

GRID = 6         # leading dimensions with grid cells
BLOCK = 1000     # vectors in a block, about
LEAF = 64        # vectors in the shortest intervals


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes by falling variance, from second moments summed over all vectors."""
    def moments(batches):
        total = None
        for batch in batches:
            x = np.array(batch.column("unit").to_pylist())
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["i", "row"])

    sums = (vectors.select("unit").mapInArrow(moments, "i long, row array<double>")
            .select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    n = int(sums["i"].max()) + 1
    matrix = np.zeros((n, n))
    matrix[sums["i"], sums["j"]] = sums["v"]
    return np.linalg.eigh(matrix)[1][:, ::-1]


def interval_links(p: np.ndarray, q: np.ndarray, same: bool, cosine: float):
    """Yield (first row, first column, link matrix) of the interval pairs that may hold links.

    ``p`` and ``q`` hold rotated unit vectors in grid order; with ``same`` they are one block.
    """
    epsilon = np.sqrt(2 - 2 * cosine) + 1e-9
    todo = [(0, len(p), 0, len(q))]
    while todo:
        a, b, c, d = todo.pop()
        if same and c >= b and a < c:
            continue  # the mirror image is compared
        u, v = p[a:b, :GRID], q[c:d, :GRID]
        gap = np.maximum(0, np.maximum(u.min(axis=0) - v.max(axis=0), v.min(axis=0) - u.max(axis=0)))
        if gap @ gap > epsilon ** 2:
            continue
        if max(b - a, d - c) <= LEAF:
            yield a, c, p[a:b] @ q[c:d].T >= cosine
            continue
        rows = [(a, b)] if b - a <= LEAF else [(a, (a + b) // 2), ((a + b) // 2, b)]
        columns = [(c, d)] if d - c <= LEAF else [(c, (c + d) // 2), ((c + d) // 2, d)]
        todo += [(*r, *k) for r in rows for k in columns]


def _find(cosine: float):
    """applyInArrow function: a pair of blocks to each vector's number of links and the root of its group there."""
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending")])
        side = table.column("side").to_numpy()
        vectors = np.array(table.column("rotated").to_pylist())
        copies, ids = table.column("copies").to_numpy(), table.column("id").to_numpy()
        left = np.flatnonzero(side == 0)
        same = table.column("i")[0].as_py() == table.column("j")[0].as_py()
        right = left if same else np.flatnonzero(side == 1)
        count, parent = np.zeros(len(ids), np.int64), list(range(len(ids)))

        def root(k: int) -> int:
            while parent[k] != k:
                parent[k] = k = parent[parent[k]]
            return k

        if len(left) and len(right):
            for a, c, linked in interval_links(vectors[left], vectors[right], same, cosine):
                rows, columns = left[a:a + len(linked)], right[c:c + linked.shape[1]]
                if same and a == c:
                    np.fill_diagonal(linked, False)
                count[rows] += linked @ copies[columns]
                if not same or a != c:
                    count[columns] += copies[rows] @ linked
                for x, y in np.argwhere(linked):
                    one, other = root(rows[x]), root(columns[y])
                    if one != other:
                        parent[max(one, other)] = min(one, other)
        return pa.table({"id": ids, "links": count, "root": ids[[root(k) for k in range(len(ids))]]})

    return links


def embedding_links(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per vector: n_links, component_id (the smallest vec_id that links lead to) and kept (it is that one)."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                             F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    good = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
            & F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False)))
    # Equal vectors share a digest; a NaN norm compares as larger than infinity.
    rows = rows.withColumn("norm", norm).withColumn("good", good).withColumn(
        "digest", F.when(F.col("good"), F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("v").cast("array<string>")))))
    kinds = corpus.saved(
        rows.where(F.col("good")).groupBy("digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                 F.first("label").alias("label"), F.first(
                                                     F.expr("transform(v, x -> x / norm)")).alias("unit"),
                                                 F.first(F.size("v")).alias("size")))
    found = None
    for size in [r[0] for r in kinds.select("size").distinct().collect()]:
        part = _links_of_size(kinds.where(F.col("size") == size), cosine)
        found = part if found is None else found.unionAll(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = corpus.saved(found)
    groups = components(found, "id", "root").withColumnRenamed("node", "id")
    placed = (kinds.select("digest", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id")
              .join(groups, "id", "left")
              .select("digest", (F.col("links") + F.col("copies") - 1).alias("links"),
                      F.coalesce("root", "id").alias("root")))
    return (rows.select("vec_id", "digest").join(placed, "digest", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links_of_size(kinds: DataFrame, cosine: float) -> DataFrame:
    """Links among vectors of one length, found block by block."""
    spark = kinds.sparkSession
    axes = spark.sparkContext.broadcast(principal_axes(kinds))

    @F.arrow_udf("array<double>")
    def rotate(units: pa.Array) -> pa.Array:
        return pa.array(list(np.array(units.to_pylist()) @ axes.value))

    epsilon = float(np.sqrt(2 - 2 * cosine) + 1e-9)
    blocks = max(1, kinds.count() // BLOCK)
    order = ["label", *[f"c{k}" for k in range(GRID)], "id"]
    # A dimension that the vectors lack has no cell and orders nothing.
    placed = corpus.saved(
        kinds.select("id", "label", "copies", rotate("unit").alias("rotated"))
        .select("*", *[F.get("rotated", F.lit(k)).alias(f"d{k}") for k in range(GRID)])
        .select("id", "label", "copies", "rotated", *[F.floor(F.col(f"d{k}") / epsilon).alias(f"c{k}")
                                                      for k in range(GRID)])
        .repartitionByRange(blocks, *order).sortWithinPartitions(*order)
        .withColumn("block", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    spans = placed.groupBy("label", "block").agg(F.min("c0").alias("lo"), F.max("c0").alias("hi"))
    # A block meets the blocks of its label from its own on whose first cells touch its own.
    one, other = spans.alias("a"), spans.alias("b")
    pairs = corpus.saved(one.join(other, F.expr(
        "a.label = b.label AND a.block <= b.block AND b.lo <= a.hi + 1 AND a.lo <= b.hi + 1"))
        .selectExpr("a.label", "a.block AS i", "b.block AS j"))
    sides = pairs.selectExpr("label", "i", "j", "i AS block", "0 AS side").unionAll(
        pairs.where("i < j").selectExpr("label", "i", "j", "j AS block", "1 AS side"))
    return (placed.select("label", "block", "place", "id", "copies", "rotated").join(sides, ["label", "block"])
            .groupBy("label", "i", "j").applyInArrow(_find(cosine), "id long, links long, root long"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and kept mark of every embedding."""
    return embedding_links(corpus.read(spark, data_dir, "embeddings"))
