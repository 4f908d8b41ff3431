"""Distributed numbering and neighbour lookup against Spark's own windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersight.functions.keys import neighbour_value, ntile, number_rows, prefix_sum


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one group; some groups and values are null.
        g = 0 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(1, 40))
        rows.append((i, g, rng.randint(0, 500), None if i % 13 == 0 else rng.random()))
    return rows


def test_number_rows_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, g int, k int, v double").repartition(5)
    got = number_rows(df, ["k", "id"], start_after=100, out_col="seq")
    want = df.withColumn("seq", F.row_number().over(Window.orderBy("k", "id")) + 100)
    assert sorted(got.select("id", "seq").collect()) == sorted(want.select("id", "seq").collect())


def test_number_rows_with_descending_order(spark):
    df = spark.createDataFrame(_rows(500), "id long, g int, k int, v double")
    got = number_rows(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], out_col="seq")
    want = df.withColumn("seq", F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "id")))
    assert sorted(got.select("id", "seq").collect()) == sorted(want.select("id", "seq").collect())


def test_neighbour_value_matches_lead_and_lag(spark):
    df = spark.createDataFrame(_rows(), "id long, g int, k int, v double").repartition(6)
    w = Window.partitionBy("g").orderBy("k", "id")
    for offset in (1, -1, 2):
        got = neighbour_value(df, ["k", "id"], "v", "nv", offset=offset, partition_cols=("g",))
        window_fn = F.lead("v", offset) if offset > 0 else F.lag("v", -offset)
        want = df.withColumn("nv", window_fn.over(w))
        assert got.columns == want.columns
        assert sorted(got.collect(), key=lambda r: r.id) == sorted(want.collect(), key=lambda r: r.id)


def test_neighbour_value_without_groups(spark):
    df = spark.createDataFrame(_rows(800), "id long, g int, k int, v double")
    order = [F.col("k").desc(), F.col("id").asc()]
    got = neighbour_value(df, order, "id", "prev_id", offset=-1)
    want = df.withColumn("prev_id", F.lag("id").over(Window.orderBy(*order)))
    assert sorted(got.collect(), key=lambda r: r.id) == sorted(want.collect(), key=lambda r: r.id)


@pytest.mark.parametrize("n,buckets", [(0, 5), (3, 5), (5, 5), (17, 5), (101, 4)])
def test_ntile_matches_window_ntile(spark, n, buckets):
    df = spark.createDataFrame(_rows(n) if n else [], "id long, g int, k int, v double")
    got = ntile(df, ["k", "id"], buckets, "t")
    want = df.withColumn("t", F.ntile(buckets).over(Window.orderBy("k", "id")))
    assert sorted((r.id, r.t) for r in got.collect()) == sorted((r.id, r.t) for r in want.collect())


def test_prefix_sum_matches_running_window(spark):
    rows = [(i, g, k, int(v * 10) if v is not None else None) for i, g, k, v in _rows()]
    df = spark.createDataFrame(rows, "id long, g int, k int, w int").repartition(7)
    got = prefix_sum(df, ["g"], ["k", "id"], "w", "before")
    w = Window.partitionBy("g").orderBy("k", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("w").over(w), F.lit(0)))
    assert sorted(tuple(r) for r in got.select("id", "before").collect()) == \
        sorted(tuple(r) for r in want.select("id", "before").collect())
    assert got.columns == want.columns


def test_prefix_sum_with_nested_keys(spark):
    rows = [(i, g, k % 3, int(v * 10) if v is not None else None) for i, g, k, v in _rows(1500)]
    df = spark.createDataFrame(rows, "id long, g int, h int, w int")
    got = prefix_sum(df, ["g"], ["id"], "w", "by_g", also={"by_gh": ["h"]})
    def frame(*keys):
        return Window.partitionBy(*keys).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = (df.withColumn("by_g", F.coalesce(F.sum("w").over(frame("g")), F.lit(0)))
            .withColumn("by_gh", F.coalesce(F.sum("w").over(frame("g", "h")), F.lit(0))))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
