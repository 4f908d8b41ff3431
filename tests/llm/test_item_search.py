"""Reversed search against a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from fixtures import sf_dir
from ordersight.llm import item_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_ranking(docs, items, top=10):
    """(item_id, rank, doc_id, score) by scoring every pair."""
    counted = [(i, Counter(TERM.findall(lowered(t)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall(lowered(text))) if t in c)
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def ranked(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_terms_are_found_like_the_pattern():
    text = "Ab-c9 _x\x1f`ÄÖ\x7f1İ 日本,語[Z] z\x85q{k}" + "".join(map(chr, range(300)))
    assert [t.decode() for t in item_search.terms(text)] == TERM.findall(lowered(text))
    assert item_search.terms(None) == item_search.terms("") == item_search.terms(" ,;") == []


def test_odd_rows_ties_and_small_blocks(spark):
    # Made-up texts: nulls, blanks, copies that tie, a missing id, a very long text, items without known terms.
    rng = random.Random(4)
    words = ["red", "Green", "blue", "ünder", "日本", "x1", "rare", "the"]
    docs = [(i, " ".join(rng.choices(words, range(8, 0, -1), k=rng.randrange(1, 30)))) for i in range(200)]
    docs += [(300 + i, "the rare copy") for i in range(15)] + [(None, "the rare copy"), (400, None), (401, " ,. ")]
    docs += [(402, "blue " * 50_000 + "rare")]
    items = [(1, "the rare COPY"), (2, "blue-ünder! blue"), (3, None), (4, "absent"), (5, "日本 x1 the the the"),
             (6, ""), (6, "")]
    df = spark.createDataFrame([(d, t, "s", 7) for d, t in docs], "doc_id long, text string, score string, rank int")
    wanted = spark.createDataFrame([(i, t, "s") for i, t in items], "item_id long, text string, doc_id string")
    expected = plain_ranking(docs, items)
    assert ranked(item_search.search(df.repartition(5), wanted)) == expected
    assert ranked(item_search.search(df, wanted, block_bytes=150)) == expected
    assert {r[0] for r in expected} == {1, 2, 5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked(item_search.search(docs, one)) == []
    assert ranked(item_search.search(one.withColumnRenamed("item_id", "doc_id"), items)) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, scale):
    docs = [tuple(r) for r in spark.read.parquet(sf_dir(scale) + "/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(sf_dir(scale) + "/benchmark.parquet").select("item_id", "text").collect()]
    got = item_search.best_documents(spark, sf_dir(scale))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert ranked(got) == plain_ranking(docs, items)
