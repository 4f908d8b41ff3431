"""Repeated lines removed incrementally, against one pass over the documents present."""

import hashlib
import random

import pytest

from fixtures import sf_dir
from ordersight.llm import line_index
from ordersight.llm.line_index import CuckooFilter, LineIndex

SCHEMA = "doc_id long, text string, key string, dropped int, cleaned string"
BLANKS = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain_cleaning(docs):
    """(doc_id, text kept, lines before, lines dropped) of all documents."""
    last = float("inf")
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(last if i is None else i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key_of(line)) < 10
                or min(holders[key_of(line)]) == (last if i is None else i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def cleaned(index, docs):
    rows = index.cleaned(docs).collect()
    return sorted(((r.doc_id, r.cleaned.text, r.cleaned.n_lines, r.cleaned.n_dropped) for r in rows), key=str)


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "k", 1, "c") for i, t in docs], SCHEMA)


def made_up(rng, ids):
    # Made-up lines: a common footer in several spellings, shared and own lines, short ones, blanks.
    lines = ["All rights reserved", " ALL rights RESERVED\t", "", "short", "ÄÖÜ äöü ÄÖÜ", "äöü äöü ÄÖÜ", "  \r"]
    lines += [f"shared line number {n}" for n in range(30)]
    return [(i, "\n".join([*rng.choices(lines, k=rng.randrange(12)), f"only in document {i}"])) for i in ids]


def test_batches_and_removals_equal_one_pass(spark, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_LINES", 17)
    rng = random.Random(5)
    first, second, third = (made_up(rng, ids) for ids in (range(100, 120), range(60), range(200, 230)))
    second += [(None, "no id but a long line\nAll rights reserved"), (None, "no id but a long line"), (70, None), (71, ""),
               (72, "x" * 100_000 + "\n" + "All rights reserved\n" * 2000), second[3]]
    one = LineIndex(spark).insert(frame(spark, first))
    two = one.insert(frame(spark, second))
    assert two.shards > one.shards > 0
    assert cleaned(two, frame(spark, first + second)) == plain_cleaning(first + second)
    gone = [i for i, _ in second if i is not None and i < 50]
    less = two.delete(spark.createDataFrame([(i,) for i in gone + [9999, None]], "doc_id long"))
    present = [d for d in first + second if d[0] not in gone]
    assert cleaned(less, frame(spark, present)) == plain_cleaning(present)
    back = less.insert(frame(spark, third + [d for d in second if d[0] in gone and d[0] > 20]))
    present += third + [d for d in second if d[0] in gone and d[0] > 20]
    assert cleaned(back, frame(spark, present)) == plain_cleaning(present)
    # The earlier index still answers as before, and its clashing columns survive.
    assert cleaned(one, frame(spark, first)) == plain_cleaning(first)
    assert one.cleaned(frame(spark, first)).columns == ["doc_id", "text", "key", "dropped", "cleaned"]


def test_removing_everything_empties_the_filters(spark):
    docs = frame(spark, made_up(random.Random(1), range(20)))
    index = LineIndex(spark).insert(docs).delete(docs.select("doc_id"))
    assert index.lines == 0
    assert not any(any(r.slots) for r in spark.read.parquet(index.filters).collect())


def test_empty_tables(spark):
    empty = frame(spark, [])
    index = LineIndex(spark).insert(empty)
    assert cleaned(index, empty) == cleaned(LineIndex(spark), empty) == []
    assert cleaned(index.delete(empty).insert(frame(spark, [(1, "a line")])), frame(spark, [(1, "a line")])) == [
        (1, "a line", 1, 0)]


def test_filter_finds_what_it_holds_and_forgets_what_it_lost():
    rng = random.Random(2)
    keys = [rng.randbytes(16) for _ in range(200_000)]
    held, others = keys[:160_000], keys[160_000:]
    cuckoo = CuckooFilter()
    cuckoo.add(held[:100_000])
    cuckoo.add(held[100_000:])
    assert cuckoo.contains(held).all()
    assert cuckoo.contains(others).mean() < 0.001
    cuckoo = CuckooFilter(cuckoo.slots.tobytes())
    cuckoo.remove(held[:80_000])
    assert cuckoo.contains(held[80_000:]).all()
    assert cuckoo.contains(held[:80_000]).mean() < 0.001
    cuckoo.remove(held[80_000:])
    assert not cuckoo.slots.any()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, scale):
    docs = [tuple(r) for r in spark.read.parquet(sf_dir(scale) + "/documents.parquet").select("doc_id", "text").collect()]
    got = line_index.deduplicated_lines(spark, sf_dir(scale))
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    expected = [(i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, dropped in plain_cleaning(docs)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in expected) > 0
