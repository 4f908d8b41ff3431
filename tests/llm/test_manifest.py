"""Merkle proofs against trees built one node at a time."""

import hashlib
import zlib

import pytest

from fixtures import sf_dir
from ordersight.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def grow(nodes):
    """(root, for each node the digests before and after it on every level)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = nodes[at[i] // 3 * 3:at[i] // 3 * 3 + 3]
            path.append((run[:at[i] % 3], run[at[i] % 3 + 1:]))
            at[i] //= 3
        nodes = [h(*nodes[lo:lo + 3]) for lo in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_report(docs):
    """docs: (doc_id, source, lang, n_chars, text) rows."""
    by_source = {}
    for row in docs:
        leaf = h(*map(value, row))
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf, row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grow([leaf for _, _, leaf, _ in sorted(by_source[s])]) for s in names]
    root, tops = grow([subroot for subroot, _ in trees])
    out = []
    for s, (subroot, paths), top in zip(names, trees, tops):
        for (_, _, leaf, row), path in zip(sorted(by_source[s]), paths):
            text = row[4]
            if row[0] is not None and text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            found = h(*map(value, row[:4] + (text,)))
            for before, after in path + top:
                found = h(*before, found, *after)
            siblings = [d for before, after in path + top for d in before + after]
            out.append((row[0], leaf, subroot, root, h(*siblings), found, found == root))
    return sorted(out, key=str)


def report(spark, folder):
    got = manifest.checked_documents(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return sorted(map(tuple, got.collect()), key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, size int"
# Made-up rows: null ids, sources and texts, a repeated row, a source of one document, line ends, non-ASCII text.
ODD = [(None, "a", None, 1, "x\ny"), (7, None, "en", None, None), (7, None, "en", None, None), (8, "ü", "de", 3, "ß\n\n"),
       (9, "", "en", 0, ""), *[(i, "a", "en", i, f"line {i}\nnext") for i in range(10, 41)],
       *[(i, "b", "en", i, f"{i}") for i in range(50, 60)], (60, "B", "fr", 1, "z" * 100_000 + "\n")]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], ODD[:2], ODD[5:8], ODD[5:9], [r for r in ODD if r[1] != "a"][3:5], []],
                         ids=["mixed", "one", "two sources", "one run", "two levels", "small", "empty"])
def test_odd_rows(spark, tmp_path, rows):
    frame = spark.createDataFrame([r + ("clash", 1) for r in rows], SCHEMA)
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    assert report(spark, str(tmp_path)) == (plain_report(rows) if rows else [])


def test_whole_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(sf_dir("odd") + "/documents.parquet")
            .select("doc_id", "source", "lang", "n_chars", "text").collect()]
    got = report(spark, sf_dir("odd"))
    assert got == plain_report(rows)
    assert {r[-1] for r in got} == {True, False}
