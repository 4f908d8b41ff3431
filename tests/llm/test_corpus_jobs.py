"""Corpus jobs on small made-up texts and on the test tables, against plain versions of the same questions."""

import base64
import os
import random
import zlib
from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fixtures import sf_dir
from ordersight.llm import (byte_pairs, decontamination, embedding_links, lattice, main_text, near_duplicates, quality,
                            quotes, token_files, toxicity)
from ordersight.llm.components import components
from ordersight.llm.decontamination import normal

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, score string, digest string, id string"
# Made-up documents: nulls, empty and blank texts, repeated rows, a very long word, and names that clash with the jobs' own.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here at all"), (5, "a  b   c \n d "),
       (6, "x" * 30_000), (7, "ßtraße 🙂 \x1c naïve's  end"), (8, "same words in the same order twice"),
       (9, "same  words in the same order\ntwice")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "s", "d", "i") for i, t in ODD], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def jaccard(a, b):
    a, b = ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in (a.split(), b.split()))
    return len(a & b) / len(a | b)


def test_byte_pairs_equal_the_library():
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = byte_pairs.Codec(ranks), random.Random(3)
    texts = [t or "" for _, t in ODD] + ["".join(rng.choice(" \n\tabest'é1.!　") for _ in range(rng.randrange(80)))
                                         for _ in range(2000)] + ["aaaa" * 500]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoded_rows(odd, none):
    rows = byte_pairs.with_ids(odd, RANKS).collect()
    assert len(rows) == len(ODD) and all(r.score == "s" for r in rows)
    assert byte_pairs.round_trips(none, RANKS).count() == 0


def test_token_files_round_trip(spark, odd, none, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    ordered = sorted({(i, t) for i, t in ODD if i and i != 4}, key=lambda r: r[0])
    docs = odd.where("doc_id IS NOT NULL AND doc_id <> 4")
    token_files.write_token_files(docs, str(tmp_path / "files"), TOKENIZER)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in
           token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for doc_id, text in ordered:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(none, str(tmp_path / "none"), TOKENIZER)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_words_encode_as_in_whole_texts():
    # Made-up strings, dense in white space and signs that split words.
    rng = np.random.default_rng(3)
    signs = list(" \n\t ab'sé漢1. \x85\x1f")
    texts = ["", " ", " a", "  a", "a \nb c", "it's  <|endoftext|> ok",
             *("".join(rng.choice(signs, n)) for n in rng.integers(0, 14, 5000))]
    encoder = token_files.Encoder(TOKENIZER)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert encoder.tokenizer.encode(text, add_special_tokens=False).ids == ids.tolist()


def test_forgetful_encoder_gives_the_same_ids(monkeypatch):
    # Made-up words, some used all the time, some made of many tokens.
    monkeypatch.setattr(token_files, "WORDS", 50)
    rng = random.Random(9)
    encoder = token_files.Encoder(TOKENIZER)
    for _ in range(60):
        texts = [" ".join(rng.choice(["common", "words", "é" * 40, f"w{rng.randrange(500)}"]) for _ in range(20)) for _ in range(3)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert encoder.tokenizer.encode(text, add_special_tokens=False).ids == ids.tolist()
    assert len(encoder.numbers) < 200 and "common" in encoder.numbers


def test_packed_boundaries():
    rng = np.random.default_rng(5)
    for sizes in ([1], [0, 0, 3], rng.integers(0, 900, 3000), [5] * 2000, [100_000, 1]):
        bounds = np.cumsum(sizes)
        ids = rng.integers(0, 70_000, bounds[-1]).astype(np.uint32)
        packed = token_files.pack(ids, bounds)
        shard = token_files.Shard(packed)
        assert [shard.offset(i) for i in range(len(bounds))] == bounds.tolist()
        assert (shard.ids == ids).all()
        assert len(packed) < ids.itemsize * len(ids) + 3 * len(bounds) + 200


def test_near_duplicates_equal_brute_force(spark, odd, none):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    links = {i: {j for j, u in rows if j != i and t.strip() and jaccard(t, u) >= 0.8} for i, t in rows}
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    for i in links:
        reach, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reach
            reach |= new
            todo += new
        assert (got[i].n_links, got[i].class_id) == (len(links[i]), min(reach))
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    left = near_duplicates.without_near_duplicates(odd)
    assert left.columns == odd.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 2, 3, 4, None, 5, 6, 7, 8])


def test_shared_footers_bring_few_texts_together(spark, monkeypatch):
    # Made-up pages: 80 words of their own, then a footer of 50 that all share; every 40th page has a near copy.
    rng = random.Random(3)
    footer = " ".join(f"footer{k}" for k in range(50))
    texts = [" ".join(str(rng.randrange(10 ** 9)) for _ in range(80)) + " " + footer for _ in range(3000)]
    near = {k: texts[k].replace("footer49", f"changed{k}") for k in range(0, 3000, 40)}
    rows = list(enumerate(texts)) + [(10_000 + k, t) for k, t in near.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    compared = []
    families = near_duplicates.families
    monkeypatch.setattr(near_duplicates, "families", lambda *a: compared.append(families(*a)) or compared[0])
    for crowd, node in ((2000, 50_000), (3, 2)):
        monkeypatch.setattr(near_duplicates, "CROWD", crowd)
        monkeypatch.setattr(near_duplicates, "NODE", node)
        compared.clear()
        got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_groups(docs).collect()}
        assert got == {i: (i % 10_000, int(i % 10_000 in near)) for i, _ in rows}
        assert compared[0].groupBy("family").count().agg(F.max("count")).first()[0] <= 8


def test_covers_tie_all_similar_texts():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 256, (6, 140), dtype=np.uint8)
    values = centres[np.arange(300) % 6]
    values = np.where(rng.random(values.shape) < 0.08, rng.integers(0, 256, values.shape, dtype=np.uint8), values)
    node = np.repeat([1, 2], 150)
    one, other, covers = near_duplicates.cover(node, values, 0.8)
    assert (node[one] == node[other]).all() and (one % 6 == other % 6).all()
    assert covers.sum() < 40 and set(one) | set(np.flatnonzero(covers)) == set(range(300))
    assert near_duplicates.cover(node[:0], values[:0], 0.8)[0].size == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
    return min(row)


def test_matches_equal_a_plain_search(spark, monkeypatch):
    # Made-up texts over few letters; some hold an item with a few characters changed.
    rng = random.Random(11)
    items = [(k, "".join(rng.choice("abcdef ") for _ in range(rng.randint(20, 90))).strip() or "a") for k in range(12)]
    texts = []
    for k in range(120):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 6)):
            passage[rng.randrange(len(passage))] = rng.choice("abcxyz")
        texts.append((k % 100, "".join(rng.choice("uvw ") for _ in range(30)) + "".join(passage) + "uu"))

    def best(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b)))
        return min(row)

    plain = [(i, normal(t)) for i, t in items]
    want = Counter()
    for i, text in texts:
        held = [(k, best(t, normal(text))) for k, t in plain]
        want[i, text, tuple((k, d) for k, d in held if d <= int(0.05 * len(plain[k][1])))] += 1
    assert len(want) > 50
    docs = spark.createDataFrame(texts + [(None, None)], "doc_id long, text string").withColumn("_digest", F.lit("d"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 300):
        monkeypatch.setattr(decontamination, "BLOCK", block)
        found = decontamination.with_matches(docs, benchmark)
        assert found.columns == ["doc_id", "text", "_digest", "matches"]
        assert Counter((r.doc_id, r.text, tuple(sorted((m.item_id, m.distance) for m in r.matches)))
                       for r in found.collect()) == want + Counter([(None, None, ())])


def test_edit_distance_and_matches(spark, odd, none):
    rng = random.Random(2)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 30))) for _ in range(2))
        assert decontamination.distance_within(pattern, text)[0] == edits(pattern, text)
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew a strange potion"
    changed = item.replace("brown", "brawn").replace("seven", "sevn").upper()
    items = spark.createDataFrame([(1, item), (2, None), (3, " "), (None, "another item of some length")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {changed}\n after"), (2, item[:50]), (3, None),
                                  (4, "now another  item of some length")], "doc_id long, text string")
    got = {r.doc_id: [(m.item_id, m.distance) for m in r.matches]
           for r in decontamination.with_matches(docs, items).collect()}
    assert got == {1: [(1, 2)], 2: [], 3: [], 4: [(None, 0)]}
    assert decontamination.with_matches(none, items).count() == 0
    assert decontamination.with_matches(odd, items.limit(0)).where("size(matches) > 0").count() == 0


@pytest.mark.parametrize("job, label", [(quality, "quality"), (toxicity, "toxic")])
def test_scores_of_held_out_documents(spark, odd, job, label):
    scores = {"quality": quality.quality_scores, "toxic": toxicity.toxicity_scores}[label]
    folder = sf_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r[label] == v] for v in (1, 0))
    assert np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad]) > 0.8
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for known in (labels, labels.limit(0)):
        model = job.fit(docs, known, F.lit(True))
        odd_scores = [r.out for r in job.with_score(odd, model, out="out").collect()]
        assert len(odd_scores) == len(ODD) and all(0 <= s <= 1 for s in odd_scores)


def test_toxicity_learns_from_3000_documents_a_class(spark):
    # Made-up documents: each has a word of its own, so the words learned tell how many were read.
    docs = spark.range(6400).select(F.col("id").alias("doc_id"), F.concat(F.lit("own"), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    assert len(toxicity.fit(docs, labels, F.lit(True)).ratios.words) == 6000


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, moves, doc = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 0, 0, 0, 1, 2, 2])
    got, _ = quality.marginals(scores, moves, doc)
    for d in range(3):
        own, total, good = scores[doc == d], 0.0, np.zeros((doc == d).sum())
        for bits in np.ndindex(*[2] * len(own)):
            w = exp(sum(s * b for s, b in zip(own, bits)) + sum(moves[a, b] for a, b in zip(bits, bits[1:])))
            total, good = total + w, good + w * np.array(bits)
        assert np.allclose(got[doc == d], good / total)


def test_lattice_sums_all_segmentations(spark, odd, none):
    pieces = {b" a": log(0.5), b" ab": log(0.2), b"b": log(0.3), b"bc": log(0.1), b"c": log(0.4), b" ": None}
    model = lattice.PieceModel(pieces, log(0.2), -1.0, 0, 0)
    ways = 0.5 * 0.3 * 0.4 + 0.2 * 0.4 + 0.5 * 0.1
    assert model.spelled(b"abc") == pytest.approx(log(ways * 0.2))
    rows = lattice.likelihoods(odd, odd, TOKENIZER, RANKS).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD)
    assert all(r.n_tokens == r.n_known and r.score < 0 for r in rows)
    assert lattice.likelihoods(none, odd, TOKENIZER, RANKS).count() == 0
    assert all(r.n_known == 0 for r in lattice.likelihoods(odd, none, TOKENIZER, RANKS).collect())


def test_document_likelihoods_add_up_over_words(spark, monkeypatch):
    # Made-up texts with words of very different frequency; few words a bucket, short runs, few frequent words.
    monkeypatch.setattr(lattice, "BUCKET_WORDS", 40)
    monkeypatch.setattr(lattice, "CHARACTERS", 300)
    monkeypatch.setattr(lattice, "FREQUENT", 20)
    rng = random.Random(12)
    texts = {i: " ".join(f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.randrange(40))) for i in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    train = docs.where("doc_id < 100")
    counts = lattice.word_counts(train)
    model, known = lattice.fit_pieces(counts, TOKENIZER, RANKS), {r.word.encode(): r.n for r in counts.collect()}
    common = lattice.frequent_words(counts)
    assert 0 < len(common) <= 20 and min(n for _, n in common) >= sorted(known.values())[-40]
    for r in lattice.likelihoods(docs, train, TOKENIZER, RANKS).collect():
        words = [*texts[r.doc_id].encode().split(), b""]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in known for w in words))
        assert r.score == pytest.approx(sum(model.log10(w, known.get(w, 0)) for w in words))
        assert r.base_score == pytest.approx(sum(np.log10((known.get(w, 0) + 1) / (sum(known.values()) + len(known) + 1))
                                                 for w in words))


def test_embedding_links(spark):
    # Made-up vectors: copies, a near copy, a far one, another label, and rows that link with nothing.
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [0.0, 1.0], 1), (5, [1.0, 0.0], 2),
            (6, None, 1), (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [1.0, None], 1), (10, [1.0, 0.0], None),
            (11, [1.0, 0.0], 1), (12, [], 1), (13, [1.0, 0.0, 0.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.embedding_links(frame).collect()}
    near = {1, 2, 3, 11}
    assert got == {i: (3, 1, i == 1) if i in near else (0, i, True) for i in range(1, 14)}
    assert embedding_links.embedding_links(frame.limit(0)).count() == 0


def test_main_text():
    page = """<html><head><title>x</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>
        <article><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Four<br></article>
        <div id="comments"><div>Nice!</div></div><footer>&copy;</footer><script>var t="</p>";</script></body></html>"""
    assert main_text.blocks(page) == (True, ["A & B", "One two three", "Four"])
    assert main_text.blocks(None) == (False, [])
    shared = "every page of this host ends with these same words"
    assert main_text.unique_runs([["Home", "first story", shared], ["Home", f"second tale {shared}"], []]) == [
        ["first story"], ["second tale"], []]
    assert main_text.unique_runs([["just five words in all"]]) == [["just five words in all"]]


@pytest.mark.parametrize("page,expected", [
    # An element around the article that is named after what else it holds, or ruled out itself.
    ("""<div class="layout has-sidebar"><div class=sidebar>Ads</div><article><p>Text</p></article></div>""", ["Text"]),
    ("""<div class="widget"><nav>Home</nav><article>Text<div class="share-box">Like</div></article></div>""", ["Text"]),
    # Teasers in a ruled-out element don't count beside an article outside it.
    ("""<article>Text</article><aside><article>Read more</article></aside>""", ["Text"]),
    # End tags left out.
    ("""<article><p class="notice">Old page<p>One<ul><li class="menu-item">Home<li>Two</ul>Three</article>""", ["One", "Two", "Three"]),
    ("""<article><table><tr><td class=ad>Buy<td>1<tr><td>2</table><dl><dt class=ad>x<dd>y</dl></article>""", ["1", "2", "y"]),
    ("""<article><ul><li>a<ul><li class=ad>b</ul>c<li>d</ul></article>""", ["a", "c", "d"]),
    # Headings, tables and captions of the article itself.
    ("""<header>Site</header><article><header><h1>Title</h1></header><figure><table><tr><td>7</table><figcaption>Seven</figcaption>
        </figure></article><figure>Logo</figure>""", ["Title", "7", "Seven"]),
    # An advert within a paragraph, closed or not.
    ("""<article><p>One <span class="ad">buy <span>now</span></span>two<p>Three <i class=ad>buy</p><p>Four</article>""",
     ["One two", "Three", "Four"]),
    ("""<article>One <span class="ad"><div>buy</div> now<br></span>two<p>Three <i class=ad>buy<p>Four</article>""",
     ["One two", "Three", "Four"]),
    ("""</div></p><main>Text</div> goes on</main></article>after""", ["Text", "goes on"]),
])
def test_article_survives_markup(page, expected):
    assert main_text.blocks(page) == (True, expected)


def test_pages_without_marked_article(spark):
    rows = [(i, f"http://h.example/{i}", f"<p>Home sweet home</p><p>Story number {i}</p>") for i in range(3)]
    pages = spark.createDataFrame([*rows, (9, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.main_texts(pages).collect()} == {
        0: "Story number 0", 1: "Story number 1", 2: "Story number 2", 9: ""}


def test_large_host_is_cleaned_like_a_small_one(spark, monkeypatch):
    # Made-up pages: each shares a block with one other page, and a stretch within longer text with another.
    rows = [(i, f"http://h.example/{i}", f"<p>Pair {i // 2}</p><p>Story {i} " + " ".join(f"w{i % 20}-{k}" for k in range(9))
             + f" {i} end</p>") for i in range(40)]
    pages = spark.createDataFrame([*rows, (99, "http://small.example/", "<p>Pair 1</p>")],
                                  "page_id long, url string, html string")
    monkeypatch.setattr(main_text, "TOGETHER", 4)
    assert {r.page_id: r.text for r in main_text.main_texts(pages).collect()} == {
        **{i: f"Story {i} {i} end" for i in range(40)}, 99: "Pair 1"}


def test_quoted_conversation(spark):
    # Made-up mail: a chain whose third message trims its quote, a reply to a lost message, and odd rows.
    rows = [(1, "Shall we meet?\nAt noon?"), (2, "Yes.\n\nOn Monday A wrote:\n> Shall we meet?\n> At noon?"),
            (3, "Fine, see you.\n> Yes.\n>> At noon?"), (4, "Who?\n> never seen"), (5, None), (5, ""), (None, "lost")]
    got = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in
           quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None, "Shall we meet?\nAt noon?"), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Fine, see you."),
                   4: (4, 0, None, "Who?"), 5: (5, 0, None, "")}


def test_replies_to_messages_without_text(spark):
    # Made-up mail: 3 says nothing and 4 answers it; 5 keeps only the second level, 6 only the third.
    rows = [(1, "Lunch?"), (2, "Where?\n> Lunch?"), (3, "> Where?\n>> Lunch?"), (4, "Hello?\n> \n>> Where?"),
            (5, "At mine.\n>\n>> Lunch?"), (6, "Too late.\n>\n>>\n>>> Where?")]
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in
           quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, None), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 1), 6: (1, 2)}


def test_trimmed_quotes_with_shared_lines(spark):
    # Made-up mail: greetings that many write, and a quote (6) that mixes in a line of another message.
    rows = [(1, "Hi all,\nThanks!"), (2, "Hi all,\nThe pump broke.\nIt leaks.\nThanks!"),
            (3, "Which?\n> Hi all,\n> The pump broke.\n> Thanks!"), (4, "Sent by phone"),
            (5, "Hi all,\nLunch at one.\nBring cake.\nThanks!"),
            (6, "Yes.\n> Hi all,\n> Bring cake.\n> Thanks!\n> Sent by phone"), (7, "Bring cake.")]
    got = {r.message_id: r.parent_id for r in
           quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 2, 4: None, 5: None, 6: 5, 7: None}


def test_parents_wrote_most_of_the_quote(spark):
    # Made-up mail: random lines, some far more common than others.
    rng = random.Random(5)
    lines = [{f"line {int(rng.paretovariate(0.6)) % 40}" for _ in range(rng.randint(1, 6))} for _ in range(300)]
    quoted = [{f"line {int(rng.paretovariate(0.6)) % 40}" for _ in range(rng.randint(0, 6))} for _ in range(300)]
    rows = [(i, "\n".join([*sorted(own), *(f"> {q}" for q in sorted(old))])) for i, (own, old) in enumerate(zip(lines, quoted))]
    for r in quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect():
        most = max((len(quoted[r.message_id] & own) for own in lines[:r.message_id]), default=0)
        assert (0 if r.parent_id is None else len(quoted[r.message_id] & lines[r.parent_id])) == most
