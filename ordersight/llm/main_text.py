"""The main text of web pages, by markup and by what pages of a host repeat.

Markup comes first: scripts, styles, menus, headers, footers, sidebars, forms,
adverts, notices and reader comments are left out, and where a page marks its
article, the article is the text. On other pages, boilerplate is what several
pages of a host have in common: their token streams are joined into one, a
suffix array sorted to the depth of a repeat worth removing brings equal
stretches together, and stretches found on distinct pages are cut, so that only
runs unique to a page remain.

A large host is worked on in parts of bounded size. What pages of different
parts have in common is found first, by hashes of all stretches and blocks, so
the size of a host makes no difference to what is cut. White space within a block
becomes one space, blocks are joined by line feeds. Pages without html, or with
nothing but boilerplate, have an empty text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import corpus

REPEAT = 8      # tokens in the shortest stretch that counts as repeated
TOGETHER = 500  # pages of a host looked at together, about

RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title|head)\b.*?(?:</\1\s*>|\Z)",
                 re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""")
# Elements that never hold main text, those that do so only outside an article, and inline elements, which don't end a block.
SKIPPED = frozenset("nav footer aside form button select dialog menu".split())
SKIPPED_OUTSIDE = frozenset("header figure".split())
INLINE = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr img""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag may be left out, with the tags that then end them; ends are sought no further than the last column.
OPTIONAL_END = {
    "p": ("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header
             hr main menu nav ol p pre section table ul""", ""),
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option optgroup", "select"),
    "td": ("td th tr tbody tfoot", "table"), "th": ("td th tr tbody tfoot", "table"), "tr": ("tr tbody tfoot", "table"),
    "thead": ("tbody tfoot", "table"), "tbody": ("tbody tfoot", "table")}
ENDED_BY: dict[str, list[str]] = {}
for _name, (_starts, _) in OPTIONAL_END.items():
    for _start in _starts.split():
        ENDED_BY.setdefault(_start, []).append(_name)
WITHIN = {name: frozenset(bounds.split()) for name, (_, bounds) in OPTIONAL_END.items()}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Names that mark boilerplate, alone or with more words after them: "menu" and "menu-item", but not "has-menu".
MARKED = re.compile(r"""(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer
    |footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*
    |subscribe|widget)(?![a-z])""", re.I | re.X)


def _is_marked(attributes: str) -> bool:
    return any(MARKED.match(name) for value in NAMES.findall(attributes) for name in "".join(value).split())


def blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks of text: the article's, or else all that markup leaves.

    An element that markup rules out counts nevertheless if all of the page's article lies in it.
    """
    html = RAW.sub(" ", html or "")
    found: list[tuple[bool, frozenset, str]] = []   # in an article, elements around it that are ruled out, text
    text: list[str] = []
    elements: list[tuple[str, bool]] = []           # open ones, and whether each is ruled out
    around: frozenset = frozenset()                 # ruled-out elements that are open, by their depth and place
    around_article: set = set()
    outer: list[frozenset] = []                     # ``around`` outside each open element
    articles = at = 0
    hidden = ""                                     # an inline element that is ruled out
    hidden_depth = hidden_blocks = 0                # open elements of its name, and blocks within it

    def finish() -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            found.append((articles > 0, around, block))
        text.clear()

    def close(depth: int) -> None:
        nonlocal around, articles
        around = outer[depth]
        articles -= sum(name in ("article", "main") for name, _ in elements[depth:])
        del elements[depth:], outer[depth:]

    def innermost(names, bounds=frozenset()) -> int | None:
        for depth in range(len(elements) - 1, -1, -1):
            if elements[depth][0] in names:
                return depth
            if elements[depth][0] in bounds:
                return None
        return None

    for tag in TAG.finditer(html):
        if not hidden:
            text.append(html[at:tag.start()])
        at = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name in INLINE:
            if name == hidden:
                hidden_depth += -1 if closing else 1
                hidden = hidden if hidden_depth else ""
            elif not hidden and not closing and name not in EMPTY and tag[3] and _is_marked(tag[3]):
                hidden, hidden_depth, hidden_blocks = name, 1, 0
            continue
        ended = [] if closing else [depth for each in ENDED_BY.get(name, ())
                                    if (depth := innermost((each,), WITHIN[each])) is not None]
        if hidden and not ended and (not closing or hidden_blocks):
            hidden_blocks += 0 if name in EMPTY else -1 if closing else 1
            continue
        hidden = ""   # it can't outlast the block around it
        finish()
        if ended:
            close(min(ended))
        if name in EMPTY:
            continue
        if closing:
            depth = innermost((name,))
            if depth is not None:
                close(depth)
            continue
        ruled_out = name not in ("html", "body") and (
            name in SKIPPED or not articles and name in SKIPPED_OUTSIDE or bool(tag[3]) and _is_marked(tag[3]))
        elements.append((name, ruled_out))
        outer.append(around)
        if ruled_out:
            around |= {at}
        if name in ("article", "main"):
            articles += 1
            around_article |= around
    if not hidden:
        text.append(html[at:])
    finish()
    for spared in (set(), around_article):
        own = [block for inside, ruling, block in found if inside and ruling <= spared]
        if own:
            return True, own
    return False, [block for _, ruling, block in found if not ruling]


@lru_cache(1 << 18)
def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little")


def _stretch_keys(tokens: np.ndarray) -> np.ndarray:
    """A key for the REPEAT tokens from each place on, made of the tokens' keys."""
    count = max(0, len(tokens) - REPEAT + 1)
    keys = np.zeros(count, dtype=np.uint64)
    for i in range(REPEAT):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + tokens[i:i + count]
    return keys.view(np.int64)


def _block_keys(page: list[str]) -> np.ndarray:
    return np.array([_key(f"{block}\n") for block in page], dtype=np.uint64).view(np.int64)


def keys(page: list[str]) -> np.ndarray:
    """The distinct keys of a page's stretches and blocks."""
    tokens = np.array([_key(w) for block in page for w in block.split()], dtype=np.uint64)
    return np.unique(np.concatenate([_stretch_keys(tokens), _block_keys(page)]))


def unique_runs(pages: list[list[str]], elsewhere: np.ndarray | None = None) -> list[list[str]]:
    """The blocks of each page without what other pages repeat: stretches of REPEAT tokens or more, or short blocks.

    ``elsewhere`` has the keys of what pages not given here repeat.
    """
    words = [[block.split() for block in page] for page in pages]
    sizes = np.array([len(b) for page in words for b in page], dtype=np.int64)
    page_of = np.repeat(np.arange(len(pages)), [len(page) for page in words])
    names: dict[str, int] = {}
    stream = np.array([names.setdefault(w, len(names)) for page in words for b in page for w in b], dtype=np.int64)
    page = np.repeat(page_of, sizes)
    # Ranks of the suffixes by their first tokens; each doubling of the depth is one sort.
    rank, depth = stream, 1
    while depth < REPEAT:
        step = min(depth, REPEAT - depth)
        later = np.full(len(rank), -1, dtype=np.int64)
        later[:-step or None] = rank[step:]
        rank = np.unique(rank * (len(stream) + len(names) + 1) + later, return_inverse=True)[1]
        depth += step
    inside = np.zeros(len(stream), dtype=bool)
    last = max(0, len(stream) - REPEAT + 1)
    inside[:last] = page[:last] == page[REPEAT - 1:]
    starts = np.flatnonzero(inside)
    order = starts[np.lexsort((page[starts], rank[starts]))]
    covered = np.zeros(len(stream) + 1, dtype=np.int64)
    if len(order):
        groups = np.cumsum(np.concatenate([[True], rank[order][1:] != rank[order][:-1]])) - 1
        firsts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        lasts = np.append(firsts[1:], len(order)) - 1
        shared = (page[order[firsts]] != page[order[lasts]])[groups]
        np.add.at(covered, order[shared], 1)
        np.add.at(covered, np.minimum(order[shared] + REPEAT, len(stream)), -1)
    seen: dict[str, set[int]] = {}
    for number, own in enumerate(pages):
        for block in own:
            seen.setdefault(block, set()).add(number)
    if elsewhere is not None and len(elsewhere):
        tokens = np.array([_key(w) for w in names], dtype=np.uint64)[stream]
        found = starts[np.isin(_stretch_keys(tokens)[starts], elsewhere)]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + REPEAT, -1)
        for block, known in zip(seen, np.isin(_block_keys(list(seen)), elsewhere)):
            if known:
                seen[block].add(-1)
    covered = np.cumsum(covered)[:-1] > 0
    result, at = [], 0
    for own, split in zip(pages, words):
        kept = []
        for block, tokens in zip(own, split):
            hidden = covered[at:at + len(tokens)]
            at += len(tokens)
            left = [] if len(seen[block]) > 1 else [w for w, gone in zip(tokens, hidden) if not gone]
            if left:
                kept.append(" ".join(left))
        result.append(kept)
    return result


def _clean_part(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
    runs = unique_runs(table.column("blocks").to_pylist(), elsewhere.column("key").to_numpy())
    texts = ["\n".join(page) for page in runs]
    return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    kind = pa.struct([("marked", pa.bool_()), ("blocks", pa.list_(pa.string()))])

    @F.arrow_udf("struct<marked: boolean, blocks: array<string>>")
    def split(html: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("marked", "blocks"), blocks(h.as_py()))) for h in html], kind)

    @F.arrow_udf("array<bigint>")
    def page_keys(found: pa.Array) -> pa.Array:
        return pa.array([keys(page) for page in found.to_pylist()], pa.list_(pa.int64()))

    parsed = corpus.saved(pages.select(F.col("page_id").cast("long"), "url", split("html").alias("p"))
                          .select("page_id", "url", "p.*"))
    clear = F.col("marked") | (F.size("blocks") == 0)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#:]*)", 1)), F.lit(""))
    open_pages = parsed.where(~clear).withColumn("host", host)
    shares = open_pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).alias("parts"))
    placed = open_pages.join(shares, "host").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), "parts"))
    elsewhere = (placed.where("parts > 1").select("host", "part", F.explode(page_keys("blocks")).alias("key"))
                 .groupBy("host", "key").agg(F.collect_set("part").alias("among")).where(F.size("among") > 1)
                 .select(F.col("host").alias("site"), F.explode("among").alias("area"), "key"))
    cleaned = (placed.select("host", "part", "page_id", "url", "blocks").groupBy("host", "part")
               .cogroup(elsewhere.groupBy("site", "area"))
               .applyInArrow(_clean_part, "page_id long, url string, text string"))
    return (parsed.where(clear).select("page_id", "url", F.array_join("blocks", "\n").alias("text")).unionAll(cleaned)
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(corpus.read(spark, data_dir, "pages"))
