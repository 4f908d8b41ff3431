"""Conversations rebuilt from messages that quote each other.

A reply marks quoted lines with ``>``, once more for every level. The lines of
each level are normalised and hashed: what a reply quotes at its first level is
what its parent wrote itself, and what it quotes at the second is what the
parent quoted. A reply is joined to the earliest message that agrees on both;
failing that, to the one that wrote most of the passages quoted at the lowest
level, which finds the parent of a trimmed quote, and a grandparent where the
parent is missing. A parent without words of its own leaves a blank first level
and is known by what it quoted. Only earlier messages (by id) can be quoted.

Parents lead to the first message of the conversation by pointer doubling, so a
conversation of n turns takes log n rounds. Quotes are then left out of the text.

Nulls count as empty texts. A message that quotes nothing known starts a
conversation. Messages that say the same are told apart by what they quote; of
full copies the earliest is the original. Rows without an id are left out, and
of rows with one id the smallest text stays.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.corpus import saved

MARKS = re.compile(r"^\s{0,3}((?:>\s?)+)")
INTRODUCTION = re.compile(r"^(?:on|am|le|el) .{0,200}(?:wrote|schrieb|a écrit|escribió)[^\n]{0,80}:$", re.I)
FIELDS = ("struct<own: string, wrote: bigint, quotes: bigint, lines: array<bigint>, "
          "passages: array<struct<level: int, line: bigint>>>")


def levels(text: str | None) -> list[tuple[int, str]]:
    """(quote level, line without marks) of every line; the line that introduces a quote is left out."""
    found: list[tuple[int, str]] = []
    for line in (text or "").split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        if level and found and INTRODUCTION.match(found[-1][1].strip()):
            found.pop()
        found.append((level, line[marks.end():] if marks else line))
    return found


def _key(lines: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(lines).encode("utf-8", "surrogatepass"), digest_size=8).digest(),
                          "little", signed=True)


def parse(text: str | None) -> dict:
    """A message's own text, and the keys by which quotes find their originals."""
    split = levels(text)
    at: dict[int, list[str]] = {0: [], 1: [], 2: []}
    for level, line in split:
        if plain := " ".join(line.lower().split()):
            at.setdefault(level, []).append(plain)
    return {"own": "\n".join(line for level, line in split if not level).strip(),
            "wrote": _key([*at[0], "", *at[1]]) if at[0] or at[1] else None,
            "quotes": _key([*at[1], "", *at[2]]) if at[1] or at[2] else None,
            "lines": sorted({_key([line]) for line in at[0]}),
            "passages": [{"level": level, "line": _key([line])} for level in sorted(at) if level for line in at[level]]}


def conversations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """Per message: message_id, conversation_id (its first message), turn (replies since then), parent_id and text."""
    kind = pa.struct([("own", pa.string()), ("wrote", pa.int64()), ("quotes", pa.int64()), ("lines", pa.list_(pa.int64())),
                      ("passages", pa.list_(pa.struct([("level", pa.int32()), ("line", pa.int64())])))])

    @F.arrow_udf(FIELDS)
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([parse(t.as_py()) for t in texts], kind)

    rows = (messages.where(F.col(message_id).isNotNull()).groupBy(F.col(message_id).cast("long").alias("id"))
            .agg(F.coalesce(F.min(text), F.lit("")).alias("text")))
    parsed = saved(rows.select("id", read("text").alias("p")).select("id", "p.*"))
    originals = parsed.where("wrote IS NOT NULL").groupBy(F.col("wrote").alias("quotes")).agg(F.min("id").alias("whole"))
    quoting = parsed.where("quotes IS NOT NULL").select("id", "quotes", "passages")
    whole = (quoting.join(originals, "quotes", "left").select("id", F.expr("IF(whole < id, whole, NULL)").alias("whole"), "passages")
             .unionAll(parsed.where("quotes IS NULL AND size(passages) > 0").select("id", F.lit(None).cast("long"), "passages")))
    partly = _writers_of_most(whole.where("whole IS NULL").select("id", F.explode("passages").alias("q")).select("id", "q.*"),
                              parsed)
    parents = saved(parsed.select("id").join(whole.select("id", "whole"), "id", "left").join(partly, "id", "left")
                    .select("id", F.coalesce("whole", "partly").alias("parent")))
    firsts = _firsts(parents)
    return (parsed.select("id", "own").join(parents, "id").join(firsts, "id")
            .select(F.col("id").alias("message_id"), F.col("up").alias("conversation_id"), F.col("hops").alias("turn"),
                    F.col("parent").alias("parent_id"), F.col("own").alias("text")))


def _writers_of_most(quoted: DataFrame, messages: DataFrame) -> DataFrame:
    """(id, partly): the earlier message that wrote most of the lines quoted at the lowest level known.

    Writers of a quote's rarest line are compared first. Whoever didn't write it
    can only have written more if none of them wrote all, and is then found by
    the next lines. Equal sets of lines are looked up once, which keeps greetings
    that everybody writes and quotes from pairing all messages. Of equals, the
    writer of a rarer line is taken, then the earliest.
    """
    written = messages.select(F.col("id").alias("writer"), F.explode("lines").alias("line"))
    known = written.groupBy("line").agg(F.count(F.lit(1)).alias("writers"))
    asked = saved(quoted.distinct().join(known, "line").groupBy("id", "level")
                  .agg(F.sort_array(F.collect_list(F.struct("writers", "line")))["line"].alias("lines"))
                  .withColumn("skipped", F.lit(0)))

    def compared(asked: DataFrame) -> DataFrame:
        answers = (asked.select("lines").distinct().withColumn("line", F.col("lines")[0]).join(written, "line")
                   .join(messages.select(F.col("id").alias("writer"), F.col("lines").alias("wrote")), "writer")
                   .groupBy("lines", F.size(F.array_intersect("lines", "wrote")).alias("n")).agg(F.min("writer").alias("writer")))
        return asked.join(answers, "lines").where("writer < id").select("id", "level", "skipped", "n", "writer")

    first = saved(compared(asked))
    rest = (asked.drop("skipped").join(first.groupBy("id", "level").agg(F.max("n").alias("n")), ["id", "level"], "left")
            .withColumn("last", F.size("lines") - F.coalesce("n", F.lit(0)) - 1).where("last > 0")
            .withColumn("skipped", F.explode(F.sequence(F.lit(1), "last")))
            .select("id", "level", F.expr("slice(lines, skipped + 1, size(lines))").alias("lines"), "skipped"))
    return (first.unionAll(compared(rest)).groupBy("id")
            .agg(F.min(F.struct("level", -F.col("n"), "skipped", "writer"))["writer"].alias("partly")))


def _firsts(parents: DataFrame) -> DataFrame:
    """(id, up, hops): every message's first ancestor and the steps to it.

    Each round doubles the steps taken, and only messages not yet at their first ancestor take part.
    """
    state = parents.select("id", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("long").alias("hops"),
                           F.col("parent").isNotNull().alias("open"))
    while True:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("hops").alias("more"))
        moved = state.where("open").join(above, "up").select(
            "id", F.col("top").alias("up"), (F.col("hops") + F.col("more")).alias("hops"), (F.col("more") > 0).alias("open"))
        state = saved(state.where("NOT open").unionAll(moved))
        if state.where("open").isEmpty():
            return state.drop("open")
