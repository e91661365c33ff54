"""Removal of lines that recur across documents, found through a tree of line templates.

Lines are parsed to a fixed depth: token count first, then the leading tokens, where a token that
holds a digit counts as a variable field. Below such a leaf, the lines whose tokens are the most
usual at their positions stand for templates, and every other line belongs to the one it shares most
tokens with, as long as these are enough of the line: it is the same text with other values filled
in. What a line has in common with its template does not depend on how many lines there are. A
template found in several documents is kept in the first of them and dropped from the rest. Lines
too short to tell text from values are compared by their exact words. In scripts written without
spaces every character is a token.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import groupby, pairwise
from operator import eq, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import column_texts, documents, key_bitmap, may_hold, row_key, stored

LEADING_TOKENS = 3
MIN_TOKENS = 5
SIMILARITY = 0.8
PART_LINES = 1000
FIELD = "<*>"
DIGIT = re.compile("[0-9]")
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
TOKEN = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
LINE = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()), ("line_no", pa.int32()), ("leaf", pa.int64()),
                  ("line", pa.int64()), ("content", pa.string())])


def parsed_lines(docs: DataFrame, leading: int, min_tokens: int, leaves: np.ndarray | None = None) -> DataFrame:
    """``row_key, doc_id, line_no, leaf, line`` of every line that is not blank; leaf and line are hashes.
    Lines of fewer than ``min_tokens`` tokens keep their digits and have no leaf.

    With a bitmap of ``leaves``, only lines that may belong to one of them are given, and ``content`` holds
    their tokens, single-spaced, with those that hold a digit replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(leaves)

    def parse(batches):
        wanted = shared.value
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), column_texts(batch)):
                for line_no, line in enumerate(text.split("\n")):
                    tokens = line.split() if line.isascii() else TOKEN.findall(line)
                    if not tokens:
                        continue
                    leaf = None
                    if len(tokens) >= min_tokens:
                        if DIGIT.search(line):
                            tokens = [FIELD if DIGIT.search(t) else t for t in tokens]
                        leaf = hashed(f"{len(tokens)} {' '.join(tokens[:leading])}")
                    elif wanted is not None:
                        continue
                    content = " ".join(tokens)
                    rows.append((key, doc_id, line_no, leaf, hashed(content), None if wanted is None else content))
            if rows:
                found = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), LINE.types)], schema=LINE)
                yield found if wanted is None else found.filter(pa.array(may_hold(wanted, found["leaf"].to_numpy())))

    keyed = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return keyed.mapInArrow(parse, "row_key long, doc_id long, line_no int, leaf long, line long, content string")


def hashed(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def leading_lines(leaf: list[tuple[int, list[str]]], leading: int, similarity: float) -> list[tuple[int, int]]:
    """``line, template`` for the lines of one leaf, given with their tokens; a template is named by the
    line that stands for it.

    Two lines that differ in at most d tokens have one of d + 1 sections in common, so only lines with
    an equal section are compared.
    """
    size = len(leaf[0][1])
    enough = math.ceil(similarity * size - 1e-9)
    start = leading if size - leading > size - enough else 0
    cuts = [start + (size - start) * k // (size - enough + 1) for k in range(size - enough + 2)]
    usual = [Counter(column) for column in zip(*(tokens for _, tokens in leaf))]
    ranked = sorted(leaf, key=lambda x: (-sum(n[t] for n, t in zip(usual, x[1])), x[0]))
    found, sections = [], defaultdict(list)
    for at, (line, tokens) in enumerate(ranked):
        keys = [(a, *tokens[a:b]) for a, b in pairwise(cuts)]
        near = {i for k in keys if k in sections for i in sections[k]}
        shared, best = max(((sum(map(eq, tokens, ranked[i][1])), -i) for i in near), default=(0, 0))
        if near and shared >= enough:
            found.append((line, ranked[-best][0]))
        else:
            found.append((line, line))
            for k in keys:
                sections[k].append(at)
    return found


def leaf_templates(members: DataFrame, leading: int, similarity: float) -> DataFrame:
    """``leaf, line, template`` of the distinct lines ``leaf, part, line, content``, each part by itself."""

    def work(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for (leaf, _), part in groupby(rows, itemgetter(0, 1)):
            part = [(line, content.split(" ")) for _, _, line, content in part]
            out += [(leaf, *pair) for pair in leading_lines(part, leading, similarity)]
            if len(out) >= 10_000:
                yield table(out)
                out = []
        if out:
            yield table(out)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["leaf", "line", "template"])

    dealt = members.select("leaf", "part", "line", "content").repartition("leaf", "part").sortWithinPartitions("leaf", "part")
    return dealt.mapInArrow(work, "leaf long, line long, template long")


def line_templates(lines: DataFrame, contents_of: Callable[[np.ndarray], DataFrame], leading: int,
                   similarity: float) -> DataFrame:
    """``line, template`` for the distinct lines that share a leaf with another line; ``contents_of`` gives the
    contents of the lines in a bitmap of leaves.

    Large leaves are dealt into parts, whose templates are then matched with each other.
    """
    distinct = lines.where("leaf is not null").groupBy("leaf", "line").agg(F.count("line").alias("n"))
    parts = F.ceil(F.count("line") / PART_LINES).alias("parts")
    crowded = stored(distinct.groupBy("leaf").agg(F.count("line").alias("n"), parts).where("n > 1").drop("n"), "leaves")
    contents = contents_of(key_bitmap(crowded.select(F.col("leaf").alias("key"))))
    members = stored(contents.join(crowded, "leaf").groupBy("leaf", "line").agg(
        F.any_value("content").alias("content"), F.any_value("parts").alias("parts")), "leaf-lines")
    first = stored(leaf_templates(members.withColumn("part", F.expr("pmod(line, parts)")), leading, similarity), "part-templates")
    heads = first.where("line = template").select("leaf", "line")
    heads = members.where("parts > 1").join(heads, ["leaf", "line"], "left_semi").withColumn("part", F.lit(0))
    merged = leaf_templates(heads, leading, similarity).select(F.col("line").alias("template"), F.col("template").alias("whole"))
    return first.join(merged, "template", "left").select("line", F.coalesce("whole", "template").alias("template"))


def recurring_lines(docs: DataFrame, leading: int = LEADING_TOKENS, min_tokens: int = MIN_TOKENS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """``row_key, dropped`` with the numbers of the lines to drop, for documents that have any."""
    lines = stored(parsed_lines(docs, leading, min_tokens).drop("content"), "lines")
    contents_of = lambda leaves: parsed_lines(docs, leading, min_tokens, leaves).select("leaf", "line", "content")
    templates = stored(line_templates(lines, contents_of, leading, similarity), "line-templates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    seen = lines.groupBy("line").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    seen = stored(seen.join(templates, "line", "left").select(
        "line", "first", "last", F.coalesce("template", "line").alias("template")), "distinct-lines")
    spread = (seen.groupBy("template").agg(F.min("first").alias("home"), F.max("last").alias("last"))
              .where("home <> last").select("template", F.col("home.row_key").alias("home")))
    recurring = stored(seen.select("line", "template").join(spread, "template").select("line", "home"), "recurring-lines")
    found = lines.select("row_key", "line_no", "line").join(recurring, "line").where("row_key <> home")
    return found.groupBy("row_key").agg(F.collect_set("line_no").alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(dropped, i))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_recurring_lines(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with ``text`` freed of recurring lines and their count in ``n_dropped``, which replaces
    a column of that name.

    The first document's copy of each template stays, repeats inside it included. Lines of fewer than
    ``min_tokens`` tokens recur only with the same words and numbers. Blank lines stay, and so does a
    null or empty text. Rows that repeat exactly count as one document.
    """
    dropped = stored(recurring_lines(docs, **settings), "dropped-lines")
    packed = docs.select(row_key().alias("row_key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    text = without_lines(F.col("row.text"), F.col("dropped"))
    rest = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns
            if c != "n_dropped"]
    n_dropped = F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")
    hit = docs.sparkSession.sparkContext.broadcast(key_bitmap(dropped.select(F.col("row_key").alias("key"))))

    @F.pandas_udf("boolean")
    def may_lose_lines(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(hit.value, keys.to_numpy()))

    # texts that keep all their lines need not be shuffled
    untouched = packed.where(~may_lose_lines("row_key")).withColumn("dropped", F.lit(None).cast("array<int>"))
    rows = packed.where(may_lose_lines("row_key")).join(dropped, "row_key", "left").unionByName(untouched)
    return rows.select(*rest, n_dropped.alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that stay and the number of those dropped."""
    return drop_recurring_lines(documents(spark, data_dir).select("doc_id", "text"))
