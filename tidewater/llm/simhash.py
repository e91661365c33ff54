"""SimHash near-duplicate groups through an index of positional bytes.

A 64-bit fingerprint is eight bytes. Two fingerprints that differ in at most ``max_bits`` bits
agree in at least ``8 - max_bits`` byte positions, so every such pair shares one of a small
family of byte combinations (20 triples for 4 bits). The index lists fingerprints under these
combinations. Within a list, the bytes that a pair shares position by position are tallied;
pairs that reach the guaranteed minimum are verified by their differing bits.

Only distinct fingerprints enter the index, and each list yields a spanning forest of its links
rather than all of them, so large groups of copies cost neither rows nor shuffles. Lists longer
than ``list_rows`` are compared block against block in several tasks, with the same result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import column_texts, documents, one_row_each, row_key, stored
from tidewater.operators.graph import link_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LIST_ROWS = 4096


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over its word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words than a shingle
    counts as one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    total, n = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, n, 1 << 15):  # bounds the memory of a very long text
        to = min(n, at + (1 << 15))
        spans = zip(starts[at:to].tolist(), ends[at + k - 1:to + k - 1].tolist())
        packed = b"".join([digest(line[s:e], HASH_SEED) for s, e in spans])
        total += np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row_key, fp`` (the fingerprint as a signed long) for every row of ``docs``."""

    def work(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in column_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                                             names=["doc_id", "row_key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    return rows.mapInArrow(work, "doc_id long, row_key long, fp long")


def byte_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two fingerprints within ``max_bits`` agree on."""
    shared = 8 - max_bits
    size = max(1, shared - 1)
    if size == 3:  # the smallest family of triples known to meet every four of eight positions
        groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
        return [s for s in combinations(range(8), 3)
                if any(set(s) <= set(g) or len(set(s) & set(g)) == 2 and set(s) & set(groups[(i + 1) % 3])
                       for i, g in enumerate(groups))]
    left, chosen = set(combinations(range(8), shared)), []
    while left:
        best = max(combinations(range(8), size), key=lambda s: sum(set(s) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def list_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links within one list of fingerprints."""
    parts, out = np.arange(len(fps)), []
    octets = fps.view(np.uint8).reshape(-1, 8)
    for i in range(len(fps) - 1):
        rest = np.flatnonzero(parts[i + 1:] != parts[i]) + i + 1
        rest = rest[(octets[rest] == octets[i]).sum(1) >= 8 - max_bits]
        rest = rest[np.bitwise_count(fps[rest] ^ fps[i]) <= max_bits]
        if len(rest):
            _, first = np.unique(parts[rest], return_index=True)
            out += [(i, int(j)) for j in rest[first]]
            parts[np.isin(parts, parts[rest])] = parts[i]
    return out


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints ``fp`` that connect exactly those within
    ``max_bits`` of each other, directly or through others."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    masks = [sum(0xFF << 8 * p for p in s) for s in byte_sets(max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    postings = distinct.select("fp", F.explode(keys).alias("key"))
    sizes = postings.groupBy("key").agg(F.count("fp").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / list_rows).cast("int")
    own = F.pmod(F.hash("fp"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = (postings.join(sizes, "key").withColumn("blocks", blocks)
             .select("fp", F.explode(cells).alias("cell"), "key")
             .select("fp", F.xxhash64("key", "cell").alias("key")))

    def work(batches):
        key = fps = np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate((key, batch.column(0).to_numpy()))
            fps = np.concatenate((fps, batch.column(1).to_numpy()))
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last list may go on
            yield links_of(key[:last], fps[:last])
            key, fps = key[last:], fps[last:]
        yield links_of(key, fps)

    def links_of(key, fps):
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)]))
        length = np.diff(cuts)
        pairs = cuts[:-1][length == 2]
        near = np.bitwise_count((fps[pairs] ^ fps[pairs + 1]).view(np.uint64)) <= max_bits if len(pairs) else []
        a, b = [fps[pairs][near]], [fps[pairs + 1][near]] if len(pairs) else [fps[:0]]
        for at, n in zip(cuts[:-1][length > 2], length[length > 2]):
            some = np.ascontiguousarray(fps[at:at + n])
            for i, j in list_links(some.view(np.uint64), max_bits):
                a.append(some[i:i + 1])
                b.append(some[j:j + 1])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return (dealt.repartition("key").sortWithinPartitions("key").select("key", "fp")
            .mapInArrow(work, "a long, b long"))


def linked_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``marked`` (``doc_id, row_key, fp``, written down) with the ``component_id`` of each fingerprint."""
    smallest = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    parts = link_components(marked.sparkSession, fingerprint_links(smallest.select("fp"), max_bits))
    placed = smallest.join(parts.withColumnRenamed("node", "fp"), "fp", "left")
    placed = placed.select("fp", "least_id", F.coalesce("component", "fp").alias("part"))
    lowest = placed.groupBy("part").agg(F.min("least_id").alias("component_id"))
    names = stored(placed.join(lowest, "part").select("fp", "component_id"), "fingerprint-components")
    return marked.join(names, "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, row_key, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component is
    the smallest doc_id that can be reached. Null and empty texts have fingerprint 0 and are linked
    like any other. Repeated rows give repeated results. A row without doc_id keeps a null id and
    still takes part; a component of such rows alone has a null component_id.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return linked_groups(marked, max_bits).select("doc_id", "row_key", digits.alias("fingerprint"), "component_id")


def first_of_groups(groups: DataFrame) -> DataFrame:
    """``doc_id, row_key`` of the row that stays of each group."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    by = [F.coalesce("component_id", F.lit(0)), F.when(F.col("component_id").isNull(), F.col("fp"))]
    return groups.groupBy(*by).agg(first.alias("kept")).select("kept.doc_id", "kept.row_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         originals: DataFrame | None = None) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: the one with the smallest doc_id,
    a row without doc_id only where the group has no other. Columns stay as they are.

    Where earlier steps took text away, copies may have little left in common. With ``originals``
    (``doc_id, text``) those that remain are compared once more by the texts they had at first. Rows without
    an original are compared by what they hold; of originals that share a doc_id one counts.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    kept = stored(first_of_groups(linked_groups(marked, max_bits)), "kept-documents")
    if originals is not None:
        before = fingerprints(originals, shingle_words).groupBy("doc_id").agg(F.min("fp").alias("before"))
        own = marked.select("row_key", "fp").distinct()
        again = kept.join(own, "row_key").join(before, "doc_id", "left").select(
            "doc_id", "row_key", F.coalesce("before", "fp").alias("fp"))
        again = stored(again, "original-fingerprints")
        kept = stored(first_of_groups(linked_groups(again, max_bits)), "kept-originals")
    return one_row_each(docs, kept.select(F.col("row_key").alias("kept_key")))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicate_groups(documents(spark, data_dir)).drop("row_key")
