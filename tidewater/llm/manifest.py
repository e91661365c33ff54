"""Merkle manifest of a table: digests that prove which rows it held.

Every row is a leaf. The leaves of a group, in order, are hashed run by run until one digest is left, its
subroot; the subroots of all groups, in the order of the groups, are hashed the same way into the root. A
row's proof holds the digests that its own one is hashed with on the way up, so anyone who has the root can
check the row without reading the table.

A level of a tree is a table ``tree, slot, digest``. It is joined with itself on the slots of the siblings,
which follow from a node's own slot, and the node in slot zero of each run emits the parent. The levels are
small next to the rows (a digest a node) and each is written once, so a lost executor costs one level at
most. On the way back down, every node extends its parent's proof by its own siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import documents, stored

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def digest_of(*columns: Column) -> Column:
    """SHA-256, as lower-case hex text, of the given values: each as its length in bytes, a colon and its
    text, or ``-`` for null, so that no two different rows are written alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def slotted(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``slot``, the zero-based place within its ``tree`` by ``place`` and digest.

    One global sort deals a large tree over many tasks; slots follow from the tasks' row counts.
    """
    mid = F.monotonically_increasing_id()
    ordered = leaves.orderBy("tree", F.col("place").asc_nulls_first(), "digest")
    dealt = stored(ordered.withColumns({"task": F.shiftright(mid, LOCAL_BITS),
                                        "line": mid.bitwiseAND(F.lit(2**LOCAL_BITS - 1))}), "manifest-leaves")
    counts = dealt.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (dealt.join(shifts, ["tree", "task"]).withColumn("slot", F.col("line") + F.col("shift"))
            .drop("task", "line", "shift"))


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the joined digests of the run's other nodes: those ``before`` and ``after`` their own."""
    rows, slot = nodes, F.col("slot")
    for shift in range(1, arity):
        there = slot.bitwiseXOR(F.lit(1)) if arity == 2 else slot - slot % arity + (slot + shift) % arity
        others = nodes.select(F.col("tree").alias("other_tree"), F.col("slot").alias("other_slot"),
                              F.struct("slot", "digest").alias(f"sibling_{shift}"))
        rows = rows.withColumn("there", there).join(
            others, (F.col("tree") == F.col("other_tree")) & (F.col("there") == F.col("other_slot")), "left"
        ).drop("there", "other_tree", "other_slot")
    names = [f"sibling_{shift}" for shift in range(1, arity)]
    siblings = F.array_sort(F.array_compact(F.array(*names)))
    text = lambda wanted: F.array_join(F.transform(F.filter(siblings, wanted), lambda x: x.digest), "")
    return rows.withColumns({"before": text(lambda x: x.slot < slot), "after": text(lambda x: x.slot > slot)}).drop(*names)


def is_top(level: DataFrame) -> Column:
    """True for the last node of a tree: the first slot without any sibling."""
    return (level.slot == 0) & (level.after == "")


def hashed_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of all trees, leaves first; a tree whose single node is left takes no further part."""
    last = leaves.agg(F.max("slot")).first()[0]
    levels = [stored(with_siblings(leaves, arity), "manifest-level")]
    while last:
        below, last = levels[-1], last // arity
        first = below.where((F.col("slot") % arity == 0) & ~is_top(below))
        parents = first.select("tree", F.expr(f"slot div {arity}").alias("slot"),
                               F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        levels.append(stored(with_siblings(parents, arity), "manifest-level"))
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, level, digest`` of the node that is left of each tree."""
    found = [level.where(is_top(level)).select("tree", F.lit(n).alias("level"), "digest") for n, level in enumerate(levels)]
    while len(found) > 1:
        found = [a.union(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) // 2 * 2:]
    return found[0]


def proven(levels: list[DataFrame], ends: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``subroot`` and ``proof``; ``ends`` (``tree, level, subroot, proof``) says how each tree goes on."""
    above = None
    for n in reversed(range(len(levels))):
        start = ends.where(F.col("level") == n).select("tree", F.lit(0).cast("long").alias("up"), "subroot",
                                                       F.col("proof").alias("rest"), F.lit(True).alias("ended"))
        parents = start if above is None else above.union(start)
        step = F.array(F.struct("before", "after"))
        rows = levels[n].withColumn("up", F.expr(f"slot div {arity}")).join(parents, ["tree", "up"]).withColumn(
            "proof", F.when(F.col("ended"), F.col("rest")).otherwise(F.concat(step, "rest")))
        above = rows.select("tree", F.col("slot").alias("up"), "subroot", F.col("proof").alias("rest"), F.lit(False).alias("ended"))
    return rows


def merkle_manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, carried: Column, arity: int = 2) -> DataFrame:
    """``carried, leaf, subroot, root, proof`` of every row of ``rows``.

    ``leaf`` is the digest of a row, ``group`` and ``order`` (text and number) give its place, ``carried`` is
    kept with it. ``proof`` lists, from the leaf upwards, the digests ``before`` and ``after`` one's own.

    Rows without a group form one of their own, which comes first; rows without ``order`` come first in
    their group. Rows that tie are ordered by digest, and repeated rows are leaves of their own. An empty
    table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), order.alias("place"), leaf.alias("digest"), carried.alias("carried")),
                    "manifest-rows")
    levels = hashed_levels(slotted(leaves), arity)
    subroots = tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", "level")
    upper = hashed_levels(slotted(subroots), arity)
    root = tops(upper).first()
    end = F.array().cast("array<struct<before:string,after:string>>")
    upper_ends = tops(upper).select("tree", "level", F.col("digest").alias("subroot"), end.alias("proof"))
    ends = proven([upper[0].withColumnRenamed("level", "height"), *upper[1:]], upper_ends, arity).select(
        F.col("place").alias("tree"), F.col("height").alias("level"), F.col("digest").alias("subroot"), "proof")
    return proven(levels, stored(ends, "manifest-subroots"), arity).select(
        "carried", F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "proof")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step.before, own, step.after), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, and a check of it after some documents were altered.

    Where 7 divides the CRC-32 of the id, the length of the document is changed by one; ``folded_root`` is
    the root that follows from the row as it then stands, and ``verified`` says if it is the manifest's.
    """
    docs = documents(spark, data_dir)
    leaf = lambda n_chars: digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    length = F.col("n_chars").cast("long")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf(length + 1))
    rows = merkle_manifest(docs, F.col("lang"), F.col("doc_id"), leaf(length), F.struct("doc_id", altered.alias("altered")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return rows.select("carried.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       folded(F.coalesce("carried.altered", "leaf"), "proof").alias("folded_root"),
                       ).withColumn("verified", F.col("folded_root") == F.col("root"))
