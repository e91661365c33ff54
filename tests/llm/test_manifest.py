"""The manifest against a plain tree over the same rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import frame
from tidewater.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests, arity):
    """The last digest, and for each leaf what stands before and after its own one on the way up."""
    steps, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + arity, len(digests))) for i in range(0, len(digests), arity)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    steps[leaf].append(("".join(digests[j] for j in run if j < k), "".join(digests[j] for j in run if j > k)))
        digests, members = [sha("".join(digests[k] for k in run)) for run in runs], [sum((members[k] for k in run), []) for run in runs]
    return digests[0], steps


@pytest.mark.parametrize("arity", [2, 3])
def test_equals_plain_tree(spark, arity):
    groups = {None: 1, "": 2, "a": 13, "z": 4, "é": 7}
    rows = [(i, g) for g, n in groups.items() for i in range(n)]
    table = spark.createDataFrame(rows, "place long, tree string").repartition(5)
    leaf = manifest.digest_of(F.col("place"), F.col("tree"))
    got = {(r.carried.tree, r.carried.place): r for r in manifest.merkle_manifest(
        table, F.col("tree"), F.col("place"), leaf, F.struct("tree", "place"), arity).collect()}
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {g: [sha(text(i) + text(g)) for i in range(n)] for g, n in groups.items()}
    trees = {g: plain_tree(leaves[g], arity) for g in groups}
    root, upper = plain_tree([trees[g][0] for g in groups], arity)
    assert len(got) == len(rows)
    for place, group in enumerate(groups):
        for i, own in enumerate(leaves[group]):
            row = got[group, i]
            assert (row.leaf, row.subroot, row.root) == (own, trees[group][0], root)
            assert [(s.before, s.after) for s in row.proof] == trees[group][1][i] + upper[place]


def test_changed_rows_do_not_verify(spark, odd_documents, no_documents):
    leaf = manifest.digest_of(F.col("doc_id"), F.col("text"))
    proofs = manifest.merkle_manifest(odd_documents, F.col("lang"), F.col("doc_id"), leaf, F.col("doc_id"))
    rows = proofs.select("leaf", "root", manifest.folded("leaf", "proof").alias("folded"),
                         manifest.folded(F.sha2("leaf", 256), "proof").alias("changed")).collect()
    assert len(rows) == odd_documents.count()  # repeated rows are leaves of their own
    assert all(r.folded == r.root != r.changed for r in rows)
    assert manifest.merkle_manifest(no_documents, F.col("lang"), F.col("doc_id"), leaf, F.col("doc_id")).count() == 0


def test_documents_altered_in_length_are_found(spark, tmp_path):
    frame(spark, [(i, f"text {i}") for i in range(60)]).withColumn(
        "n_chars", F.when(F.col("doc_id") != 3, F.col("n_chars"))).write.parquet(f"{tmp_path}/documents.parquet")
    from zlib import crc32
    altered = {i for i in range(60) if crc32(str(i).encode()) % 7 == 0 and i != 3}
    rows = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert altered and {r.doc_id for r in rows if not r.verified} == altered and len(rows) == 60
