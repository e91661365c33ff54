"""The whole pipeline on a small corpus in which every kind of unwanted document is planted."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import frame, prose
from tidewater.llm import simhash


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a vocabulary")
def test_planted_documents_go_and_others_stay(spark, tmp_path):
    dice = random.Random(4)

    def edited(text):
        lines = text.split("\n")
        at = dice.randrange(len(lines))
        lines[at] = prose(dice.randrange(10**6), 12)
        return "\n".join(lines)

    passage = prose(7000, 40).replace("\n", " ")
    plain = {i: prose(i, 480) for i in range(60)}
    copies = {100 + i: edited(plain[i]) for i in range(40)}
    toxic = {200 + i: f"{prose(200 + i)} grubbish snorfle" for i in range(60)}  # made-up insults
    leaked = {300: f"{prose(300)} {passage}"}
    rows = [*plain.items(), *copies.items(), *toxic.items(), *leaked.items(), (400, None)]
    frame(spark, rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i, _ in rows if i % 4], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    whole = spark.read.parquet(f"{tmp_path}/documents.parquet")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(whole).collect()}
    linked = {i for i in copies if groups[i] == i - 100}  # copies near enough for their fingerprints
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(linked) > 5 and kept == {*plain, 400, *copies} - linked
