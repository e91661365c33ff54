"""Quality scores on texts that were not learned from, and the vote against a plain one."""

import numpy as np

from tests.llm.conftest import frame, prose
from tidewater.llm import quality


def test_unseen_texts(spark, no_documents):
    junk = lambda i: i % 4 == 0
    docs = frame(spark, [(i, prose(i).replace(" ", "%%% ") if junk(i) else prose(i)) for i in range(400)]
                 + [(900, None), (901, ""), (902, prose(902, 30_000))])
    labels = spark.createDataFrame([(i, int(not junk(i))) for i in range(300)] + [(900, None), (950, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    rows = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality(spark, model).alias("score")).collect()}
    assert sum((rows[i] < quality.THRESHOLD) == junk(i) for i in range(300, 400)) >= 98
    assert rows[900] == rows[901] == np.float32(0.75) and rows[902] >= quality.THRESHOLD
    untrained = quality.train(no_documents, labels)
    assert {r[0] for r in docs.select(quality.quality(spark, untrained)).collect()} == {0.5}


def test_votes_equal_a_plain_count():
    dice = np.random.default_rng(1)
    units = lambda n: np.array([quality.unit(v) for v in dice.standard_normal((n, 6))], np.float32)
    model = {"vectors": units(50), "labels": dice.integers(0, 2, 50).astype(np.float32)}
    asked = units(20)
    for vector, score in zip(asked, quality.votes(asked, model, 7)):
        near = sorted(((float(vector @ v), y) for v, y in zip(model["vectors"], model["labels"])), reverse=True)[:7]
        weights = [max(c, 0) ** 4 for c, _ in near]
        assert abs(score - sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights)) < 1e-4


def test_singular_vectors():
    dice = np.random.default_rng(2)
    rows = dice.standard_normal((40, 3)) @ dice.standard_normal((3, 30))
    basis = quality.decompose([(np.arange(30), row.astype(np.float32)) for row in rows], 3)
    assert np.allclose(rows @ basis[:30] @ basis[:30].T, rows, atol=1e-2)
