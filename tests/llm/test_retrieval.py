"""Ranked search against scores worked out term by term."""

import math
import re
from collections import Counter

import pytest

from tests.llm.conftest import frame, prose
from tidewater.llm import retrieval

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    found = []
    for item, text in items:
        ranked = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                        for w in words(text) if w in counts)
            if score > 0:
                ranked.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(ranked)[:k], 1)]
    return found


@pytest.mark.parametrize("shard_rows, block_items", [(8192, 512), (40, 3)])
def test_equals_plain_search(spark, monkeypatch, shard_rows, block_items):
    monkeypatch.setattr(retrieval, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(retrieval, "BLOCK_ITEMS", block_items)
    vocabulary = prose(9, 40).split()
    docs = [(i, " ".join(vocabulary[(i * j) % 40] for j in range(1, 5 + i % 30)) + ", Ünd\tÜND 7!") for i in range(200)]
    docs += [(300 + i, docs[7][1]) for i in range(30)]  # copies, so scores tie
    docs += [(400, None), (401, ""), (402, "... \n"), (None, docs[7][1]), (2**60 + 1, docs[7][1]), (403, "rare " * 30_000)]
    items = [(i, " ".join(vocabulary[i:i + 6] * 2)) for i in range(8)] + [(50, None), (51, "?!"), (52, "unheard"), (53, docs[7][1])]
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = [tuple(r) for r in retrieval.ranked_documents(frame(spark, docs).repartition(6), asked, k=10).collect()]
    assert sorted(got) == sorted(plain_search(docs, items, 10))


def test_nothing_to_search(spark, odd_documents, no_documents):
    asked = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert retrieval.ranked_documents(no_documents, asked).count() == 0
    assert retrieval.ranked_documents(odd_documents, asked.where("false")).count() == 0
