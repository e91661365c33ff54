"""Searches of a stored word index against a plain loop."""

import math
import re
import tempfile
from collections import Counter

import pytest

from tidewater.lake.word_index import WordIndex

TEXTS = {
    "a": ["Energy use in public buildings", None, "ENERGY"], "b": ["Straße 12, café", "energy-saving"], "c": [],
    "d": ["Public_network public"], "e": ["nothing of the kind"], "f": ["Łódź ٣ network"],
}


@pytest.fixture(scope="module")
def index(spark):
    made = WordIndex(spark, f"{tempfile.mkdtemp()}/index")
    made.build(spark.createDataFrame([(k, k.upper(), t) for k, t in TEXTS.items()], "key string, title string, texts array<string>"))
    return made


@pytest.mark.parametrize("query", ["public energy network", "Energy energy!", "STRASSE straße ٣", "", "absent", "café łódź kind"])
def test_search_matches_plain_loop(index, query):
    split = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    held = {k: Counter(w for t in texts for w in split(t)) for k, texts in TEXTS.items()}
    mean = sum(c.total() for c in held.values()) / len(held)
    want = {}
    for key, words in held.items():
        found = set(split(query)) & set(words)
        spread = {w: sum(w in c for c in held.values()) for w in found}
        if found:
            want[key] = (key.upper(), len(found), pytest.approx(sum(
                math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * words[w] / (words[w] + 0.3 + 0.9 * words.total() / mean)
                for w, n in spread.items())))
    assert {r.key: tuple(r)[1:] for r in index.search(query).collect()} == want


def test_empty_table(spark):
    index = WordIndex(spark, f"{tempfile.mkdtemp()}/index")
    index.build(spark.createDataFrame([], "key string, title string, texts array<string>"))
    assert index.search("energy").collect() == []
