"""Learned operators: exact parts by hand, the rest by accuracy on texts they have not seen."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import frame, prose
from tidewater.llm import langid, maxent, pii, toxicity


def test_word_scores_equal_counts(odd_documents, no_documents):
    training = F.coalesce(F.col("doc_id") != 2, F.lit(True))
    texts = [(r.doc_id, maxent.tokens(r.text or "")) for r in odd_documents.collect()]
    counts = Counter(w for i, words in texts if i != 2 for w in words)
    total, scale = sum(counts.values()), math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    rows = maxent.log_probabilities(odd_documents, training).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = next(w for i, w in texts if i == r.doc_id)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), len(words), total)
        assert math.isclose(r.base_score, sum(math.log10(counts[w] + 0.1) - scale for w in words), rel_tol=1e-9)
        assert r.score < 0
    assert maxent.log_probabilities(no_documents, training).count() == 0


def test_texts_are_likelier_than_nonsense_and_than_their_single_words(spark):
    dice = random.Random(11)
    words = prose(12, 600).split()
    follow = {w: dice.sample(words, 3) for w in words}  # every word allows three others behind it

    def text():
        word, out = dice.choice(words), []
        for _ in range(60):
            out.append(word)
            word = dice.choice(follow[word])
        return " ".join(out + ["".join(dice.choices("aeiklmnorst", k=9))])  # and a word of its own

    nonsense = lambda: " ".join("".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(60))
    docs = frame(spark, [(i, text()) for i in range(1500)] + [(2000 + i, nonsense()) for i in range(20)])
    rows = maxent.log_probabilities(docs, F.col("doc_id") < 1400).where("held_out").collect()
    mean = lambda name, some: sum(r[name] for r in some) / sum(r.n_tokens for r in some)
    texts, odd = [r for r in rows if r.doc_id < 2000], [r for r in rows if r.doc_id >= 2000]
    assert mean("score", odd) < mean("score", texts) - 1 and mean("score", texts) > mean("base_score", texts)


def test_word_classes_rest_on_every_document(spark):
    n = 12_000
    docs = spark.range(n).selectExpr("id AS doc_id", f"concat('a', id * 7 % {maxent.ANCHORS}, ' w', id) AS text")
    words = [f"a{k}".encode() for k in range(maxent.ANCHORS)] + [f"w{i}".encode() for i in range(n)]
    lines = maxent.numbered(docs, F.lit(True), words)
    classes = maxent.word_classes(lines, len(words))[maxent.ANCHORS:]
    assert classes.tolist() == [i * 7 % maxent.ANCHORS for i in range(n)]


def test_most_words_have_context_features_of_their_own():
    _, rows = maxent.histories([np.arange(30_000)], 30_000)
    assert len(np.unique(rows[0])) > 20_000


def test_toxic_words_are_learned(spark, no_documents):
    bad = lambda i: i % 3 == 0
    docs = frame(spark, [(i, prose(i) + (" grubbish snorfle" if bad(i) else "")) for i in range(300)] + [(900, None)])  # made-up insults
    labels = spark.createDataFrame([(i, int(bad(i))) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    score = toxicity.toxicity(spark, toxicity.train(docs, labels))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, score).collect()}
    right = sum((i in kept) != bad(i) for i in range(200, 300))
    assert right >= 95 and 900 in kept
    untrained = toxicity.toxicity(spark, toxicity.train(no_documents, labels))
    assert {r[0] for r in docs.select(untrained).collect()} == {0.5}


def test_languages_of_unseen_words(spark, no_documents):
    dice = random.Random(3)
    letters = {"aa": "abcde", "bb": "vwxyz"}
    text = lambda lang: " ".join("".join(dice.choices(letters[lang], k=6)) for _ in range(20))
    docs = spark.createDataFrame([(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 30)], "doc_id long, text string, lang string")
    tests = spark.createDataFrame([(text("aa"),), (text("bb"),), (None,), ("12 % \u00bd",)], "text string")
    found = [r[0] for r in tests.select(langid.language(spark, langid.language_counts(docs))).collect()]
    assert [f.lang for f in found] == ["aa", "bb", "und", "und"] and all(0 <= f.score <= 1 for f in found)
    nothing = langid.language(spark, langid.language_counts(no_documents))
    assert {r[0].lang for r in tests.select(nothing).collect()} == {"und"}


def test_a_large_language_leaves_room_for_a_small_one(spark):
    dice = random.Random(8)
    text = lambda letters: " ".join("".join(dice.choices(letters, k=6)) for _ in range(30))
    docs = spark.createDataFrame([(i, text("abcdefg"), "large") for i in range(400)] + [(500 + i, text("tuvwxyz"), "small") for i in range(4)],
                                 "doc_id long, text string, lang string")
    counts = langid.language_counts(docs, rows=40, table_rows=100)
    tests = spark.createDataFrame([(text("tuvwxyz"),), (text("abcdefg"),)], "text string")
    assert [r[0].lang for r in tests.select(langid.language(spark, counts)).collect()] == ["small", "large"]


def test_personal_data(spark, no_documents):
    # made-up addresses and numbers
    text = "é bob.s@mail.example.com, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or +1 (785) 555-9997 x@y"
    assert [(k, text[a:b]) for a, k, b in pii.pattern_spans(text)] == [
        ("email", "bob.s@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (785) 555-9997")]
    docs = frame(spark, [(i, f"{prose(i)} {text}") for i in range(40)] + [(90, None), (91, ""), (92, "9" * 50_000)])
    model = pii.train(docs)
    rows = {r.doc_id: r for r in pii.find_personal_data(docs, model).collect()}
    assert all((rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == (1, 1, 1, 1) for i in range(40))
    assert rows[90].spans == rows[91].spans == "" and rows[92].n_card == 0
    assert pii.personal_spans(text, model)[0] == pii.pattern_spans(text)
    assert pii.find_personal_data(no_documents, pii.train(no_documents)).count() == 0


def test_spans_across_the_pieces_of_a_long_stretch(spark):
    # made-up numbers
    model = pii.train(frame(spark, [(i, f"{prose(i)} +44 785 555 {1000 + i} and +1 (785) 555-{2000 + i}") for i in range(60)]))
    number, found = "0044 785 555 1234", 0
    for before in range(186, 206):
        text = "1 " * before + "; " + number + " ;" + " 1" * 300
        found += any(a <= text.index(number) and b >= text.index(number) + len(number) for a, _, b in pii.personal_spans(text, model)[1])
    pieces = [[t for t in piece[:fresh]] for piece, fresh in pii.regions("1 " * 900)]
    assert sum(pieces, []) == [t.span() for t in pii.TOKEN.finditer(("1 " * 900))]
    assert found in (0, 20)  # where a number stands does not matter


def test_unseen_spellings_of_phone_numbers(spark):
    dice = random.Random(4)
    number = lambda: f"+1 ({dice.randint(200, 999)}) 555-{dice.randint(1000, 9999)}"  # made-up numbers
    docs = frame(spark, [(i, f"{prose(i, 4)} {number()} {prose(i + 500, 4)} {i} parts") for i in range(300)])
    model = pii.train(docs)
    found = [pii.personal_spans(f"{prose(i, 3)} {number()[1:]} {prose(i, 3)}", model)[1] for i in range(900, 940)]
    assert sum([k for _, k, _ in spans] == ["phone"] for spans in found) >= 32
    grouped = [f"{dice.randint(20, 99)} {' '.join(str(dice.randint(10, 99)) for _ in range(5))}" for _ in range(40)]  # made-up numbers
    found = [pii.personal_spans(f"{prose(i, 3)} {number} {prose(i, 3)}", model)[1] for i, number in enumerate(grouped)]
    assert sum([k for _, k, _ in spans] == ["phone"] for spans in found) >= 32
    assert not pii.personal_spans("in 2024 we sold 1500 of 12 kinds", model)[1]
