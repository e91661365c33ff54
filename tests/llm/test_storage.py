"""Packing, archive and vector search: exact round trips and comparison with all pairs."""

import hashlib
import os
import random
import tempfile

from tidewater.llm import archive, packing, topk


def test_pieces_fill_sequences_without_gaps(odd_documents, no_documents):
    tokenizer = packing.vocabulary_file()
    rows = packing.packed_documents(odd_documents, tokenizer, 256).collect()
    places, lengths = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert lengths[3] == lengths[4] == 1 and lengths[1] == lengths[2]
    assert packing.packed_documents(no_documents, tokenizer).count() == 0


def test_fast_ids_equal_those_of_the_tokenizer():
    ids = packing.ByteTokenizer(packing.vocabulary_file())
    for text in ("", "a  b\n\n c ", "Über señor's 12,5 %", "x <|endoftext|> y", "日本 語 z", "\t\r\n  end  "):
        assert ids.ids(text).tolist() == ids.exact.encode(text, add_special_tokens=False).ids


def test_local_search_loses_nothing_and_needs_no_more_bins():
    dice = random.Random(1)
    lengths = [dice.randint(1, 99) for _ in range(300)]
    start = packing.best_fit(lengths, 100)
    bins = packing.improve([list(b) for b in start], lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(300)) and len(bins) <= len(start)
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins)


def test_archive_gives_back_every_page(spark):
    shared = "<p>é</p>" * 200
    pages = [(1, "http://a/\r\nx", shared), (2, None, shared), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    path = f"{tempfile.mkdtemp(prefix='warc-', dir=os.environ.get('TMPDIR', '/tmp'))}/a"
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = archive.read_archive(spark, path)
    found = {r.page_id: r for r in records.collect()}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert bytes(found[page_id].payload) == body and found[page_id].payload_digest == hashlib.sha1(body).hexdigest()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 2}
    archive.export_warc(records, f"{path}/warc")
    whole = b"".join(open(f"{path}/warc/{f}", "rb").read() for f in os.listdir(f"{path}/warc") if f.startswith("part"))
    while whole:
        head, _, rest = whole.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1") and rest[size:size + 4] == b"\r\n\r\n"
        whole = rest[size + 4:]


def test_search_equals_all_pairs(spark):
    dice = random.Random(2)
    rows = [(i, [dice.choice([-0.5, 0.0, 0.25, 0.9]) for _ in range(6)]) for i in range(120)]
    rows += [(200 + i, [0.9] * 6) for i in range(30)] + [(300, None), (301, [None] * 6), (302, [float("nan")] * 6)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).cache()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    known = {r.vec_id: r.vec for r in vectors.collect()}
    want = {}
    for q in (i for i in known if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert found == want
    assert topk.top_k(vectors.where("false"), vectors.where("false")).count() == 0


def test_search_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    name = "spark.sql.adaptive.coalescePartitions.enabled"  # so that the blocks are not all met by one task
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        dice = random.Random(5)
        known = {i: [dice.randint(-200, 200) for _ in range(6)] for i in range(150)}
        vectors = spark.createDataFrame(list(known.items()), "vec_id long, vec array<long>")
        found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(vectors, vectors.where("vec_id % 5 = 0")).collect()}
    finally:
        spark.conf.set(name, before)
    for q in range(0, 150, 5):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
        assert [found[q, n] for n in range(1, 6)] == [(i, -s) for s, i in scores[:5]]


def test_every_underfull_sequence_gets_its_turn():
    # the emptiest sequences can change nothing among themselves, only with fuller ones
    groups = [[26, 26, 26]] * 10 + [[12, 68]] * 40
    lengths = [n for group in groups for n in group]
    at = iter(range(len(lengths)))
    found = packing.improve([[next(at) for _ in group] for group in groups], lengths, 100, tried=8)
    assert sorted(i for b in found for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 100 for b in found) and len(found) < len(groups)
