"""Near-duplicates, recurring lines and benchmark passages against plain versions."""

import random
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.conftest import frame, prose
from tidewater.llm import decontaminate, linedup, simhash


def plain_fingerprint(text, k=4):
    words = text.lower().split()
    runs = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_bit_by_bit_count():
    for text in ("", "one", "One two three", prose(5), "a b c d " * 9):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_byte_sets_meet_every_choice_of_equal_bytes():
    for bits in range(8):
        sets = [set(s) for s in simhash.byte_sets(bits)]
        assert all(any(s <= set(x) for s in sets) for x in combinations(range(8), 8 - bits))


def test_links_connect_exactly_the_close_fingerprints(spark):
    dice = random.Random(7)
    seeds = [dice.getrandbits(64) for _ in range(20)]
    values = {s ^ sum(1 << b for b in dice.sample(range(64), dice.randint(0, 5))) for s in seeds for _ in range(12)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), list_rows=8)

    def parts(pairs):
        root = {v: v for v in signed}
        for a, b in pairs:
            a, b = root[a], root[b]
            root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
        return root

    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert parts([(r.a, r.b) for r in links.collect()]) == parts(near)


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 7]
    assert simhash.near_duplicate_groups(no_documents).count() == 0


def test_recurring_lines_stay_in_the_first_document(spark, odd_documents, no_documents):
    notice = "Printed on 12 May by the office of records"
    docs = frame(spark, [(i, f"{prose(i + 50)}\n{notice.replace('12', str(i))}\nshort line") for i in range(5)])
    found = {r.doc_id: r for r in linedup.drop_recurring_lines(docs).collect()}
    assert "Printed on 0 May" in found[0].text and found[0].n_dropped == 0
    for i in range(1, 5):
        assert found[i].text == prose(i + 50) and found[i].n_dropped == 2
    odd = linedup.drop_recurring_lines(odd_documents).collect()
    assert len(odd) == 9 and {r.doc_id for r in odd if r.n_dropped} == {2}
    assert linedup.drop_recurring_lines(no_documents).count() == 0


def test_short_and_unspaced_lines_recur_too(spark):
    texts = ["All rights reserved.\nPage 3\n\n本页面最后修订于2024年5月", "Page 4\nAll rights  reserved.\n\n本页面最后修订于2023年6月",
             "版权所有\nPage 3", "版权所有"]
    found = {r.doc_id: r for r in linedup.drop_recurring_lines(frame(spark, list(enumerate(texts)))).collect()}
    assert [found[i].text for i in range(4)] == [texts[0], "Page 4\n", "版权所有", ""]
    assert [found[i].n_dropped for i in range(4)] == [0, 2, 1, 1]


def test_variable_fields_do_not_depend_on_the_number_of_lines(spark, monkeypatch):
    # made-up names
    names = [f"{a} {b}" for a in ("Anna", "Carl", "Eva", "Olaf") for b in ("Berg", "Holm", "Lund")]
    texts = [f"This page was last checked and approved by {name} for the town archive" for name in names]
    docs = frame(spark, list(enumerate([*texts, "This page was never read by anyone at all in the old town archive"])))
    for lines in (1000, 4):
        monkeypatch.setattr(linedup, "PART_LINES", lines)
        found = {r.doc_id: r.n_dropped for r in linedup.drop_recurring_lines(docs).collect()}
        assert found == {i: int(0 < i < 12) for i in range(13)}


def test_every_shared_window_is_found(spark, odd_documents, no_documents):
    item, short = prose(80, 14).replace("\n", " ").split(), "only three words"
    texts = [" ".join(item[2:12]), " ".join(item[2:11]), f"x {' '.join(item)} y {' '.join(item)}", f"Only, THREE words {prose(81)}"]
    docs = frame(spark, list(enumerate(texts)))
    items = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, ""), (2, short)], "item_id long, text string")
    keys = {r[0]: r[1] for r in docs.select(decontaminate.row_key(), "doc_id").collect()}
    hits = {keys[r.row_key]: (r.n_hit, r["items"]) for r in decontaminate.benchmark_hits(docs, items).collect()}
    assert hits == {0: (10, ["1"]), 2: (28, ["1"]), 3: (3, ["2"])}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [1]
    assert decontaminate.drop_contaminated(odd_documents, items).count() == 9
    assert decontaminate.drop_contaminated(docs, items.where("false")).count() == 4
    assert decontaminate.drop_contaminated(no_documents, items).count() == 0
