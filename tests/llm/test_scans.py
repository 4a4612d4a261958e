import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.llm import code_search, decontaminate, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_phrases_are_found_at_all_their_places(documents):
    phrases = {t.label: t.text.split() for t in license_scan.TEMPLATES if t.phrase}
    expected = {}
    for row in documents.collect():
        own = words(row.text)
        places = [(i, label) for label, p in phrases.items() for i in range(len(own)) if own[i : i + len(p)] == p]
        expected[row.doc_id] = (len(own), sorted(places))
    got = license_scan.scan_licenses(documents).collect()
    assert {r.doc_id: (r.n_words, sorted((s.start, s.label) for s in r.found if s.phrase)) for r in got} == expected


def test_notices_are_found_with_changed_words_but_not_by_chance(spark):
    notice = license_scan.TEMPLATES[-2].text.split()
    changed = notice[:9] + ["very"] + notice[9:14] + notice[15:]
    chance = "this software is in the house and to any person of the town without charge or and to deal " * 20
    rows = [(1, f"Copyright me. {' '.join(changed).upper()} etc."), (2, chance), (3, "Licensed under the Apache License, Version 2.0."), (3, None)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    found = sorted((r.doc_id, r.n_words, [(s.label, s.start) for s in r.found]) for r in got)
    assert found == [(1, len(changed) + 3, [("mit", 2)]), (2, 380, []), (3, 0, []), (3, 8, [("apache-2.0", 0)])]


def test_scan_of_no_rows(nothing):
    assert license_scan.scan_licenses(nothing).count() == 0


@pytest.mark.parametrize("passes", [1, 3])
def test_benchmark_windows_equal_a_scan_of_every_place(spark, documents, monkeypatch, passes):
    own = [r.text for r in documents.collect() if r.text and len(words(r.text)) > 25]
    items = [(str(k), " ".join(words(t)[3 : 3 + k * 3])) for k, t in enumerate(own[:12])] + [("x", "..."), ("y", None), (None, "the of"), ("z", own[0])]
    if passes > 1:
        monkeypatch.setattr(decontaminate, "TABLE_BYTES", sum(len((t or "").encode()) for i, t in items if i) // (passes - 1) - 1)
    windows = {}
    for name, text in items:
        w = words(text) if name else []
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.find_benchmark_passages(documents, benchmark).collect()
    assert len(got) == documents.count()
    for row in got:
        w, hit, names = words(row.text), set(), set()
        if len(w) > 5000:
            continue
        for k in range(len(w)):
            for size in {len(x) for x in windows}:
                if (found := windows.get(tuple(w[k : k + size]))) and k + size <= len(w):
                    hit |= set(range(k, k + size))
                    names |= found
        assert (row.n_words, row["items"]) == (len(w), sorted(names))
        assert {k for s in row.spans for k in range(s.start, s.stop)} == hit


def test_without_items_nothing_is_hit(spark, repeated):
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r["items"] for r in decontaminate.find_benchmark_passages(repeated, none).collect()] == [[]] * 6


def test_nearest_codes_equal_a_comparison_with_all(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    codes = [pick.choice(base) ^ sum(1 << b for b in pick.sample(range(64), pick.choice([0, 0, 1, 5, 12]))) for _ in range(700)] + [base[0]] * 300
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    rows = [*enumerate(signed), (None, 1), (2000, None), (5, signed[5])]
    table = spark.createDataFrame(rows, "id bigint, code bigint").repartition(4)
    got = {}
    for r in code_search.nearest_codes(table, table.where("id % 50 = 0"), 7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.distance, r.neighbor_id)
    for query in range(0, 1000, 50):
        expected = sorted(((codes[query] ^ c).bit_count(), k) for k, c in enumerate(codes) if k != query)[:7]
        assert [got[query][rank] for rank in range(1, 8)] == expected


def test_few_codes_are_all_returned(spark):
    table = spark.createDataFrame([(1, 0), (2, -1), (3, 5)], "id bigint, code bigint")
    assert sorted((r.neighbor_id, r.distance) for r in code_search.nearest_codes(table, table.where("id = 1"), 9).collect()) == [(2, 64), (3, 2)]
    assert code_search.nearest_codes(table.limit(0), table, 3).count() == 0


def test_sign_code_sets_a_bit_per_positive_number(spark):
    vector = [1.0, -1.0, 0.0, 0.5] + [-1.0] * 59 + [2.0]
    code = spark.range(1).select(code_search.sign_code(F.lit(vector)).alias("c")).first().c
    assert code & (2**64 - 1) == 1 + 8 + 2**63
