import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelframe.llm import language_ppm, queries, repeated_lines, simhash_tree
from reelframe.llm.components import connected_components


def plain_fingerprint(text, shingle):
    words = (text or "").encode().lower().split()
    spans = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in spans]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, bits):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_a_comparison_of_all_pairs(documents):
    rows = documents.collect()
    prints = [plain_fingerprint(r.text, 3) for r in rows]
    root = plain_components([r.doc_id for r in rows], prints, 3)
    got = simhash_tree.near_duplicates(documents, 3, 3).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {r.doc_id: f"{p:016x}" for r, p in zip(rows, prints)}
    assert {r.doc_id: r.component_id for r in got} == root


def test_rows_without_an_id_link_nothing_and_repeated_rows_share(repeated, nothing):
    got = simhash_tree.near_duplicates(repeated, 3, 3).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.doc_id) == [(1, 1), (5, 1), (5, 1), (5, 5)]
    assert [r.component_id for r in got if r.doc_id is None] == [None, None]
    assert simhash_tree.near_duplicates(nothing, 3, 3).count() == 0


def test_one_document_of_each_group_stays(spark, repeated, documents):
    assert sorted(r.doc_id or 0 for r in simhash_tree.keep_first_documents(repeated, 3, 3).collect()) == [0, 0, 1, 5]
    twice = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (4, "a b c")], "doc_id bigint, text string")
    assert [r.doc_id for r in simhash_tree.keep_first_documents(twice, 3, 3).collect()] == [3]
    groups = {r.component_id for r in simhash_tree.near_duplicates(documents, 3, 3).collect()}
    assert {r.doc_id for r in simhash_tree.keep_first_documents(documents, 3, 3).collect()} == groups


@pytest.mark.parametrize("close", [False, True])
def test_tree_finds_every_close_pair(monkeypatch, close):
    """Small shards force the tree to split; a ball of close fingerprints can't be split and is cut into blocks."""
    monkeypatch.setattr(simhash_tree, "SHARD", 150)
    monkeypatch.setattr(simhash_tree, "LEAF", 32)
    pick = random.Random(3)
    base = [pick.getrandbits(64) for _ in range(1 if close else 900)]
    flipped = [pick.choice(base) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))) for _ in range(900)]
    points = np.unique(np.array(base + flipped, np.uint64))
    near = np.bitwise_count(points[:, None] ^ points) <= 3
    together, linked = np.zeros_like(near), np.zeros_like(near)
    for half in (0, 1):
        tree = simhash_tree.upper_tree(np.random.default_rng(0).permutation(points), 1.0, half, 1)
        cells = list(simhash_tree.deal(tree, points, np.arange(len(points)), half, 1))
        assert len(cells) > 1
        for _, rows in cells:
            together[np.ix_(rows, rows)] = True
        roots = simhash_tree.link(points, half, 3)
        linked |= roots[:, None] == roots
    assert not np.any(near & ~together)
    assert not np.any(near & ~linked)
    component = np.arange(len(points))
    while np.any((lower := np.where(near, component, len(points)).min(1)) != component):
        component = lower
    assert not np.any(linked & (component[:, None] != component))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(149, 120), (7, 7), (200, 199)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 150)} | {200: 199}


def test_repeated_lines_are_cut_everywhere_but_first(spark):
    passage = " ".join(f"word{k}" for k in range(25))
    rows = [
        (3, f"Own words.\n{passage.upper()}!\nThe end."), (1, f"{passage}\nshort\n{passage}"), (2, f"x\n{passage}"),
        (2, "short"), (None, passage), (9, None), (8, ""), (4, f"short\n{' '.join(passage.split()[:19])}\nshort"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("removed", F.lit(1))
    got = {(r.doc_id, r.text): [tuple(s) for s in r.removed] for r in repeated_lines.remove_repeated_lines(docs).collect()}
    size = len(passage)
    assert got == {
        (3, "Own words.\nThe end."): [(11, 11 + size + 2)], (1, f"{passage}\nshort\n"): [(size + 7, 2 * size + 7)], (2, "x\n"): [(2, size + 2)],
        (2, "short"): [], (None, ""): [(0, size)], (9, None): [], (8, ""): [], (rows[7][0], rows[7][1]): [],
    }


def test_equal_rows_are_one_document_to_line_removal(spark, documents, nothing):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id bigint, text string")
    assert sorted(r.text for r in repeated_lines.remove_repeated_lines(twice).collect()) == ["", text, text]
    assert repeated_lines.remove_repeated_lines(documents).count() == documents.count()
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0


def test_every_repeated_line_is_cut_where_none_is_too_short(spark):
    rows = [(1, "Title\n\n***\nown"), (2, "title!\n \n* * *\n***\nother\nother"), (3, "\n\nown")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs, least_size=1).collect()}
    assert got == {1: rows[0][1], 2: " \n* * *\nother\n", 3: "\n\n"}


def test_queried_documents_keep_short_repeated_lines_and_list_them(spark, tmp_path):
    passage = " ".join(f"word{k}" for k in range(25))
    rows = [(1, f"Read more\nthis:\n{passage}\nfirst"), (2, f"second\nRead more\n{passage}")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert (got[1].text, got[1].short_repeats) == (rows[0][1], [])
    assert (got[2].text, [tuple(x) for x in got[2].short_repeats]) == ("second\nRead more\n", [(7, 17)])


def repeats_word_by_word(texts, size):
    """For every text the set of words (places) inside a stretch of ``size`` words that stands in an earlier text."""
    seen, found = set(), []
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        stretches = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        found.append({i + k for i, s in enumerate(stretches) if s in seen for k in range(size)})
        seen |= set(stretches)
    return found


def test_passages_are_found_wherever_they_start_and_end(spark):
    """Passages of 60 words on lines of their own, inside a line and across line breaks."""
    pick = random.Random(11)

    def prose(n):
        words = (f"{pick.choice('bcdfg')}{pick.randrange(10**5)}" for _ in range(n))
        return "".join(w + pick.choice([" "] * 8 + [". ", "! ", ".\n"]) for w in words)

    passages = [prose(60) for _ in range(8)]
    texts = [prose(90) for _ in range(30)]
    texts += [prose(30) + pick.choice(["", "\n"]) + passages[k % 8] + pick.choice(["", "\n"]) + prose(30) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    expected = repeats_word_by_word(texts, 12)
    for n, text in enumerate(texts):
        cut = {k for k, m in enumerate(re.finditer(r"\w+", text)) if any(a <= m.start() < b for a, b in got[n].removed)}
        assert cut <= expected[n]
        assert not expected[n] or len(cut) > len(expected[n]) / 2
        left = "".join(text[a:b] for a, b in zip([0, *(x[1] for x in got[n].removed)], [*(x[0] for x in got[n].removed), len(text)]))
        assert got[n].text == left


def test_frequent_lines_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "HOT_SHARE", 0.1)
    line = "x" * 200
    docs = spark.createDataFrame([(n, f"{line}\nown{n}") for n in range(500)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == {n: f"own{n}" if n else f"{line}\nown0" for n in range(500)}


def test_columns_of_any_name_come_back(spark):
    names = ["letter", "text_", "key", "key_", "short", "digest", "place", "start", "stop", "_md5", "_id", "_print", "_first", "half", "cell", "node", "row", "id"]
    docs = spark.createDataFrame([(1, "a b c", *names), (2, "a b c", *names)], ["doc_id", "text", *names])
    languages = language_ppm.identify_languages(docs, language_ppm.learn_languages(docs.withColumn("lang", F.lit("en"))))
    groups = simhash_tree.near_duplicates(docs, 3, 3, keep=docs.columns)
    for result in (repeated_lines.remove_repeated_lines(docs), groups, simhash_tree.keep_first_documents(docs, 3, 3), languages):
        assert all([r[c] for c in names] == names for r in result.collect())


def test_long_passages_in_short_lines_are_cut_whole(spark):
    pick = random.Random(5)
    lines = [" ".join(f"w{k}x{j}" for j in range(pick.randint(1, 9))) for k in range(14)]
    passage = "\n".join(lines)
    long = " ".join(f"long{k}" for k in range(30))
    rows = [
        (1, f"Heading\n{passage}\nan end"), (2, f"Heading\nother start\n{passage}\nother end"), (3, f"{long}\n" + "\n\n".join(lines)),
        (4, f"Heading\n{lines[0]}\nan end"), (5, "\n".join(["same"] * 50)),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert {k: r.text for k, r in got.items()} == {1: rows[0][1], 2: "Heading\nother start\nother end", 3: long + "\n", 4: rows[3][1], 5: "same\n"}
    for r in got.values():
        edges = [x for span in r.removed for x in span]
        assert edges == sorted(edges)


def test_lines_without_spaces_between_words_count_by_their_length(spark):
    """The lines are made up: characters in a row, as Chinese and Thai write words."""
    han, thai = ("".join(chr(first + k) for k in range(40)) for first in (0x4E00, 0x0E01))
    rows = [(1, f"{han}\n{thai}"), (2, f"{han[:5]}\n{thai}\n{han}"), (3, f"{han[:5]}\n{han[5:]}"), (4, f"{han[:20]}\n{han[20:]}"), (5, f"{han[:20]}\n{han[20:]}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: f"{han[:5]}\n", 3: rows[2][1], 4: rows[3][1], 5: ""}


def test_passages_of_short_and_long_lines_are_cut_whole(spark):
    passage = "\n".join(f"{k}" * size for k, size in enumerate([98, 103, 30, 97, 101, 20]))
    docs = spark.createDataFrame([(1, f"one\n{passage}\nend"), (2, f"two\n{passage}\nstop")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()} == {1: f"one\n{passage}\nend", 2: "two\nstop"}
