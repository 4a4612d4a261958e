import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelframe.llm import spelling_variants as sv


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= 2 * n else None, n, len(near))
    roots = {}
    for word in found:
        roots[word] = word
        while found[roots[word]][0]:
            roots[word] = found[roots[word]][0]
    return {w: (form, roots[w], n, near, counts.get(form)) for w, (form, n, near) in found.items()}


def test_variants_equal_a_comparison_of_all_words(spark, random_texts):
    pick = random.Random(4)
    words = ["".join(pick.choice("abéÿ×D") for _ in range(pick.randint(4, 7))) for _ in range(60)]
    texts = [" ".join(words[int(pick.random() ** 3 * 60)] for _ in range(40)) for _ in range(60)]
    texts += ["planets " * 40 + "planet " * 12 + "plane " * 4, "licence license licens", "Ελλάδα ĀāabcdeĀ naïvéx", *random_texts]
    expected = plain_variants(texts)
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    got = sv.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert len(got) == len(expected) > 50
    assert any(form and root != form for form, root, *_ in expected.values())
    assert sv.spelling_variants(docs.where(F.lit(False))).count() == 0
