import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelframe.llm import language_ppm, toxicity


def plain_length(train, text):
    """Bits of a text under PPM with exclusions, worked out byte by byte from the training texts."""
    trees = defaultdict(Counter)
    for t in train:
        data = b"\0\0\0" + t.encode()
        for i in range(3, len(data)):
            for order in range(4):
                trees[data[i - order : i]][data[i]] += 1
    bits, data = 0.0, b"\0\0\0" + text.encode()
    for i in range(3, len(data)):
        barred = set()
        for order in (3, 2, 1, 0):
            seen = {b: n for b, n in trees[data[i - order : i]].items() if b not in barred}
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / total)
                break
            if seen:
                bits -= math.log2(len(seen) / total)
                barred |= set(seen)
        else:
            bits += math.log2(256 - len(barred))
    return bits


def test_code_lengths_equal_byte_by_byte_prediction(monkeypatch):
    monkeypatch.setattr(language_ppm, "STEP", 7)
    train = {"aa": ["abracadabra abra", "cadabra"], "bb": ["hocus pocus", "été hocus", "abra"]}
    counts = [(k, *x) for k, texts in enumerate(train.values()) for x in zip(*np.unique(language_ppm.grams(pa.array(texts)), return_counts=True))]
    lang, gram, count = (np.array(x, np.int64) for x in zip(*counts))
    model = language_ppm.PpmModel.of(list(train), lang, gram, count)
    texts = ["abra", "", "hocus abra é", "zzz漢", "p", "cadabra pocus"]
    for text, bits in zip(texts, model.lengths(pa.array(texts))):
        assert bits == pytest.approx([plain_length(t, text) for t in train.values()], rel=1e-4, abs=1e-4)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_ppm.learn_languages(docs.where(~held))
    rows = language_ppm.identify_languages(docs.where(held), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, documents, nothing):
    train = spark.createDataFrame([("the cat", "en"), ("le chat", "fr"), (None, "de"), ("text", None)], "text string, lang string")
    model = language_ppm.learn_languages(train.union(train).union(train))
    assert model.languages == ["en", "fr"]
    for row in language_ppm.identify_languages(documents, model).collect():
        letters = any(c.isalpha() for c in row.text or "")
        assert row.lang_pred in (["en", "fr"] if letters else ["und"])
    assert language_ppm.identify_languages(nothing, model).count() == 0
    none = language_ppm.learn_languages(train.limit(0))
    assert {r.lang_pred for r in language_ppm.identify_languages(documents, none).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark):
    """Held-out texts rank by their label, and a misspelling scores between the word it stands for and others."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn_toxicity(docs, labels.where(~held))
    rows = toxicity.score_toxicity(docs.join(labels.where(held), "doc_id"), model, keep=["toxic"]).collect()
    toxic, clean = (np.array([r.score for r in rows if r.toxic == k]) for k in (1, 0))
    assert np.mean(toxic[:, None] > clean) > 0.9
    assert np.mean(toxic >= 0.5) > 0.7
    assert np.mean(clean >= 0.5) < 0.02
    word, misspelt, other = model.words([b"worthless", b"worthles", b"harmless"])
    assert word > misspelt > other


def test_toxicity_without_words_or_labels(spark, documents, nothing):
    labels = spark.createDataFrame([(0, 1), (37, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(documents, labels.where("toxic = 0"))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(documents, model).collect())
    assert toxicity.score_toxicity(nothing, model).count() == 0
    toxicity.learn_toxicity(documents, labels)
