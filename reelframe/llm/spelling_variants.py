"""Groups the spellings of a word: rare words are tied to a much more frequent one that is one edit away.

Letters are hashed to a few symbols.  Words one edit apart have reduced words
that are equal or one edit apart, so the one-edit neighbourhood of every reduced
word, which is small over few symbols, is joined to the reduced vocabulary.  The
pairs that meet are verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import distinct, map_columns, portions, split_words, text_buffer
from reelframe.llm.components import stored
from reelframe.operators.trees import rooted

#: Letters of words: A-Z, which count in lower case, and U+00C0 to U+00FF as they are.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "01234567"
REDUCED = "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in LETTERS)
#: The first byte of U+00C0 to U+00FF in UTF-8; the second one may be any.
LEAD = 0xC3
ASCII_WORDS = np.array([b if chr(b).isalpha() and b < 128 else 32 for b in bytes(range(256)).lower()], np.uint8)


def latin_words(texts: pa.Array) -> pa.Array:
    """Every run of ``LETTERS`` in the texts, lower-cased within A-Z."""
    data, offsets = text_buffer(texts)
    plain = ASCII_WORDS[data]
    leads = np.flatnonzero(data == LEAD)
    plain[leads], plain[leads + 1] = data[leads], data[leads + 1]
    return split_words(plain, offsets)[0]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.  Words are counted per portion of text before the shuffle."""

    def work(batch: pa.RecordBatch) -> Iterator:
        for part in portions(batch.column(0)):
            words, codes = distinct(latin_words(part))
            if len(words):
                yield batch.slice(0, 0), [words.cast(pa.string()), pa.array(np.bincount(codes, minlength=len(words)))]

    counts = map_columns(docs.select(text), lambda: work, "word string, n bigint", [])
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def neighbourhood(reduced: Column) -> Column:
    """The reduced word, and all that a deletion or a replacement by a greater symbol makes of it.

    Insertions and replacements by smaller symbols are the same edits seen from the other word.
    """

    def edits(place: Column) -> Column:
        before, after = F.left(reduced, place - 1), F.substring(reduced, place + 1, F.length(reduced))
        greater = F.filter(F.array(*map(F.lit, SYMBOLS)), lambda symbol: symbol > F.substring(reduced, place, F.lit(1)))
        return F.transform(F.concat(F.array(F.lit("")), greater), lambda symbol: F.concat(before, symbol, after))

    return F.array_distinct(F.concat(F.array(reduced), F.flatten(F.transform(F.sequence(F.lit(1), F.length(reduced)), edits))))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that one inserted, deleted or replaced character turns into each other, once each.

    ``words`` has distinct ``word`` and their ``n``; the pairs have ``n_a`` and ``n_b``.
    """
    reduced = words.withColumn("reduced", F.translate("word", LETTERS, REDUCED))
    a = reduced.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(neighbourhood(F.col("reduced"))).alias("reduced"), F.col("reduced").alias("own"))
    b = reduced.select(F.col("word").alias("b"), F.col("n").alias("n_b"), "reduced")
    # Words with the same reduced word meet from both sides.
    once = (F.col("own") != F.col("reduced")) | (F.col("a") < F.col("b"))
    return a.join(b, "reduced").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the texts with ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    Words have ``least_length`` characters and ``least_count`` occurrences at least.  ``form`` is the most frequent word
    one edit away (of equal ones the first in code-point order), if it is ``ratio`` times as frequent at least; ``root``
    is where forms lead to in the end, or the word itself.  Null and empty texts have no words.
    """
    words = stored(word_counts(docs, text).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    pairs = near_words(words).select(F.explode(F.array(F.struct("a", "b", "n_b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))).alias("pair"))
    near = pairs.select("pair.*").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("b", "n_b"), F.struct(-F.col("n_b"), F.col("b"))).alias("best")
    )
    held = F.col("best.n_b") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(held, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(held, F.col("best.n_b")).alias("form_n")
    )
    found = stored(found, "forms")
    return found.join(rooted(found, "word", "form").select("word", F.col("top").alias("root")), "word")
