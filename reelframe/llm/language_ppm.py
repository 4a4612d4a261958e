"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts with up to three bytes, learned
from labelled texts and then frozen.  A byte costs -log2 of its probability
in the longest context of the tree; where that context never saw it, an
escape is paid and the next shorter context answers for the bytes not yet
excluded.  The language that encodes a text in the fewest bits wins.

Statistics don't change while scoring, so all escapes are worked out once
and a byte's exact code length in every language is one table row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import map_columns, portions, text_buffer, unused

#: Texts per language that the statistics are learned from, on average.
SAMPLE_TEXTS = 2_000
#: Times that three bytes and their next one must occur to enter a tree.
LEAST_COUNT = 2
#: Bytes scored at once, so that intermediate arrays stay in the processor's cache.
STEP = 1 << 17


def grams(texts: pa.Array) -> np.ndarray:
    """Each byte with the three before it in its text as one number; zero bytes stand before a text."""
    data, offsets = text_buffer(texts)
    value = data.astype(np.uint32)
    starts, sizes = offsets[:-1], np.diff(offsets)
    for back in (1, 2, 3):
        earlier = np.zeros_like(data)
        earlier[back:] = data[:-back]
        for k in range(back):
            earlier[starts[sizes > k] + k] = 0
        value |= earlier.astype(np.uint32) << (8 * back)
    return value


def learn_counts(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """Occurrences of every byte with its context per language (``lang``, ``gram``, ``n``)."""

    def work(batch: pa.RecordBatch) -> Iterator:
        labels = batch.column(lang)
        for label in labels.unique():
            for texts in portions(batch.column(text).filter(pc.equal(labels, label))):
                keys, counts = np.unique(grams(texts), return_counts=True)
                yield batch.slice(0, 0), [pa.array([label.as_py()] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))]

    found = map_columns(labelled, lambda: work, "lang string, gram bigint, n bigint", [])
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


@dataclass
class PpmModel:
    """Frozen code lengths: ``cost[node, byte]`` has the bits of a byte after a context, one number per language."""

    languages: list[str]
    byte_class: np.ndarray
    node: np.ndarray
    cost: np.ndarray

    @classmethod
    def of(cls, languages: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray) -> PpmModel:
        """Build the trees from counts; ``lang`` holds places in ``languages``."""
        # Bytes that were never seen are alike in every context, so they share class 1; class 0 stands before a text.
        seen = np.unique(gram & 255)
        byte_class = np.ones(256, np.int32)
        byte_class[seen] = np.arange(2, len(seen) + 2)
        byte_class[0] = 0
        size = len(seen) + 2
        parts = [byte_class[gram >> shift & 255].astype(np.int64) for shift in (24, 16, 8, 0)]
        deep = (parts[0] * size + parts[1]) * size + parts[2]
        contexts = np.unique(deep)
        # A context of three bytes that no language has falls back to its last two bytes.
        node = np.tile(np.arange(size * size, dtype=np.int32), size)
        node[contexts] = np.arange(len(contexts), dtype=np.int32) + size * size
        pairs = np.r_[np.arange(size * size), contexts % (size * size)]
        cost = np.empty((len(pairs), size, len(languages)), np.float32)
        for k in range(len(languages)):
            own = lang == k
            last, weight = parts[3][own], count[own].astype(np.float64)

            def table(context: np.ndarray, rows: int) -> np.ndarray:
                return np.bincount(context * size + last, weight, rows * size).reshape(rows, size)

            two = table((parts[1] * size + parts[2])[own], size * size)
            three = table(node[deep[own]].astype(np.int64), len(pairs))
            three[: size * size] = 0
            orders = [(three, slice(None)), (two, pairs), (table(parts[2][own], size), pairs % size), (table(0 * last, 1), 0 * pairs)]
            for start in range(0, len(pairs), 4096):
                rows = slice(start, start + 4096)
                cost[rows, :, k] = code_lengths([t[rows] if isinstance(at, slice) else t[at[rows]] for t, at in orders])
        return cls(languages, byte_class, node, cost.reshape(-1, len(languages)))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of every text in every language."""
        value, (_, offsets) = grams(texts), text_buffer(texts)
        size = int(round(len(self.node) ** (1 / 3)))
        bits = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(value), STEP):
            part = value[start : start + STEP]
            a, b, c, d = (self.byte_class[part >> shift & 255] for shift in (24, 16, 8, 0))
            cost = self.cost[self.node[(a * size + b) * size + c] * size + d]
            first = int(np.searchsorted(offsets, start, "right")) - 1
            last = int(np.searchsorted(offsets, start + len(part), "left"))
            cuts = np.clip(offsets[first:last] - start, 0, None)
            rows = np.flatnonzero(np.diff(np.r_[cuts, len(part)]))
            bits[first + rows] += np.add.reduceat(cost, cuts[rows], axis=0, dtype=np.float64)
        return bits


def code_lengths(orders: list[np.ndarray]) -> np.ndarray:
    """Bits of each byte class after contexts whose counts ``orders`` holds, longest context first.

    A context with ``n`` occurrences of ``t`` different bytes gives a byte ``count / (n + t)`` and an escape
    ``t / (n + t)``; bytes that a longer context has are excluded from shorter ones.  After the last escape all
    remaining bytes are equally likely.
    """
    shape = orders[0].shape
    bits, escape, done = np.zeros(shape), np.zeros(shape[0]), np.zeros(shape, bool)
    for counts in orders:
        counts = np.where(done, 0, counts)
        present = counts > 0
        kinds = present.sum(1)
        total = np.maximum(counts.sum(1) + kinds, 1)
        np.copyto(bits, escape[:, None] - np.log2(np.where(present, counts, 1) / total[:, None]), where=present)
        escape -= np.log2(np.where(kinds > 0, kinds, total) / total)
        done |= present
    return np.where(done, bits, (escape + np.log2(np.maximum(256 - done.sum(1), 1)))[:, None])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> PpmModel:
    """Learn the context trees from the rows with a text and a language.

    Of a language with more than ``sample_texts`` texts, about that many are taken, chosen by a hash of the text;
    the model's size is thereby bounded.  Without labelled rows the model knows no language.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text != '' and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()}
    nothing = PpmModel([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    if not sizes:
        return nothing
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_texts / n))])
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = learn_counts(chosen, "text", "lang").toPandas()
    if counts.empty:  # labels only on texts that are empty or next to it
        return nothing
    languages = sorted(counts["lang"].unique())
    places = counts["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    return PpmModel.of(languages, places, counts["gram"].to_numpy(), counts["n"].to_numpy())


def identify_languages(docs: DataFrame, model: PpmModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    ``score`` is the probability of the language given the text when all languages are equally likely beforehand.
    A text that is null, empty or has no letter is ``und`` with score 0, as is every text under an empty model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> Iterator:
        model, done = shared.value, 0
        names = np.array([*model.languages, "und"], object)
        for texts in portions(batch.column(text)):
            rows = batch.slice(done, len(texts))
            known = rows.column(letter).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score = np.full(len(rows), len(model.languages)), np.zeros(len(rows))
            if model.languages:
                bits = model.lengths(texts)
                best = np.where(known, bits.argmin(1), best)
                score = np.where(known, 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1), 0)
            yield rows, [pa.array(names[best], pa.string()), pa.array(score)]
            done += len(texts)

    letter = unused(docs, "letter")
    marked = docs.withColumn(letter, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return map_columns(marked, lambda: work, "lang_pred string, score double", docs.columns if keep is None else keep)
