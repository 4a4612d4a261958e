"""Toxicity of whole texts from subword embeddings and a linear softmax.

A word is the bag of its character n-grams; their vectors are averaged and a
linear softmax turns the mean into the probability that the word makes a
text toxic.  Misspellings share most n-grams with the words they stand for.
A text scores as its worst word, so length doesn't dilute an insult.

Vectors and softmax are trained together on texts that are only labelled as
a whole: in every pass the worst word of each text carries the text's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import ALNUM_WORDS, distinct, map_columns, portions, runs, words_of

#: Texts of each label to learn from, on average.
SAMPLE_TEXTS = 3_000
#: Rows of the vector table that n-grams are hashed to, as a power of two, and numbers in a vector.
BUCKET_BITS, SIZE = 20, 8
#: Lengths of the n-grams; the mark < or > at a word's end counts.
LENGTHS = (3, 4, 5, 6)
#: A word in fewer toxic texts than this is no evidence for toxicity while learning.
LEAST_TEXTS = 3
PASSES, RATE, DECAY = 60, 0.3, 1e-4


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vector rows of every word's n-grams and of the word itself, one word after another, and their number."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    data = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint32)
    ends = np.repeat(np.cumsum(sizes), sizes)
    place, word = np.arange(len(data)), np.repeat(np.arange(len(words)), sizes)
    owners, rows, code = [], [], np.zeros(len(data), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        code[: len(data) - n + 1] = code[: len(data) - n + 1] * np.uint32(16777619) ^ data[n - 1 :]
        if n in LENGTHS:
            fits = place + n <= ends
            owners.append(word[fits])
            rows.append((code[fits] * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - BUCKET_BITS))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(rows)[order].astype(np.int32), np.bincount(owner, minlength=len(words))


@dataclass
class ToxicityModel:
    """What one n-gram adds to the log-odds (its vector times the softmax weights), and the bias."""

    weight: np.ndarray
    bias: float

    def words(self, words: list[bytes]) -> np.ndarray:
        """Log-odds of every word."""
        if not words:
            return np.empty(0)
        rows, counts = subwords(words)
        return np.add.reduceat(self.weight[rows], np.cumsum(counts) - counts) / counts + self.bias


def train(words: list[bytes], texts: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax to texts given as runs of word numbers (``texts`` cut at ``offsets``)."""
    rows, counts = subwords(words)
    starts, heads = np.cumsum(counts) - counts, offsets[:-1]
    label = np.repeat(toxic, np.diff(offsets))
    with_label = np.bincount(texts, label, len(words))
    without = np.bincount(texts, 1 - label, len(words))
    # Start from how much more often toxic texts have the n-gram's words, so that the worst word is soon the right one.
    a, b = (np.bincount(rows, np.repeat(x, counts), 1 << BUCKET_BITS) for x in (with_label, without))
    odds = np.log((a + 0.5) / toxic.sum()) - np.log((b + 0.5) / (len(toxic) - toxic.sum()))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    vectors[:, 0] = np.where(a + b > 0, odds * (a + b) / (a + b + 5), 0)
    softmax = random.normal(0, 0.01, (SIZE, 2))
    softmax[0], bias = (-0.5, 0.5), np.array([1.0, -1.0])
    steps = [np.full(x.shape, 1e-2) for x in (vectors[:, :1], softmax, bias)]
    barred = (label > 0) & (with_label < LEAST_TEXTS)[texts]
    for _ in range(PASSES):
        odds = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]).astype(np.float32))[rows], starts) / counts
        each = np.where(barred, -np.inf, odds[texts])
        worst = np.maximum.reduceat(each, heads)
        at = np.flatnonzero(each == np.repeat(worst, np.diff(offsets)))
        at = at[np.searchsorted(at, heads)]
        used = np.isfinite(worst)
        word, wanted = texts[at][used], toxic[used]
        own = rows[runs(starts[word], counts[word])]
        mean = np.add.reduceat(vectors[own], np.cumsum(counts[word]) - counts[word], axis=0) / counts[word][:, None]
        logits = mean @ softmax + bias
        error = 1 / (1 + np.exp(logits[:, 0] - logits[:, 1])) - wanted
        error = np.stack([-error, error], 1) / len(wanted)
        back = np.repeat(error @ softmax.T / counts[word][:, None], counts[word], axis=0)
        touched, where = np.unique(own, return_inverse=True)
        slope = np.stack([np.bincount(where, back[:, k], len(touched)) for k in range(SIZE)], 1) * 100
        steps[0][touched] += (slope**2).mean(1, keepdims=True)
        vectors[touched] -= RATE * (slope / np.sqrt(steps[0][touched]) + DECAY * vectors[touched])
        for value, change, step in ((softmax, mean.T @ error, steps[1]), (bias, error.sum(0), steps[2])):
            step += change**2
            value -= RATE * 0.3 * change / np.sqrt(step)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", sample_texts: int = SAMPLE_TEXTS
) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks with 0 or 1 (``doc_id``, ``toxic``); other rows are ignored.

    Of a label with more than ``sample_texts`` rows about that many are taken, chosen by a hash of the id, which
    bounds what the training holds.  Where either label is missing, every text scores near 0 (or 1, where all are
    toxic).
    """
    rows = labels.select(F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("toxic")).where("_id is not null and toxic in (0, 1)")
    sizes = dict.fromkeys((0, 1), 1) | {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    share = [min(1.0, sample_texts / sizes[label]) * 1_000_000 for label in (0, 1)]
    sample = rows.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # About 2 * sample_texts ids at most, whatever the tables hold.
    chosen = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where("text != ''").join(F.broadcast(sample), "_id")

    def work(batch: pa.RecordBatch) -> Iterator:
        done = 0
        for texts in portions(batch.column("text")):
            known, codes = distinct((found := words_of(texts, ALNUM_WORDS))[0])
            per_text = [np.unique(codes[a:b]) for a, b in zip(found[1], found[1][1:])]
            ends = np.r_[0, np.cumsum([len(x) for x in per_text])].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), known.take(pa.array(np.concatenate(per_text))))
            yield batch.slice(done, len(texts)), [lists]
            done += len(texts)

    sample = map_columns(chosen, lambda: work, "words array<binary>", ["toxic"]).where(F.size("words") > 0).toArrow()
    label = sample["toxic"].to_numpy().astype(float)
    if len(set(label)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 20.0 if label.sum() else -20.0)
    lists = sample["words"].combine_chunks()
    words, codes = distinct(lists.flatten())
    return train(words.to_pylist(), codes, np.r_[0, np.cumsum(lists.value_lengths().to_numpy())], label)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic; a text without words (or null) scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        seen: dict[bytes, float] = {}

        def work(batch: pa.RecordBatch) -> Iterator:
            done = 0
            for texts in portions(batch.column(text)):
                words, offsets = words_of(texts, ALNUM_WORDS)
                known, codes = distinct(words)
                known = known.to_pylist()
                new = [w for w in known if w not in seen]
                if len(seen) > 1_000_000:
                    seen.clear()
                    new = known
                seen.update(zip(new, shared.value.words(new).tolist()))
                odds = np.fromiter(map(seen.__getitem__, known), float, len(known))[codes]
                score, full = np.zeros(len(texts)), np.flatnonzero(np.diff(offsets))
                if len(full):
                    score[full] = 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(odds, offsets[full]), -500, 500)))
                yield batch.slice(done, len(texts)), [pa.array(score)]
                done += len(texts)

        return work

    return map_columns(docs, make, "score double", docs.columns if keep is None else keep)
