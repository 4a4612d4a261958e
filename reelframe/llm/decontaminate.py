"""Finds passages of benchmark items in documents with a Wu-Manber search over words.

All windows of an item (``WINDOW`` consecutive words; a shorter item is one
window) are searched at once.  A table over blocks of two words says how far
the search may jump; where it may not, the block names the few windows that
end with it, and comparing their words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import ALNUM_WORDS, map_columns, portions, words_of

#: Bytes of item text that one search table holds; more items are searched in several passes.
TABLE_BYTES = 16_000_000
FOUND = "n_words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<string>"


class WuManber:
    """Search tables for word sequences (tuples of word numbers) of one length."""

    def __init__(self, windows: dict[tuple[int, ...], set[int]], length: int, words: int):
        self.length, self.words, self.windows = length, words, windows
        self.block = min(2, length)
        self.free = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.ending = defaultdict(list)
        for window in windows:
            for end in range(self.block, length + 1):
                key = self.key(window, end)
                self.shift[key] = min(self.shift.get(key, self.free), length - end)
            self.ending[self.key(window, length)].append(window)

    def key(self, words: tuple[int, ...] | list[int], end: int) -> int:
        """The number of the block of words before place ``end``."""
        return words[end - 1] if self.block == 1 else words[end - 2] * self.words + words[end - 1]

    def search(self, text: list[int]) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Start and window of every occurrence; words that no item has are -1."""
        shift, free, length, base, pair = self.shift.get, self.free, self.length, self.words, self.block == 2
        end, size = length, len(text)
        while end <= size:
            last = text[end - 1]
            if last < 0:  # no window holds this word
                end += length
                continue
            key = text[end - 2] * base + last if pair else last
            jump = shift(key, free)
            if jump:
                end += jump
                continue
            for window in self.ending[key]:
                if tuple(text[end - length : end]) == window:
                    yield end - length, window
            end += 1


class BenchmarkSearch:
    """Search over the windows of many items, with one set of tables for each window length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        words, offsets = words_of(texts, ALNUM_WORDS)
        coded = words.dictionary_encode()
        self.vocabulary, codes = coded.dictionary, coded.indices.to_pylist()
        self.names = [name for name, _ in items]
        by_length = defaultdict(lambda: defaultdict(set))
        for item, (start, stop) in enumerate(zip(offsets, offsets[1:])):
            size = min(window, stop - start)
            for at in range(start, stop - size + 1 if size else start):
                by_length[size][tuple(codes[at : at + size])].add(item)
        self.tables = [WuManber(windows, size, len(self.vocabulary) + 1) for size, windows in by_length.items()]

    def find(self, texts: pa.Array) -> list[pa.Array]:
        """Word count, hit word spans (merged, in order) and names of the items found, for every row."""
        words, offsets = words_of(texts, ALNUM_WORDS)
        codes = pc.index_in(words, value_set=self.vocabulary).fill_null(-1).to_numpy().tolist()
        spans, names = [], []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            text, hits, items = codes[start:stop], [], set()
            for table in self.tables:
                for at, window in table.search(text):
                    hits.append((at, at + table.length))
                    items |= table.windows[window]
            spans.append(merged(hits))
            names.append(sorted({self.names[i] for i in items}))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return [pa.array(np.diff(offsets), pa.int64()), pa.array(spans, kind), pa.array(names, pa.list_(pa.string()))]


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The spans in order, joined where they overlap or touch."""
    out: list[dict[str, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"start": start, "stop": stop})
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add to every document ``n_words``, the hit word ``spans`` and the ``items`` whose windows occur in it.

    Case of A-Z and all that is no letter or digit within ASCII are ignored.  ``items`` are ids as sorted strings.
    A null or empty text has no words; items without words or without an id are left out; without items nothing is
    hit.  Repeated rows are each searched.  Items beyond ``TABLE_BYTES`` are searched in further passes over the
    documents, so no table outgrows a worker.
    """
    keep = docs.columns if keep is None else keep
    usable = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text")).dropna()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // TABLE_BYTES) + 1
    spark = docs.sparkSession

    def search(source: DataFrame, part: int, keep: list[str]) -> DataFrame:
        mine = usable.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == part)
        shared = spark.sparkContext.broadcast([tuple(row) for row in mine.collect()])

        def make():
            tables = BenchmarkSearch(shared.value, window)

            def work(batch: pa.RecordBatch) -> Iterator:
                done = 0
                for texts in portions(batch.column(text)):
                    yield batch.slice(done, len(texts)), tables.find(texts)
                    done += len(texts)

            return work

        return map_columns(source, make, FOUND, keep)

    if passes == 1:
        return search(docs, 0, keep)
    # Rows are told apart by their content, as ids may repeat; equal rows have equal results.
    keyed = docs.withColumn("_row", F.sha2(F.to_json(F.struct(*docs.columns)), 256))
    parts = [search(keyed, part, ["_row"]).dropDuplicates(["_row"]) for part in range(passes)]
    found = reduce(DataFrame.unionByName, parts).groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    joined = keyed.select("_row", *[c for c in keep if c not in ("n_words", "spans", "items")]).join(found, "_row").drop("_row")

    def merge(batch: pa.RecordBatch) -> Iterator:
        spans = [merged([(s["start"], s["stop"]) for s in row]) for row in batch.column("spans").to_pylist()]
        yield batch, [pa.array(spans, batch.schema.field("spans").type)]

    return map_columns(joined, lambda: merge, "spans array<struct<start:bigint,stop:bigint>>", joined.columns)
