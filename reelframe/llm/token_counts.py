"""Token counts of the sections of documents, with every document encoded once and whole.

Encoding sections apart would give other tokens at their borders.  Here the
tokens' places in the whole text are matched with the sections' places, and
a token that crosses a border is allotted by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import map_columns, portions, text_buffer
from reelframe.llm.pieces import library_pieces

RULES = ("start", "end", "share")
COUNTED = "array<struct<name:string,start:bigint,stop:bigint,n_tokens:double>>"


def token_sizes(tokenizer: bytes) -> np.ndarray:
    """Bytes that each token id stands for; the vocabulary writes one character per byte."""
    from tokenizers import Tokenizer

    book = Tokenizer.from_buffer(tokenizer).get_vocab(with_added_tokens=False)
    sizes = np.zeros(max(book.values()) + 1, np.int64)
    sizes[list(book.values())] = [len(token) for token in book]
    return sizes


def allot(ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the byte places where tokens end and where sections start and stop.

    ``start`` gives a token to the section that holds its first byte, ``end`` to that of its last byte, ``share``
    splits it by its bytes.
    """
    if rule == "share":
        place = np.r_[0, ends]
        return np.interp(stops, place, np.arange(len(place))) - np.interp(starts, place, np.arange(len(place)))
    marks = np.r_[0, ends][:-1] if rule == "start" else ends - 1
    return (np.searchsorted(marks, stops) - np.searchsorted(marks, starts)).astype(float)


def count_section_tokens(
    docs: DataFrame, sections: str, tokenizer: bytes, rule: str = "start", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_tokens`` of the whole text and ``counts``, the ``sections`` with their number of tokens.

    ``sections`` is a column of type array<struct<name, start, stop>>, in characters from 0; sections may leave gaps
    or overlap, and where they part the text under ``start`` or ``end`` their counts add up to ``n_tokens``.  A null
    or empty text has no tokens, a null list no sections, and places beyond the text count as its end.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        book, sizes = library_pieces(shared.value), token_sizes(shared.value)

        def work(batch: pa.RecordBatch) -> Iterator:
            done = 0
            for texts in portions(batch.column(text)):
                rows = batch.slice(done, len(texts))
                done += len(texts)
                ids, offsets = book.encode_texts(texts)
                data, edges = text_buffer(texts)
                ends = np.cumsum(sizes[ids])
                chars = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
                heads = np.searchsorted(chars, edges)
                lists = rows.column("_sections")
                per_row = np.diff(np.r_[0, np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)))]).astype(np.int64)
                flat = lists.flatten()
                owner = np.repeat(np.arange(len(rows)), per_row)
                places = [flat.field(name).fill_null(0).to_numpy(zero_copy_only=False) for name in ("start", "stop")]
                starts, stops = (chars[np.clip(heads[owner] + p, heads[owner], heads[owner + 1])] for p in places)
                counts = allot(ends, starts, np.maximum(starts, stops), rule)
                fields = [flat.field("name"), *(pa.array(p) for p in places), pa.array(counts)]
                out = pa.StructArray.from_arrays(fields, ["name", "start", "stop", "n_tokens"])
                cuts = pa.array(np.r_[0, np.cumsum(per_row)].astype(np.int32))
                yield rows, [pa.array(np.diff(offsets), pa.int64()), pa.ListArray.from_arrays(cuts, out)]

        return work

    typed = docs.withColumn("_sections", F.col(sections).cast("array<struct<name:string,start:bigint,stop:bigint>>"))
    return map_columns(typed, make, f"n_tokens bigint, counts {COUNTED}", docs.columns if keep is None else keep)


def line_sections(docs: DataFrame, text: str = "text", sections: str = "sections") -> DataFrame:
    """Add the lines of ``text`` as sections that part it: named by their number from 0, line break included."""

    def work(batch: pa.RecordBatch) -> Iterator:
        for start in range(0, batch.num_rows, 1024):
            rows = batch.slice(start, 1024)
            sizes = [[len(line) + 1 for line in t.split("\n")] if t else [] for t in rows.column(text).to_pylist()]
            ends = [np.cumsum(x) for x in sizes]
            for x in ends:
                x[-1:] -= 1
            counts = np.array([len(x) for x in ends])
            stops = np.concatenate(ends).astype(np.int64)
            starts = np.concatenate([np.r_[0, x[:-1]] if len(x) else x for x in ends]).astype(np.int64)
            names = np.concatenate([np.arange(n) for n in counts]).astype(np.int64)
            fields = [pa.array(names).cast(pa.string()), pa.array(starts), pa.array(stops)]
            cuts = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
            yield rows, [pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["name", "start", "stop"]))]

    return map_columns(docs, lambda: work, f"`{sections}` array<struct<name:string,start:bigint,stop:bigint>>", docs.columns)
