"""Token ids of whole texts, encoding each distinct piece of text once.

A byte-level BPE never merges across the pieces that its split pattern
cuts, so a text's ids are the ids of its pieces in order.  Pieces repeat a
great deal: a task encodes each new one once and looks the others up.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from reelframe.llm.arrow_text import distinct, runs, text_buffer

#: The pattern whose matches are the pieces (``piece_starts`` finds the same ones for a whole column).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces a worker remembers before it starts anew.
REMEMBERED = 600_000

OTHER, LETTER, NUMBER, SPACE, OUTSIDE = range(5)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    major = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters of two to four UTF-8 bytes that start at the places ``at``."""
    lead = data[at].astype(np.int32)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    points = lead & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        points[more] = points[more] << 6 | data[at[more] + k] & 0x3F
    return points


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte places where the split pattern's matches start, over all rows of a text buffer."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    chars = data[at]
    kind = character_kinds()[:256][chars]
    wide = np.flatnonzero(chars >= 0xC0)
    kind[wide] = character_kinds()[code_points(data, at[wide])]
    ends = np.searchsorted(at, offsets[1:][offsets[1:] > offsets[:-1]])
    if not len(ends):
        return at
    heads = np.r_[0, ends[:-1]]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    before[heads], after[ends - 1] = OUTSIDE, OUTSIDE
    joins = np.roll(chars == 32, 1)  # a plain space joins the run that follows it
    joins[heads] = False
    # White space before other text splits off its last character.
    start = np.where(kind == SPACE, (before != SPACE) | (after < SPACE), (kind != before) & ~joins)
    quote = np.flatnonzero(start & (chars == 39))
    room = ends[np.searchsorted(ends, quote, "right")] - quote
    one, two = (np.where(room > k, chars[np.minimum(quote + k, len(chars) - 1)], 0) for k in (1, 2))
    size = np.where(np.isin(one, list(b"stmd")), 2, 0)
    for a, b in (b"re", b"ve", b"ll"):
        size[(one == a) & (two == b)] = 3
    short, size, room = quote[size > 0], size[size > 0], room[size > 0]
    start[short + 1] = False
    follows = (short + size)[room > size]
    start[follows[kind[follows] == LETTER]] = True
    return at[start]


class PieceIds:
    """Ids of pieces, encoded once each and remembered for later batches of the worker."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` gives a list of pieces' ids, one piece after another, and the number of ids of each."""
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def places(self, pieces: list[bytes]) -> np.ndarray:
        """Where each of the distinct ``pieces`` stands in the memory, after encoding the new ones."""
        new = [p for p in pieces if p not in self.known]
        if new:
            if len(self.known) > REMEMBERED:
                self.forget()
                new = pieces
            ids, counts = self.encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids, self.counts = np.r_[self.ids, ids], np.r_[self.counts, counts]
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one row after another, and the row offsets in them; a null text has none."""
        data, offsets = text_buffer(texts)
        starts = piece_starts(data, offsets)
        ends = np.r_[starts, len(data)].astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        known, codes = distinct(pieces)
        at = self.places(known.to_pylist())[codes]
        counts = self.counts[at]
        ids = self.ids[runs((np.cumsum(self.counts) - self.counts)[at], counts)]
        return ids, np.r_[0, np.cumsum(counts)][np.searchsorted(starts, offsets)]


@lru_cache(2)
def library_pieces(tokenizer: bytes) -> PieceIds:
    """Ids by the tokenizers library for a byte-level BPE in its JSON form; special tokens' strings are plain text."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(tokenizer).model
    # The vocabulary writes each byte as one printable character: itself, or the next unused one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    written = dict(zip(sorted(set(range(256)) - set(printable)), range(256, 512)))

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokens = [[t.id for t in model.tokenize(p.decode("latin-1").translate(written))] for p in pieces]
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return np.fromiter(chain.from_iterable(tokens), np.int32, counts.sum()), counts

    return PieceIds(encode)
