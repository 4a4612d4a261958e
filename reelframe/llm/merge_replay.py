"""Byte-level BPE by replaying the merge ranks over all distinct pieces of a slice of the corpus at once.

Instead of merging word by word, the pieces of a batch stand in one symbol
array.  An index from each mergeable pair to the places where it occurs is
worked off in rank order; a merge touches only the merged places and their
two neighbours.  Spark deals out the corpus, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelframe.llm.arrow_text import map_columns, portions, runs
from reelframe.llm.pieces import PieceIds

#: Ids decoded at once inside a task.
ID_PORTION = 500_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the text form: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class MergeReplay:
    """Encodes lists of pieces by one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.fromiter(sorted(pairs), np.int64, len(pairs))
        self.merged = np.fromiter((pairs[p] for p in self.pairs.tolist()), np.int64, len(pairs))

    def merged_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens merges into, or -1."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one piece after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        count = int(ends[-1]) if len(ends) else 0
        symbol = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        # Neighbours inside a piece; the place ``count`` stands for none.
        right, left = np.arange(1, count + 2), np.arange(-1, count)
        right[ends - 1], left[ends - sizes] = count, count
        symbol = np.r_[symbol, -1]
        rank = np.full(count + 1, -1)
        inner = np.flatnonzero(right[:count] < count)
        rank[inner] = self.merged_rank(symbol[inner], symbol[inner + 1])
        places = self.index(rank, np.flatnonzero(rank >= 0))
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            now = heapq.heappop(waiting)
            at = np.unique(np.asarray(places.pop(now), np.int64))
            at = self.apart(at[rank[at] == now], right)
            if not len(at):
                continue
            gone = right[at]
            symbol[at], symbol[gone], rank[gone] = now, -1, -1
            right[at] = right[gone]
            left[right[at]] = at
            before = left[at]
            touched = np.concatenate([at, before[before < count]])
            rank[touched] = self.merged_rank(symbol[touched], symbol[right[touched]])
            for new, place in zip(rank[touched].tolist(), touched.tolist()):
                if new >= 0:
                    if new not in places:
                        heapq.heappush(waiting, new)
                    places[new].append(place)
        kept = symbol[:count] >= 0
        return symbol[:count][kept].astype(np.int32), np.diff(np.r_[0, np.cumsum(kept)][np.r_[0, ends]])

    @staticmethod
    def index(rank: np.ndarray, at: np.ndarray) -> defaultdict[int, list[int]]:
        """The places of every mergeable pair, by the rank of its merge."""
        at = at[np.argsort(rank[at], kind="stable")]
        cuts = np.flatnonzero(np.diff(rank[at])) + 1
        found = defaultdict(list)
        if len(at):
            found.update((int(rank[part[0]]), part.tolist()) for part in np.split(at, cuts))
        return found

    @staticmethod
    def apart(at: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where occurrences overlap, as in a run of one letter, keep every second one from the left."""
        if not np.any(right[at[:-1]] == at[1:]):
            return at
        kept, taken = [], -1
        for place in at.tolist():
            if place != taken:
                kept.append(place)
                taken = int(right[place])
        return np.asarray(kept, np.int64)


@lru_cache(2)
def replayed_pieces(lines: bytes) -> PieceIds:
    """Piece memory of a worker for one rank file."""
    return PieceIds(MergeReplay(read_ranks(lines)).encode)


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of every whole text, as the rank table's own encoder gives them, without special tokens.

    ``ranks`` is the content of a rank file.  ``keep`` lists the columns to return beside ``ids`` (default: all).
    A null or empty text has an empty list; repeated rows each get theirs; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        book = replayed_pieces(shared.value)

        def work(batch: pa.RecordBatch) -> Iterator:
            done = 0
            for texts in portions(batch.column(text)):
                values, offsets = book.encode_texts(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                yield batch.slice(done, len(texts)), [lists]
                done += len(texts)

        return work

    return map_columns(docs, make, f"`{ids}` array<int>", docs.columns if keep is None else keep)


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add the bytes that each list of token ids stands for (a null list: no bytes)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        tokens = sorted(read_ranks(shared.value).items(), key=lambda x: x[1])
        sizes = np.zeros(tokens[-1][1] + 1, np.int64)
        sizes[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        table, starts = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8), np.cumsum(sizes) - sizes

        def work(batch: pa.RecordBatch) -> Iterator:
            lists = batch.column(ids)
            ends = np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            start = 0
            while start < len(lists):
                limit = (ends[start - 1] if start else 0) + ID_PORTION
                stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
                part = lists.slice(start, stop - start)
                values = part.flatten().to_numpy(zero_copy_only=False)
                counts = np.diff(np.r_[ends[start - 1] if start else 0, ends[start:stop]])
                size = sizes[values]
                data = table[runs(starts[values], size)]
                offsets = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(counts)]].astype(np.int32)
                out = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield batch.slice(start, len(part)), [out]
                start = stop

        return work

    return map_columns(df, make, f"`{decoded}` binary", df.columns if keep is None else keep)
