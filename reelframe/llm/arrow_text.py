"""Vectorised text handling on Arrow columns, shared by the corpus operators.

An Arrow text column is one flat byte buffer with row offsets, so words,
hashes and look-ups run over a whole batch at once instead of per row.
"""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once inside a task; a longer text is handled alone.
PORTION = 4_000_000
#: Applications whose workers have this package.
SHIPPED: set[str] = set()


def byte_table(separators: str) -> np.ndarray:
    """Byte map that lower-cases A-Z and turns every byte matching a class of ASCII ``separators`` into a space."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[np.frombuffer(separators.encode("ascii"), np.uint8)] = 32
    return table


#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
ALNUM_WORDS = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Words are whatever stands between ASCII white space.
SPACED_WORDS = byte_table("\t\n\x0b\x0c\r ")


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets from 0; a null row is empty."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def portions(texts: pa.Array, limit: int = PORTION) -> Iterator[pa.Array]:
    """The column in slices of at most ``limit`` bytes, or one row where a single text is longer."""
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the rows as one binary array, and the word offsets of the rows."""
    data, offsets = text_buffer(texts)
    return split_words(table[data], offsets)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of rows whose bytes between words are all spaces, and the word offsets of the rows."""
    inside = data != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    ends = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(np.flatnonzero(last) + 1 - starts, out=ends[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, offsets)


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after another."""
    counts = counts.astype(np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values and, for each value, its place among them."""
    coded = pc.dictionary_encode(values)
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have, whatever its columns are called."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def ship_package(context: SparkContext) -> None:
    """Let the workers import this package where it isn't installed, executors that join later included."""
    package = Path(__file__).resolve().parents[1]
    if context.applicationId in SHIPPED or not package.is_dir():
        return
    SHIPPED.add(context.applicationId)
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"  # Spark serves it to the executors
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))


def map_columns(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], Iterator[tuple[pa.RecordBatch, Sequence[pa.Array]]]]],
    adds: str,
    keep: Sequence[str],
) -> DataFrame:
    """The ``keep`` columns of ``df`` with the columns that ``adds`` declares, computed per Arrow batch.

    ``make`` runs once per task and returns the function for its batches, which yields slices of the batch with
    the new columns for them.  A kept column whose name an added one takes is replaced.
    """
    added = StructType.fromDDL(adds)
    kept = [c for c in keep if c.lower() not in {f.name.lower() for f in added}]
    schema = StructType([StructField(c, df.schema[c].dataType, True) for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                for rows, columns in work(batch):
                    yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *columns], schema.names)

    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(run, schema)
