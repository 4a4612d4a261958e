"""Removes lines and passages that an earlier document, or an earlier place of the same one, already has.

Lines are cut into sentences, which are normalised and hashed where their text
is.  A repeated passage may start and end anywhere in a line: it is found by the
shortest runs of sentences in it that are long enough.  A first pass shuffles
hashes alone and marks those that recur in a bitmap of fixed size; a second one
passes on the places that the bitmap doesn't rule out.  Per digest the earliest
place stays (smallest document id, then smallest offset), all others are cut out
of their texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrow_text import ALNUM_WORDS, map_columns, unused
from reelframe.llm.components import stored

#: Shorter text (headings, closings, legal notices) says too little to count as copied on its own.
#: A size is the normalised text's UTF-8 bytes, as many scripts put no spaces between words; a word has five at least.
LEAST_SIZE = 100
SPANS = "array<struct<start:bigint,stop:bigint>>"
ALNUM = ALNUM_WORDS.tobytes()
#: Up to the end of a sentence, with closing quotes and brackets and the space behind it, or of the line.
MARKS = ".!?\u2026\u3002\uff01\uff1f\u0964\u061f"
SENTENCE = re.compile(rf"[^\n{MARKS}]*(?:[{MARKS}]+[\"')\]\u201d\u2019\u00bb\u300d]*[^\S\n]*\n?|\n|\Z)")
#: Size of the bitmap.  Hashes that share a bit cost some places too many in the shuffle, never a result.
FILTER_BITS = 1 << 27
#: A digest with more than this share of all repeated places is dealt out to several tasks.
HOT_SHARE = 0.001


def digest_of(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def normalised(text: str) -> tuple[bytes, int]:
    """The text without case of A-Z, punctuation and spacing (unless it has nothing but punctuation), and its size."""
    plain = text.encode("utf-8", "replace")
    words = plain.translate(ALNUM).split() or plain.split()
    normal = b" ".join(words)
    return normal, max(len(normal), 5 * len(words))


def passage_digests(text: str, least_size: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, stop (characters) and digest of the shortest runs of sentences that are long enough together.

    There is one for every sentence that such a run starts or ends with.  They cover every sentence of a repeated
    passage, whatever stands around it.  Blank lines count for nothing.
    """
    sentences = []
    for match in SENTENCE.finditer(text):
        normal, size = normalised(match.group())
        if normal:
            sentences.append((*match.span(), digest_of(normal), size))

    def run(first: int, last: int) -> tuple[int, int, bytes]:
        digest = sentences[first][2]
        if first < last:
            digest = digest_of(b"".join(x[2] for x in sentences[first : last + 1]))
        return sentences[first][0], sentences[last][1], digest

    first = size = 0
    for last, sentence in enumerate(sentences):
        size += sentence[3]
        if size < least_size and first:
            yield run(first - 1, last)
        while size >= least_size:
            yield run(first, last)
            size -= sentences[first][3]
            first += 1


def short_line_digests(text: str, least_size: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, stop and digest of every line that isn't blank and too short to be cut on its own."""
    start = 0
    for line in text.split("\n"):
        stop = min(start + len(line) + 1, len(text))
        normal, size = normalised(line)
        if normal and size < least_size:
            yield start, stop, digest_of(b"line " + normal)
        start = stop


def recurring(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the ``hash`` values that occur more than once."""
    repeated = hashes.groupBy("hash").count().where("count > 1")
    bit = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    parts = repeated.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for part, bits in parts.collect():  # all parts together have FILTER_BITS bits
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def repeated_places(places: DataFrame) -> DataFrame:
    """The rows of ``places`` (``digest``, ``place``) whose digest has an earlier place.

    A digest that very many rows share is cut into parts, so that no task gets them all.
    """
    repeated = places.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated, "repeated")
    share = (repeated.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE + 1
    # Fewer than 1 / HOT_SHARE digests have such a share.
    hot = F.broadcast(repeated.where(F.col("n") > share).select("digest", F.ceil(F.col("n") / share).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = places.join(hot, "digest", "left").withColumn("part", F.pmod(F.xxhash64("place"), parts).cast("int")).drop("parts")
    firsts = repeated.join(hot, "digest", "left").select("digest", "first", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return dealt.join(firsts, ["digest", "part"]).where("first != place").drop("first", "part")


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_size: int = LEAST_SIZE, short_repeats: bool = False
) -> DataFrame:
    """Every row of ``docs`` with repeated lines and passages cut from ``text``, and the cut spans in ``removed``.

    ``removed`` holds character offsets in the original text, in order; it is empty where nothing was cut.  Text is cut
    only where equal text of ``least_size`` stands earlier.  With ``short_repeats`` a column of that name lists the
    shorter lines that stand earlier too; they stay in the text, as headings and notices do no harm.

    Rows without an id rank after all others.  Rows equal in id and text are one document: they all come back alike.
    A null text stays null.  Columns named like the added ones are replaced.
    """

    def runs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
        """Hashes of all runs of sentences and short lines, their rows, and the columns that describe them."""
        found = []
        for k, text in enumerate(rows.column("text").to_pylist()):
            found += [(k, False, *x) for x in passage_digests(text, least_size)]
            if short_repeats:
                found += [(k, True, *x) for x in short_line_digests(text, least_size)]
        at, *columns = zip(*found) if found else [()] * 5
        types = [pa.bool_(), pa.int64(), pa.int64(), pa.binary(16)]
        columns = [pa.array(values, kind) for values, kind in zip(columns, types)]
        hashes = np.frombuffer(columns[-1].buffers()[1] or b"", np.int64)[: 2 * len(at) : 2]
        return hashes, np.array(at, np.int64), [*columns[:-1], columns[-1].cast(pa.binary())]

    def hashed(batch: pa.RecordBatch) -> Iterator:
        for start in range(0, batch.num_rows, 512):
            yield batch.slice(0, 0), [pa.array(runs(batch.slice(start, 512))[0])]

    def filtered(batch: pa.RecordBatch) -> Iterator:
        bitmap = shared.value
        for start in range(0, batch.num_rows, 512):
            rows = batch.slice(start, 512)
            hashes, at, columns = runs(rows)
            bits = hashes % FILTER_BITS
            kept = pa.array(np.flatnonzero(bitmap[bits >> 3] >> (bits & 7) & 1))
            yield rows.select(["key"]).take(pa.array(at).take(kept)), [c.take(kept) for c in columns]

    def opens(span: Column, k: Column) -> Column:
        return F.coalesce(F.get("removed", k - 1)["stop"] < span["start"], F.lit(True))

    def closes(span: Column, k: Column) -> Column:
        return F.coalesce(F.get("removed", k + 1)["start"] > span["stop"], F.lit(True))

    def spans(short: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("short") == short, F.struct("place.start", "stop"))))

    # Runs overlap; in order of their starts their stops never fall.
    ends = F.filter("removed", opens), F.filter("removed", closes)
    merged = F.zip_with(*ends, lambda a, b: F.struct(a["start"].alias("start"), b["stop"].alias("stop")))
    # A document is known by its id and a hash of its text, as ids may be null or repeated.
    key = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    texts = docs.where(F.col(text).isNotNull()).select(key.alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(recurring(map_columns(texts, lambda: hashed, "hash bigint", [])))
    found = map_columns(texts, lambda: filtered, "short boolean, start bigint, stop bigint, digest binary", ["key"])
    places = found.select("digest", F.struct("key.*", "start").alias("place"), "stop", "short")
    cut = (
        repeated_places(stored(places, "places"))
        .groupBy(F.struct("place.last", "place.id", "place.hash").alias("key"))
        .agg(spans(False).alias("removed"), spans(True).alias("short_repeats"))
        .withColumn("removed", merged)
    )
    added = ["removed", "short_repeats"] if short_repeats else ["removed"]
    kept = docs.drop(*added)
    own = unused(kept, "key")
    joined = kept.withColumn(own, key).join(cut.select(F.col("key").alias(own), *added), own, "left")
    joined = joined.select(*kept.columns, *[F.coalesce(c, F.array().cast(SPANS)).alias(c) for c in added])
    if short_repeats:
        uncut = F.filter("short_repeats", lambda x: ~F.exists("removed", lambda y: (y["start"] <= x["start"]) & (x["stop"] <= y["stop"])))
        joined = joined.withColumn("short_repeats", uncut)
    return cut_spans(joined, text, "removed").select(*kept.columns, *added)


def cut_spans(docs: DataFrame, text: str, spans: str) -> DataFrame:
    """Take the character ``spans`` (in order, not overlapping) out of ``text``."""

    def work(batch: pa.RecordBatch) -> Iterator:
        texts, cuts = batch.column(text), batch.column(spans)
        rows = np.flatnonzero(cuts.value_lengths().to_numpy())
        if len(rows):
            changed = []
            for whole, removed in zip(texts.take(pa.array(rows)).to_pylist(), cuts.take(pa.array(rows)).to_pylist()):
                edges = [0, *(x for span in removed for x in (span["start"], span["stop"])), len(whole)]
                changed.append("".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            mask = np.zeros(len(texts), bool)
            mask[rows] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(changed, texts.type))
        yield batch, [texts]

    return map_columns(docs, lambda: work, f"`{text}` string", docs.columns)
