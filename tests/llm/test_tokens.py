import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelframe.llm import merge_replay, queries, token_counts, token_shards
from reelframe.llm.arrow_text import text_buffer
from reelframe.llm.pieces import SPLIT_PATTERN, piece_starts
from reelframe.sources.storage import new_work_dir

TEXT = st.text(st.one_of(st.sampled_from("'strevldm \n\t  a1½!-漢\U0001f600"), st.characters(codec="utf-8", max_codepoint=0x2FFF, exclude_categories=["Cn", "Cs"])), max_size=12)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(tokenizer):
    book = Tokenizer.from_buffer(tokenizer)
    book.encode_special_tokens = True
    return lambda text: book.encode(text or "", add_special_tokens=False)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | TEXT, min_size=1, max_size=4))
def test_pieces_are_the_matches_of_the_split_pattern(texts):
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    expected, base = [], 0
    for text in texts:
        expected += [base + len((text or "")[: m.start()].encode()) for m in regex.finditer(SPLIT_PATTERN, text or "")]
        base += len((text or "").encode())
    assert piece_starts(data, offsets).tolist() == expected


def test_merge_replay_gives_the_rank_encoders_ids_and_decodes_them(documents, ranks):
    book = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merge_replay.read_ranks(ranks), special_tokens={})
    rows = merge_replay.decode_ids(merge_replay.encode_texts(documents, ranks), ranks).collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.ids == book.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_merge_replay_keeps_repeated_rows_and_empty_tables(repeated, nothing, ranks):
    assert merge_replay.encode_texts(repeated, ranks).count() == 6
    assert merge_replay.decode_ids(merge_replay.encode_texts(nothing, ranks), ranks).count() == 0


def test_token_shards_return_every_document_in_id_order(spark, documents, tokenizer, library):
    path = new_work_dir(spark, "test-shards")
    token_shards.write_token_shards(documents, path, tokenizer, end_id=0)
    expected, start = {}, 0
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library(row.text).ids, 0], "<u4")
        expected[row.doc_id] = (start, len(ids), ids.tobytes())
        start += len(ids)
    got = {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in token_shards.read_documents(spark, path).collect()}
    assert got == expected
    sequence = np.frombuffer(b"".join(x[2] for x in expected.values()), "<u4")
    for token in (0, int(sequence[5]), 50_000):
        found = sorted(r.position for r in token_shards.find_token(spark, path, token).collect())
        assert found == np.flatnonzero(sequence == token).tolist()
        assert sum(r.occurrences for r in token_shards.count_token(spark, path, token).collect()) == len(found)
    assert zlib.crc32(sequence.tobytes()) >= 0


def test_token_shards_take_null_and_repeated_ids_and_no_rows(spark, repeated, nothing, tokenizer):
    for table, count in ((repeated, 6), (nothing, 0)):
        path = new_work_dir(spark, "test-shards")
        token_shards.write_token_shards(table, path, tokenizer, end_id=0)
        rows = token_shards.read_documents(spark, path).orderBy("start").collect()
        assert [r.doc_id for r in rows] == [None, None, 1, 5, 5, 5][:count]


@pytest.mark.parametrize("width,size", [(1, 1), (3, 0), (5, 3000), (16, 512), (17, 4000)])
def test_wavelet_matrix_answers_like_the_sequence(width, size):
    ids = np.random.default_rng(width).integers(0, min(1 << width, 200), size)
    matrix = token_shards.WaveletMatrix.of(ids, width)
    assert matrix.restore().tolist() == ids.tolist()
    assert all(matrix.access(k) == ids[k] for k in range(0, size, 61))
    for token in {*ids[:4].tolist(), 0, (1 << width) - 1, 1 << width}:
        assert matrix.rank(token, size // 2) == (ids[: size // 2] == token).sum()
        if token < 1 << width:
            assert matrix.select(token).tolist() == np.flatnonzero(ids == token).tolist()


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_counts_follow_the_rule(documents, tokenizer, library, rule):
    counted = token_counts.count_section_tokens(token_counts.line_sections(documents), "sections", tokenizer, rule)
    for row in counted.collect():
        text = row.text or ""
        assert row.n_tokens == len(library(text).ids)
        assert "".join(text[c.start : c.stop] for c in row.counts) == text
        assert len(row.counts) == (text.count("\n") + 1 if text else 0)
        assert sum(c.n_tokens for c in row.counts) == pytest.approx(row.n_tokens)
        if text.isascii() and len(text) < 2000:
            spans = library(text).offsets
            for c in row.counts:
                shares = {
                    "start": [c.start <= a < c.stop for a, b in spans],
                    "end": [c.start < b <= c.stop for a, b in spans],
                    "share": [max(0, min(b, c.stop) - max(a, c.start)) / (b - a) for a, b in spans],
                }
                assert c.n_tokens == pytest.approx(sum(shares[rule]))


def test_sections_may_be_null_overlap_or_reach_beyond_the_text(spark, tokenizer):
    kind = "text string, places array<struct<name:string,start:int,stop:int>>"
    rows = [("one two three", [("a", 0, 7), ("b", 4, 99), (None, None, 3)]), ("one", None), (None, [("c", 0, 5)])]
    got = token_counts.count_section_tokens(spark.createDataFrame(rows, kind).coalesce(1), "places", tokenizer).collect()
    assert [[c.n_tokens for c in r.counts] for r in got] == [[2, 1, 1], [], [0]]


def test_documents_without_text_have_no_line_and_no_tokens(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, ""), (3, None)], "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.line): r.n_tokens for r in queries.line_token_counts(spark, str(tmp_path)).collect()}
    assert got.keys() == {(1, 0), (1, 1), (2, None), (3, None)}
    assert got[2, None] == got[3, None] == 0 < got[1, 0]
