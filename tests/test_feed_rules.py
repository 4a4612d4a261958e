"""Stop rules of feed assembly on small made-up archives."""

import datetime as dt
import json

import pytest

from reelframe.operators import feeds as fd

SCHEMA = (
    "capture_id bigint, run_id string, engine string, endpoint string, target string, parent_id string, "
    "pass_no int, seq bigint, request_cursor string, http_status int, captured_at timestamp, body string"
)
T0 = dt.datetime(2026, 1, 1)


def page(cid, engine, endpoint, seq, body, cursor_in=None, target="t1", status=200, minute=None):
    return (cid, "r1", engine, endpoint, target, None, 0, seq, cursor_in, status,
            T0 + dt.timedelta(minutes=cid if minute is None else minute), json.dumps(body) if not isinstance(body, str) else body)


@pytest.fixture(params=[4096, 2], ids=["one block", "many blocks"], autouse=True)
def block_pages(request, monkeypatch):
    monkeypatch.setattr(fd, "BLOCK_PAGES", request.param)


def run(spark, rows, count=None):
    df = spark.createDataFrame(rows, SCHEMA)
    items, endings = fd.assemble(df, count=count)
    got_items = sorted((r["target"], r["feed_rank"], r["item_id"]) for r in items.collect())
    got_end = {(r["endpoint"], r["target"]): r["end_reason"] for r in endings.collect()}
    return got_items, got_end


def posts(*ids):
    return [{"id": i} for i in ids]


def test_exhausted_and_gap(spark):
    # Made-up pages: feed t1 ends with hasMore false; feed t2 lacks page 1 (capture incomplete).
    rows = [
        page(1, "api", "hashtag_videos", 0, {"statusCode": 0, "itemList": posts("a", "b"), "hasMore": True}),
        page(2, "api", "hashtag_videos", 1, {"statusCode": 0, "itemList": posts("c"), "hasMore": False}),
        page(3, "api", "hashtag_videos", 2, {"statusCode": 0, "itemList": posts("zz"), "hasMore": False}),
        page(4, "api", "hashtag_videos", 0, {"statusCode": 0, "itemList": posts("x"), "hasMore": True}, target="t2"),
        page(5, "api", "hashtag_videos", 2, {"statusCode": 0, "itemList": posts("y"), "hasMore": True}, target="t2"),
    ]
    items, ends = run(spark, rows)
    assert items == [("t1", 1, "a"), ("t1", 2, "b"), ("t1", 3, "c"), ("t2", 1, "x")]
    assert ends == {("hashtag_videos", "t1"): "exhausted", ("hashtag_videos", "t2"): "incomplete"}


def test_failed_page_retried_later(spark):
    # Made-up pages: page 1 first fails (429 body), a later retry of page 1 succeeds.
    rows = [
        page(1, "api", "sound_videos", 0, {"statusCode": 0, "itemList": posts("a"), "hasMore": True}),
        page(2, "api", "sound_videos", 1, "", status=429),
        page(3, "api", "sound_videos", 1, {"statusCode": 0, "itemList": posts("b"), "hasMore": False}),
    ]
    items, ends = run(spark, rows)
    assert items == [("t1", 1, "a"), ("t1", 2, "b")]
    assert ends == {("sound_videos", "t1"): "exhausted"}


def test_comments_dedup_and_nothing_new(spark):
    # Made-up comment pages: the second repeats a comment, the third brings nothing new.
    def cm(*ids):
        return [{"cid": i, "text": "t"} for i in ids]

    rows = [
        page(1, "api", "video_comments", 0, {"comments": cm("1", "2"), "has_more": 1, "cursor": "20"}, cursor_in="0"),
        page(2, "api", "video_comments", 1, {"comments": cm("2", "3"), "has_more": 1, "cursor": "40"}, cursor_in="20"),
        page(3, "api", "video_comments", 2, {"comments": cm("1", "3"), "has_more": 1, "cursor": "60"}, cursor_in="40"),
        page(4, "api", "video_comments", 3, {"comments": cm("9"), "has_more": 0, "cursor": "80"}, cursor_in="60"),
    ]
    items, ends = run(spark, rows)
    assert items == [("t1", 1, "1"), ("t1", 2, "2"), ("t1", 3, "3")]
    assert ends == {("video_comments", "t1"): "nothing_new"}


def test_mirror_trending_idle_snapshots_and_count(spark):
    # Made-up mirror trending snapshots: three in a row add nothing after the first.
    def snap(*ids):
        return {"code": 0, "msg": "success", "data": [{"video_id": i} for i in ids]}

    rows = [page(i + 1, "tikwm", "trending", i, snap(*(["a", "b"] if i == 0 else ["a"])), target="US") for i in range(5)]
    rows.append(page(9, "tikwm", "trending", 5, snap("late"), target="US"))
    items, ends = run(spark, rows)
    assert items == [("US", 1, "a"), ("US", 2, "b")]
    assert ends == {("trending", "US"): "nothing_new"}


def test_related_single_page_and_count_cut(spark):
    # Made-up related feed with two pages; only the first counts, cut at two items.
    rows = [
        page(1, "api", "related_videos", 0, {"statusCode": 0, "itemList": posts("a", "b", "c"), "hasMore": True}),
        page(2, "api", "related_videos", 1, {"statusCode": 0, "itemList": posts("d"), "hasMore": True}),
    ]
    items, ends = run(spark, rows, count=2)
    assert items == [("t1", 1, "a"), ("t1", 2, "b")]
    assert ends == {("related_videos", "t1"): "count_reached"}
