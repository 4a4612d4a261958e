import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelframe.operators.captures import with_class
from reelframe.operators.videos import video_table
from reelframe.sources.tables import SCHEMAS, VIDEO_COLUMNS, read_table
from reelframe.streaming import jobs as sj


def posted_ids(responses):
    """Ids of the posts in successful responses, read plainly."""
    found = set()
    for r in responses:
        if r.response_class != "ok":
            continue
        body = json.loads(r.body)
        if r.engine == "api":
            found |= {p.get("id") for p in body.get("itemList") or [] if isinstance(p, dict)}
        elif r.engine == "tikwm":
            data = body.get("data")
            posts = data if isinstance(data, list) else (data or {}).get("videos") or []
            found |= {p.get("video_id") or p.get("id") for p in posts if isinstance(p, dict)}
    return {str(i) for i in found if i not in (None, "")}


def test_new_posts_join_a_table_that_has_rows(spark, odd_dir, tmp_path):
    folder, work = str(tmp_path / "data"), str(tmp_path / "work")
    responses = read_table(spark, odd_dir, "batch_captures")
    held = video_table(read_table(spark, odd_dir, "video_exports")).select(*VIDEO_COLUMNS, F.lit(True).alias("was_stored"))
    held.write.parquet(f"{work}/videos")
    before = {r.video_id: r.video_playcount for r in held.collect()}
    classed = with_class(responses).collect()
    wanted = posted_ids(classed)
    new = sorted(wanted - set(before))
    assert new

    early, late = responses.where("capture_id % 2 = 0"), responses.where("capture_id % 2 = 1")
    early.repartition(2).write.parquet(f"{folder}/batch_captures.parquet")
    sj.stream_feed_videos(spark, folder, work)
    # Another job stores one of the videos that arrive next.
    other = next(i for i in new if i not in posted_ids(r for r in classed if r.capture_id % 2 == 0))
    held.limit(1).withColumn("video_id", F.lit(other)).write.mode("append").parquet(f"{work}/videos")
    late.write.mode("append").parquet(f"{folder}/batch_captures.parquet")
    rows = sj.stream_feed_videos(spark, folder, work).collect()
    # The same responses arrive once more.
    early.write.mode("append").parquet(f"{folder}/batch_captures.parquet")
    assert sorted(sj.stream_feed_videos(spark, folder, work).collect()) == sorted(rows)

    assert len({r.video_id for r in rows}) == len(rows)
    assert {r.video_id for r in rows} == wanted | set(before)
    assert {r.video_id: r.video_playcount for r in rows if r.was_stored and r.video_id != other} == before
    assert {r.video_id for r in rows if not r.was_stored} == set(new) - {other}
    failed = {(r.capture_id, r.response_class) for r in spark.read.parquet(f"{work}/failed").collect()}
    assert failed == {(r.capture_id, r.response_class) for r in classed if r.response_class != "ok"}


def test_table_starts_with_the_exports(spark, sf_dir):
    rows = sj.stream_feed_videos(spark, sf_dir).collect()
    stored = {r.video_id for r in video_table(read_table(spark, sf_dir, "video_exports")).select("video_id").collect()}
    assert {r.video_id for r in rows if r.was_stored} == stored
    assert {r.video_id for r in rows} == stored | posted_ids(with_class(read_table(spark, sf_dir, "batch_captures")).collect())


def assert_passed_on(items, passed):
    """Every video once at least, never twice within two days, and all items without an id."""
    def video(item):
        try:
            value = json.loads(item)
        except ValueError:
            return None
        return (str(value["id"]) if value.get("id") is not None else None) or None if isinstance(value, dict) else None

    source = {r.item_seq: (video(r.item), r.dataset_id, r.received_at) for r in items}
    got = {r.item_seq: (r.video_id, r.dataset_id, r.received_at) for r in passed}
    assert len(got) == len(passed) and all(source[k] == v for k, v in got.items())
    assert {k for k, v in source.items() if v[0] is None} == {k for k, v in got.items() if v[0] is None}
    assert {v[0] for v in source.values()} == {v[0] for v in got.values()}
    times = {}
    for name, _, at in sorted(got.values(), key=lambda v: v[2]):
        assert name is None or name not in times or at - times[name] > dt.timedelta(days=2)
        times[name] = at


@pytest.mark.parametrize("table", ["sf_dir", "odd_dir"])
def test_items_are_passed_on_once(spark, table, request):
    folder = request.getfixturevalue(table)
    assert_passed_on(read_table(spark, folder, "scraper_items").collect(), sj.stream_fresh_items(spark, folder).collect())


def test_videos_are_forgotten_after_their_time(spark, tmp_path):
    folder, work = str(tmp_path / "data"), str(tmp_path / "work")
    start = dt.datetime(2026, 1, 1)
    # One drop a day: "daily" each day, a video of that day, and an item without an id.
    ids = [(day, item) for day in range(12) for item in ('{"id": "daily"}', f'{{"id": {day}}}', "[]")]
    rows = [(n, "d", "f", start + dt.timedelta(days=day), item) for n, (day, item) in enumerate(ids)]
    passed = []
    for day in range(12):
        today = spark.createDataFrame(rows[3 * day : 3 * day + 3], SCHEMAS["scraper_items"])
        today.coalesce(1).write.mode("append").parquet(f"{folder}/scraper_items.parquet")
        if day % 3 == 2:
            passed = sj.stream_fresh_items(spark, folder, work, files_per_batch=1).collect()
    everything = read_table(spark, folder, "scraper_items").collect()
    assert_passed_on(everything, passed)
    assert 1 < sum(r.video_id == "daily" for r in passed) < 5
    state = spark.read.format("statestore").load(f"{work}/checkpoint")
    assert 0 < state.count() < 16  # of 25 keys
    # An item that arrives again long after is late, and isn't passed on a second time.
    spark.createDataFrame(rows[:3], SCHEMAS["scraper_items"]).write.mode("append").parquet(f"{folder}/scraper_items.parquet")
    assert sorted(sj.stream_fresh_items(spark, folder, work).collect()) == sorted(passed)


def test_keys_that_appear_later_get_columns(spark, tmp_path):
    folder, work = str(tmp_path / "data"), str(tmp_path / "work")
    drops = [
        ['{"id": 1, "who": {"name": "a"}, "tags": [{"t": "x"}], "gone": null}', "no object"],
        ['{"id": 2, "who": {"name": "b", "fans": 7}, "tags": [{"t": "y", "n": 1}], "gone": 5, "a-b": true}'],
        ['{"id": "three", "who": {"name": "c"}}'],
    ]
    for day, items in enumerate(drops):
        rows = [(10 * day + n, "d", "f", dt.datetime(2026, 1, 1), item) for n, item in enumerate(items)]
        spark.createDataFrame(rows, SCHEMAS["scraper_items"]).coalesce(1).write.mode("append").parquet(f"{folder}/scraper_items.parquet")
        table = sj.stream_scraper_items(spark, folder, work)
    got = {r.item_seq: r.asDict(recursive=True) for r in table.collect()}
    assert sorted(got) == [0, 1, 10, 20]
    assert [got[k]["id"] for k in (0, 1, 10, 20)] == ["1", None, "2", "three"]
    assert [got[k]["who_name"] for k in (0, 10, 20)] == ["a", "b", "c"]
    assert [got[k]["who_fans"] for k in (0, 10, 20)] == [None, 7, None]
    assert (got[0]["gone"], got[10]["gone"], got[10]["a-b"], got[20]["a-b"]) == (None, 5, True, None)
    assert [got[k]["tags"] for k in (0, 10)] == [[{"t": "x", "n": None}], [{"t": "y", "n": 1}]]
    assert sorted(r.item_seq for r in sj.stream_scraper_items(spark, folder, work).collect()) == sorted(got)
