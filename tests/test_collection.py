"""Collection, save and report jobs: brute-force readings and merge properties."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from reelframe.operators import collection as col
from reelframe.plans import collection_jobs as colj
from tests.test_captures import loads


SCHEMA = (
    "capture_id bigint, run_id string, engine string, endpoint string, target string, parent_id string, "
    "pass_no int, seq bigint, request_cursor string, http_status int, captured_at timestamp, body string"
)


def test_comment_passes_merge(spark):
    # Made-up archive of one video: pass 0 (top first) and pass 1 (newest first).
    def pg(cid, pass_no, seq, ids, more, cursor):
        body = json.dumps({"comments": [{"cid": i} for i in ids], "has_more": more, "cursor": cursor})
        return (cid, "r1", "api", "video_comments", "v1", None, pass_no, seq, None if seq == 0 else str(seq * 20), 200,
                dt.datetime(2026, 1, 1, 0, cid), body)

    rows = [
        pg(1, 0, 0, ["a", "b"], 1, "20"),
        pg(2, 0, 1, ["c"], 0, "40"),
        pg(3, 1, 0, ["c", "d"], 1, "20"),
        pg(4, 1, 1, ["a", "b"], 1, "40"),
        pg(5, 1, 2, ["e"], 0, "60"),
    ]
    caps_df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["feed_rank"], r["item_id"], r["pass_no"]) for r in col.comment_passes(caps_df, None).collect())
    # Pass 1 adds d, then its second page brings nothing new and ends the pass.
    assert got == [(1, "a", 0), (2, "b", 0), (3, "c", 0), (4, "d", 1)]
    cut = sorted(r["item_id"] for r in col.comment_passes(caps_df, 2).collect())
    assert cut == ["a", "b"]


def first_rows(data_dir):
    v = pd.read_parquet(os.path.join(data_dir, "video_exports.parquet"))
    v = v[v.video_id.notna() & (v.video_id != "")].sort_values(["source_file", "line_no"], kind="stable")
    return v.drop_duplicates("video_id").set_index("video_id")


@pytest.mark.parametrize("job", [colj.save_feed_videos, colj.save_posts_from_pages], ids=["feeds", "pages"])
def test_saves_keep_stored_rows(spark, sf_dir, job):
    stored = first_rows(sf_dir)
    out = job(spark, sf_dir).toPandas()
    assert out.video_id.is_unique
    merged = out.set_index("video_id")
    for vid, row in stored.iterrows():
        assert merged.loc[vid, "source_file"] == row.source_file and merged.loc[vid, "line_no"] == row.line_no
    added = merged[~merged.index.isin(stored.index)]
    assert all(not f.endswith(".csv") for f in added.source_file)


def test_report_statuses(spark, sf_dir):
    rep = colj.collection_report(spark, sf_dir).toPandas()
    assert set(rep.status) <= {"skip", "ok", "rate-limit", "blocked", "error"}
    assert rep.request_id.is_unique
    assert (rep[rep.status.isin(["rate-limit", "blocked", "error"])].rows == 0).all()
    assert rep[rep.status.isin(["skip", "ok"])].file.notna().all()
    done = set(pd.read_parquet(os.path.join(sf_dir, "stored_files.parquet")).path)
    assert set(rep[rep.status == "skip"].file) <= done
    collected = colj.collect_targets(spark, sf_dir).toPandas()
    same = ["request_id", "kind", "target", "status", "rows"]
    assert sorted(map(tuple, collected[same].values.tolist())) == sorted(map(tuple, rep[same].values.tolist()))


REQUESTS = (
    "request_id bigint, kind string, raw string, requested_count int, date_start string, date_end string, requested_at timestamp"
)


def test_collected_outputs_hold_the_latest_run(spark, tmp_path):
    # Made-up archive: sound 11 is asked for twice, sound 22 was empty in its latest run and
    # sound 33 failed in its latest run; both had posts in a run before.  Video 7 has two comment
    # passes, one comment of them without an id.
    def cap(cid, run, endpoint, target, body, pass_no=0):
        return (cid, run, "api", endpoint, target, None, pass_no, 0, None, 200, dt.datetime(2026, 1, 1, 0, cid), json.dumps(body))

    def posts(*ids):
        return {"statusCode": 0, "itemList": [{"id": i} for i in ids], "hasMore": False}

    video = "7000000000000000007"
    rows = [
        cap(1, "r9", "sound_videos", "22", posts("old")),
        cap(2, "r9", "sound_videos", "33", posts("old")),
        cap(3, "r1", "sound_videos", "11", posts("a", "b", "c")),
        cap(4, "r1", "sound_videos", "22", posts()),
        cap(5, "r1", "sound_videos", "33", {"statusCode": 10101, "message": "refused"}),
        cap(6, "r1", "video_comments", video, {"comments": [{"cid": "1"}, {"text": "no id"}], "has_more": 0}),
        cap(7, "r1", "video_comments", video, {"comments": [{"cid": "1"}, {"cid": "2"}], "has_more": 0}, pass_no=1),
    ]
    when = dt.datetime(2026, 1, 2)
    asked = [(1, "sound", "11", 1), (2, "sound", "11", 2), (3, "sound", "22", 5), (4, "sound", "33", 5), (5, "comments", video, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "captures.parquet"))
    spark.createDataFrame([(*a, None, None, when) for a in asked], REQUESTS).write.parquet(str(tmp_path / "targets.parquet"))
    spark.createDataFrame([], "path string, kind string, data_rows bigint, modified_at timestamp").write.parquet(
        str(tmp_path / "stored_files.parquet")
    )
    got = {r["request_id"]: r for r in colj.collect_targets(spark, str(tmp_path)).collect()}
    assert {k: (r["status"], r["rows"]) for k, r in got.items()} == {
        1: ("ok", 1), 2: ("ok", 2), 3: ("ok", 0), 4: ("blocked", 0), 5: ("ok", 3)
    }

    def stored(request):
        table = spark.read.csv(got[request]["file"], header=True)
        assert table.columns == colj.OUTPUT_COLUMNS
        return sorted((int(r["feed_rank"]), r["item_id"]) for r in table.collect())

    assert got[1]["file"] == got[2]["file"] and stored(1) == [(1, "a"), (2, "b")]
    assert stored(3) == []
    assert stored(5) == [(1, "1"), (2, None), (3, "2")]


def test_user_backup_counts(spark, sf_dir):
    rep = colj.save_user_backup(spark, sf_dir).toPandas()
    assert (rep.stored <= rep.discovered).all()
    limited = rep[rep.requested_count.notna() & (rep.requested_count > 0)]
    assert (limited.stored <= limited.requested_count).all()


def test_save_into_existing_table_is_idempotent(spark, sf_dir, tmp_path):
    stored = str(tmp_path / "videos")
    first = colj.save_posts_from_pages(spark, sf_dir)
    first.write.parquet(stored)
    again = colj.save_posts_from_pages(spark, sf_dir, stored_path=stored)
    assert again.count() == first.count() and again.exceptAll(first).count() == 0
