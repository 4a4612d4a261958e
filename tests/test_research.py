import datetime as dt
import json
import os

import pandas as pd
import pytest

from reelframe.plans import research_jobs as rj
from tests.helpers import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (rj.project_research_rows, rj.PROJECT_RESEARCH_ROWS_SQL),
        (rj.query_videos, rj.QUERY_VIDEOS_SQL),
        (rj.seed_videos, rj.SEED_VIDEOS_SQL),
        (rj.hashtag_summary, rj.HASHTAG_SUMMARY_SQL),
        (rj.research_backfill, rj.RESEARCH_BACKFILL_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(sql, data_dir))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_backfill_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    r = pd.read_parquet(os.path.join(data_dir, "research_videos.parquet")).sort_values(["scraped_at", "create_time"], kind="stable")
    r = r[r.create_time.notna()].drop_duplicates("id")
    days = [(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(s))).date() for s in r.create_time]
    end = dt.date(2026, 6, 30)
    exp, total, k = [], 0, 0
    while True:
        start = end - dt.timedelta(days=30 * (k + 1) - 1)
        stop_ = end - dt.timedelta(days=30 * k)
        avail = sum(1 for d in days if start <= d <= stop_)
        taken = min(avail, 5000 - total)
        total += taken
        exp.append((k, start, stop_, taken, total))
        if total >= 5000 or end - dt.timedelta(days=30 * (k + 2) - 1) < dt.date(2018, 1, 1):
            break
        k += 1
    got = sorted(tuple(x) for x in rj.research_backfill(spark, data_dir).collect())
    assert got == exp


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_seed_videos_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    s = pd.read_parquet(os.path.join(data_dir, "scraper_items.parquet")).drop_duplicates("item_seq").sort_values("item_seq")
    exp, seen = set(), {}
    for row in s.itertuples():
        try:
            d = json.loads(row.item)
        except ValueError:
            continue
        if not isinstance(d, dict) or not isinstance(d.get("webVideoUrl"), str):
            continue
        n = seen.get(row.dataset_id, 0)
        if n >= 5:
            continue
        seen[row.dataset_id] = n + 1
        vid = (None if d["id"] is None else str(d["id"])) if "id" in d else "unknown"
        exp.add((row.dataset_id, n + 1, vid, d["webVideoUrl"]))
    got = {tuple(x) for x in rj.seed_videos(spark, data_dir).collect()}
    assert got == exp


def test_flatten_nested_two_levels(spark):
    # Items made up for the test: a.b.c.d must give column a_b_c holding {d}.
    rows = [(1, "d1", json.dumps({"a": {"b": {"c": {"d": 1}}, "x": 2}, "arr": [1, 2], "s": "t"}))]
    df = spark.createDataFrame(rows, "item_seq bigint, dataset_id string, item string")
    from reelframe.operators.nested import flatten_nested, infer_item_type

    out = flatten_nested(df, "item", infer_item_type(df, "item"), keep=("item_seq",))
    assert sorted(out.columns) == sorted(["item_seq", "a_b_c", "a_x", "arr", "s"])
    r = out.first()
    assert r["a_b_c"]["d"] == 1 and r["a_x"] == 2 and list(r["arr"]) == [1, 2]
