"""Feed jobs against straightforward Python walks of the same pages."""

import json

import pytest

from reelframe.operators import feeds as fd
from reelframe.plans import feed_jobs as fj


def earliest_per_seq(rows, key):
    best = {}
    for r in rows:
        k = (key(r), r.seq)
        if k not in best or (r.captured_at, r.capture_id) < (best[k].captured_at, best[k].capture_id):
            best[k] = r
    feeds = {}
    for (f, seq), r in best.items():
        feeds.setdefault(f, {})[seq] = r
    return feeds


def truthy(v):
    return bool(v)


def test_block_size_does_not_change_feeds(spark, big_dir, monkeypatch):
    def walked():
        items = fj.assemble_feeds(spark, big_dir).collect()
        return sorted(map(repr, items)), sorted(map(repr, fj.trending_videos(spark, big_dir).collect()))

    whole = walked()
    monkeypatch.setattr(fd, "BLOCK_PAGES", 3)
    assert walked() == whole


@pytest.mark.parametrize(
    "job,sql",
    [
        (fj.sound_videos, fj.SOUND_VIDEOS_SQL),
        (fj.playlist_videos, fj.PLAYLIST_VIDEOS_SQL),
        (fj.related_videos, fj.RELATED_VIDEOS_SQL),
        (fj.prefer_source, fj.PREFER_SOURCE_SQL),
        (fj.trending_videos, fj.TRENDING_VIDEOS_SQL),
    ],
    ids=["sound", "playlist", "related", "prefer", "trending"],
)
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir", "big_dir"])
def test_feed_jobs_match_sql(spark, request, which, job, sql):
    from tests.helpers import assert_same, duck

    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(sql, data_dir))
