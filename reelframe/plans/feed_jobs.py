"""Jobs that assemble feeds from archived response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import feeds as fd
from reelframe.plans.capture_jobs import CLASS_SQL, TYPED_CAPTURES
from reelframe.sources.tables import read_table

FEED_LIMIT = 30
RELATED_LIMIT = 16

_OK_PAGES = "SELECT * FROM (" + TYPED_CAPTURES + ") WHERE (" + CLASS_SQL + ") = 'ok'"


def _paged_feed_sql(endpoint: str, target_name: str) -> str:
    """Statement of a web-API feed that pages until the more-flag is not true, cut at the feed limit."""
    return f"""
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, target, seq ORDER BY captured_at, capture_id) AS k
    FROM ({_OK_PAGES}) WHERE engine = 'api' AND endpoint = '{endpoint}')
  WHERE k = 1),
walk AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, target ORDER BY seq) - 1 AS expect,
         coalesce(json_extract_string(body, '$.hasMore') NOT IN ('false', '0', '', '0.0', '[]', '{{}}'), false) AS more
  FROM pages),
contiguous AS (SELECT * FROM walk WHERE seq = expect),
stops AS (SELECT run_id, target, min(seq) AS stop FROM contiguous WHERE NOT more GROUP BY 1, 2),
kept AS (
  SELECT c.* FROM contiguous c LEFT JOIN stops s USING (run_id, target)
  WHERE s.stop IS NULL OR c.seq <= s.stop),
items AS (
  SELECT run_id, target, seq, i, json_extract(body, '$.itemList[' || i || ']') AS item
  FROM (SELECT *, unnest(range(coalesce(json_array_length(body, '$.itemList'), 0)::BIGINT)) AS i FROM kept))
SELECT run_id, target AS {target_name}, feed_rank::INT AS feed_rank, video_id FROM (
  SELECT run_id, target, json_extract_string(item, '$.id') AS video_id,
         row_number() OVER (PARTITION BY run_id, target ORDER BY seq, i) AS feed_rank
  FROM items WHERE json_type(item) = 'OBJECT')
WHERE feed_rank <= {FEED_LIMIT}"""


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captures")


def sound_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos of each archived sound feed in feed order, up to thirty."""
    out = fd.simple_item_feed(_captures(spark, data_dir), "api", "sound_videos", FEED_LIMIT)
    return out.select("run_id", F.col("target").alias("sound_id"), "feed_rank", "video_id")


SOUND_VIDEOS_SQL = _paged_feed_sql("sound_videos", "sound_id")


def playlist_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos of each archived playlist feed in feed order, up to thirty."""
    out = fd.simple_item_feed(_captures(spark, data_dir), "api", "playlist_videos", FEED_LIMIT)
    return out.select("run_id", F.col("target").alias("playlist_id"), "feed_rank", "video_id")


PLAYLIST_VIDEOS_SQL = _paged_feed_sql("playlist_videos", "playlist_id")


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed video to recommended video edges from the first related page of each seed."""
    return fd.related_edges(_captures(spark, data_dir), RELATED_LIMIT)


RELATED_VIDEOS_SQL = f"""
WITH first_page AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, target ORDER BY seq, captured_at, capture_id) AS k
    FROM ({_OK_PAGES}) WHERE engine = 'api' AND endpoint = 'related_videos')
  WHERE k = 1),
items AS (
  SELECT run_id, target, i, json_extract(body, '$.itemList[' || i || ']') AS item
  FROM (SELECT *, unnest(range(coalesce(json_array_length(body, '$.itemList'), 0)::BIGINT)) AS i FROM first_page))
SELECT run_id, parent_video_id, rank::INT AS rank, video_id FROM (
  SELECT run_id, target AS parent_video_id, json_extract_string(item, '$.id') AS video_id,
         row_number() OVER (PARTITION BY run_id, target ORDER BY i) AS rank
  FROM items WHERE json_type(item) = 'OBJECT')
WHERE rank <= {RELATED_LIMIT}"""


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror trending snapshots per region combined in first-seen order."""
    return fd.trending_feed(_captures(spark, data_dir), FEED_LIMIT)


TRENDING_VIDEOS_SQL = f"""
WITH snaps AS (
  SELECT *, CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN '$.data' ELSE '$.data.videos' END AS list_path FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, target, seq ORDER BY captured_at, capture_id) AS k
    FROM ({{ok}}) WHERE engine = 'tikwm' AND endpoint = 'trending')
  WHERE k = 1),
items AS (
  SELECT run_id, target, seq, i, json_extract(body, list_path || '[' || i || ']') AS item
  FROM (SELECT *, unnest(range(coalesce(json_array_length(body, list_path), 0)::BIGINT)) AS i FROM snaps)),
ids AS (
  SELECT run_id, target, seq, i,
         coalesce(nullif(json_extract_string(item, '$.video_id'), ''), json_extract_string(item, '$.id')) AS video_id
  FROM items WHERE json_type(item) = 'OBJECT'),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, target, video_id ORDER BY seq, i) AS k
    FROM ids WHERE video_id IS NOT NULL AND video_id <> '')
  WHERE k = 1),
per_snap AS (
  SELECT s.run_id, s.target, s.seq, count(f.video_id) AS n_new
  FROM snaps s LEFT JOIN firsts f ON f.run_id = s.run_id AND f.target = s.target AND f.seq = s.seq
  GROUP BY 1, 2, 3),
idle AS (
  SELECT *, sum(CASE WHEN n_new = 0 THEN 1 ELSE 0 END) OVER w AS idle_run, count(*) OVER w AS span
  FROM per_snap WINDOW w AS (PARTITION BY run_id, target ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
stops AS (SELECT run_id, target, min(seq) AS stop FROM idle WHERE idle_run = 3 AND span = 3 GROUP BY 1, 2)
SELECT run_id, region, rank::INT AS rank, video_id FROM (
  SELECT f.run_id, f.target AS region, f.video_id, row_number() OVER (PARTITION BY f.run_id, f.target ORDER BY f.seq, f.i) AS rank
  FROM firsts f LEFT JOIN stops s ON s.run_id = f.run_id AND s.target = f.target
  WHERE s.stop IS NULL OR f.seq <= s.stop)
WHERE rank <= {FEED_LIMIT}""".replace("{ok}", _OK_PAGES)


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video with archived comment pages, the first engine in priority order that succeeded."""
    return fd.prefer_source(_captures(spark, data_dir))


PREFER_SOURCE_SQL = f"""
WITH c AS (
  SELECT target, engine, bool_or(({CLASS_SQL}) = 'ok') AS ok
  FROM ({TYPED_CAPTURES}) WHERE endpoint = 'video_comments' GROUP BY 1, 2)
SELECT target AS video_id, list_sort(list(engine)) AS engines_tried,
       CASE WHEN bool_or(ok AND engine = 'api') THEN 'api' WHEN bool_or(ok AND engine = 'tikwm') THEN 'tikwm'
            WHEN bool_or(ok AND engine = 'dom') THEN 'dom' END AS chosen_engine
FROM c GROUP BY target"""


def assemble_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived feed as ranked items, each carrying why its feed ended; a feed without items keeps one row."""
    items, endings = fd.assemble(_captures(spark, data_dir))
    same_feed = [endings[c].eqNullSafe(items[c]) for c in fd.FEED]
    return endings.join(items, same_feed, "left").select(
        *[endings[c] for c in fd.FEED], "seq", "pos", "feed_rank", "item_id", "end_reason"
    )
