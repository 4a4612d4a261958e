"""Jobs over research-API rows and cloud-scraper items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.jsonx import has_key
from reelframe.operators import research as rs
from reelframe.operators.nested import flatten_nested as flatten_items
from reelframe.operators.nested import infer_item_type
from reelframe.operators.ranking import top_n_per_group
from reelframe.sources.tables import read_table

PROJECTED_FIELDS = ["id", "username", "region_code", "create_time", "view_count", "hashtag_names", "is_stem_verified", "video_label"]
FIELD_TYPES = {"create_time": "bigint", "view_count": "bigint", "hashtag_names": "array<string>", "is_stem_verified": "boolean"}

EXAMPLE_QUERY = rs.Query(
    and_=(rs.Condition("region_code", "IN", ("US", "GB", "DE")),),
    or_=(rs.Condition("hashtag_name", "IN", ("morningroutine", "coffee")), rs.Condition("keyword", "EQ", ("recipe",))),
    not_=(rs.Condition("username", "EQ", ("quietbakery",)),),
)
QUERY_START, QUERY_END = "20250101", "20251231"

BACKFILL_END = dt.date(2026, 6, 30)
BACKFILL_WINDOW_DAYS = 30
BACKFILL_MAX_TOTAL = 5000
BACKFILL_FLOOR = dt.date(2018, 1, 1)

SEEDS_PER_DATASET = 5


def _research(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "research_videos")


def project_research_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research video rows reduced to a chosen field list."""
    return rs.project_fields(_research(spark, data_dir), PROJECTED_FIELDS, FIELD_TYPES)


PROJECT_RESEARCH_ROWS_SQL = "SELECT " + ", ".join(PROJECTED_FIELDS) + " FROM research_videos"


def query_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research videos matching an and/or/not condition query within a date range."""
    rows = rs.query_videos(_research(spark, data_dir), EXAMPLE_QUERY, QUERY_START, QUERY_END)
    return rows.select("id", "username", "region_code", "create_time", "view_count", "scraped_at")


QUERY_VIDEOS_SQL = """
SELECT id, username, region_code, create_time, view_count, scraped_at FROM research_videos
WHERE coalesce(region_code IN ('US', 'GB', 'DE'), false)
  AND (coalesce(list_bool_or(list_transform(hashtag_names, lambda t: lower(t) IN ('morningroutine', 'coffee'))), false)
       OR coalesce(contains(lower(video_description), 'recipe'), false))
  AND NOT coalesce(username = 'quietbakery', false)
  AND coalesce(CAST(to_timestamp(create_time) AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31', false)"""


def research_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date windows walked back from an end date, with videos taken per window under a total cap."""
    return rs.backfill_windows(_research(spark, data_dir), BACKFILL_END, BACKFILL_WINDOW_DAYS, BACKFILL_MAX_TOTAL, BACKFILL_FLOOR)


_LAST_WINDOW = max(((BACKFILL_END - BACKFILL_FLOOR).days + 1) // BACKFILL_WINDOW_DAYS - 1, 0)
RESEARCH_BACKFILL_SQL = f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at, create_time) AS rn FROM research_videos
    WHERE create_time IS NOT NULL)
  WHERE rn = 1),
v AS (
  SELECT floor(date_diff('day', CAST(make_timestamp(create_time * 1000000) AS DATE), DATE '{BACKFILL_END}') / {BACKFILL_WINDOW_DAYS})::INT AS window_no
  FROM f WHERE create_time BETWEEN -62135596800 AND 253402300799),
avail AS (SELECT window_no, count(*) AS n FROM v WHERE window_no BETWEEN 0 AND {_LAST_WINDOW} GROUP BY 1),
w AS (
  SELECT g.range::INT AS window_no, coalesce(a.n, 0) AS n FROM range(0, {_LAST_WINDOW + 1}) g LEFT JOIN avail a ON a.window_no = g.range),
run AS (
  SELECT *, least(coalesce(sum(n) OVER (ORDER BY window_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), {BACKFILL_MAX_TOTAL}) AS prev
  FROM w)
SELECT window_no,
       DATE '{BACKFILL_END}' - ((window_no + 1) * {BACKFILL_WINDOW_DAYS} - 1)::INT AS window_start,
       DATE '{BACKFILL_END}' - (window_no * {BACKFILL_WINDOW_DAYS})::INT AS window_end,
       least(n, {BACKFILL_MAX_TOTAL} - prev)::BIGINT AS taken,
       (prev + least(n, {BACKFILL_MAX_TOTAL} - prev))::BIGINT AS running_total
FROM run WHERE prev < {BACKFILL_MAX_TOTAL}"""


def seed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scraper dataset, the first items (by arrival) that carry a video URL."""
    items = read_table(spark, data_dir, "scraper_items").dropDuplicates(["item_seq"])
    v = F.try_parse_json(F.col("item"))
    url_json = F.to_json(F.try_variant_get(v, "$.webVideoUrl", "variant"))
    with_url = items.select(
        "dataset_id",
        "item_seq",
        F.when(has_key(F.col("item"), "id"), F.try_variant_get(v, "$.id", "string")).otherwise(F.lit("unknown")).alias("video_id"),
        F.when(F.startswith(url_json, F.lit('"')), F.try_variant_get(v, "$.webVideoUrl", "string")).alias("url"),
    ).where(F.col("url").isNotNull())
    top = top_n_per_group(with_url, ["dataset_id"], [F.col("item_seq")], SEEDS_PER_DATASET)
    return top.select("dataset_id", F.col("rank").cast("int"), "video_id", "url")


SEED_VIDEOS_SQL = """
WITH s AS (SELECT DISTINCT ON (item_seq) * FROM scraper_items),
u AS (
  SELECT dataset_id, item_seq,
         CASE WHEN json_exists(item, '$.id') THEN json_extract_string(item, '$.id') ELSE 'unknown' END AS video_id,
         json_extract_string(item, '$.webVideoUrl') AS url
  FROM s WHERE json_valid(item) AND json_type(item, '$.webVideoUrl') = 'VARCHAR')
SELECT dataset_id, rank::INT AS rank, video_id, url FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY item_seq) AS rank FROM u)
WHERE rank <= 5"""


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraper items flattened two levels deep, keyed by arrival number and dataset."""
    items = read_table(spark, data_dir, "scraper_items")
    item_type = infer_item_type(items, "item")
    return flatten_items(items, "item", item_type, keep=("item_seq", "dataset_id"))


def hashtag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag of research videos: distinct videos, authors and total views."""
    return rs.hashtag_summary(_research(spark, data_dir))


HASHTAG_SUMMARY_SQL = """
WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at, view_count NULLS FIRST, username NULLS FIRST) AS rn
    FROM research_videos) WHERE rn = 1),
t AS (SELECT DISTINCT id, username, view_count, lower(unnest(hashtag_names)) AS hashtag FROM f)
SELECT hashtag, count(*)::BIGINT AS videos, count(DISTINCT username)::BIGINT AS authors,
       coalesce(sum(view_count), 0)::BIGINT AS views
FROM t WHERE hashtag IS NOT NULL GROUP BY hashtag"""
