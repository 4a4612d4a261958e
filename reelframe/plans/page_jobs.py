"""Jobs over saved HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import pages as pg
from reelframe.operators.videos import video_table
from reelframe.sources.tables import read_table

# Site root that relative links on saved pages are resolved against.
BASE_URL = "https://www.example.invalid"
WANTED_PER_PAGE = 30


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_pages")


def _script_sql(script_id: str) -> str:
    pattern = r"(?is)<script\b[^>]*?\sid\s*=\s*[\"']?" + script_id + r"[\"']?(?:\s[^>]*)?>(.*?)</script\s*>"
    quoted = pattern.replace("'", "''")
    return f"CASE WHEN regexp_matches(html, '{quoted}') THEN regexp_extract(html, '{quoted}', 1) END"


def _valid_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '' AND json_valid({x}))"


EXTRACT_PAGE_STATE_SQL = f"""
WITH s AS (SELECT page_id, {_script_sql("__UNIVERSAL_DATA_FOR_REHYDRATION__")} AS cur, {_script_sql("SIGI_STATE")} AS leg FROM saved_pages)
SELECT page_id,
  CASE WHEN {_valid_sql("cur")} THEN 'current' WHEN {_valid_sql("leg")} THEN 'legacy' END AS layout,
  CASE WHEN {_valid_sql("cur")} THEN cur WHEN {_valid_sql("leg")} THEN leg END AS state
FROM s"""


_ANCHOR = r"""(?is)<a\b[^>]*?\shref\s*=\s*["']([^"']*)["']""".replace("'", "''")
_ITEMS_PATH = """$.__DEFAULT_SCOPE__."webapp.user-detail".itemList"""

HARVEST_VIDEO_LINKS_SQL = f"""
WITH s AS (
  SELECT page_id, html, {_script_sql("__UNIVERSAL_DATA_FOR_REHYDRATION__")} AS cur FROM saved_pages WHERE requested_id IS NULL),
st AS (SELECT page_id, html, CASE WHEN {_valid_sql("cur")} THEN cur END AS state FROM s),
state_ids AS (
  SELECT page_id, i AS ord, NULL::VARCHAR AS url,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id') ELSE json_extract_string(e, '$') END AS video_id
  FROM (SELECT page_id, i, json_extract(state, '{_ITEMS_PATH}[' || i || ']') AS e
        FROM (SELECT *, unnest(range(json_array_length(state, '{_ITEMS_PATH}')::BIGINT)) AS i FROM st
              WHERE state IS NOT NULL AND json_type(state, '{_ITEMS_PATH}') = 'ARRAY'))),
hrefs AS (
  SELECT page_id, 1000000000 + j AS ord, replace(h[j], '&amp;', '&') AS href
  FROM (SELECT page_id, h, unnest(range(1, len(h) + 1)) AS j FROM (SELECT page_id, regexp_extract_all(html, '{_ANCHOR}', 1) AS h FROM st))
  WHERE contains(h[j], '/video/')),
links AS (
  SELECT page_id, ord,
    CASE WHEN regexp_matches(href, '^(?i)https?://') THEN href
         WHEN starts_with(href, '//') THEN 'https:' || href
         WHEN starts_with(href, '/') THEN '{BASE_URL}' || href
         ELSE '{BASE_URL}/' || href END AS url,
    nullif(regexp_extract(href, '/video/([0-9]+)', 1), '') AS video_id
  FROM hrefs),
cands AS (
  SELECT page_id, ord, video_id, url FROM state_ids UNION ALL SELECT page_id, ord, video_id, url FROM links),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id, coalesce(video_id, 'link:' || url) ORDER BY ord) AS k
    FROM cands WHERE video_id IS NOT NULL OR url IS NOT NULL)
  WHERE k = 1)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY ord)::INT AS rank, video_id, url FROM firsts"""


UNSEEN_VIDEOS_SQL = f"""
WITH stored AS (SELECT DISTINCT video_id FROM video_exports WHERE video_id IS NOT NULL AND video_id <> ''),
links AS ({HARVEST_VIDEO_LINKS_SQL}),
flagged AS (
  SELECT l.page_id, l.rank, l.video_id, s.video_id IS NOT NULL AS held
  FROM links l LEFT JOIN stored s ON s.video_id = l.video_id WHERE l.video_id IS NOT NULL),
per_page AS (SELECT page_id, count(*) FILTER (WHERE held) AS s FROM flagged GROUP BY page_id)
SELECT page_id, new_rank::INT AS new_rank, video_id FROM (
  SELECT f.page_id, f.video_id, p.s, row_number() OVER (PARTITION BY f.page_id ORDER BY f.rank) AS new_rank
  FROM flagged f JOIN per_page p USING (page_id) WHERE NOT f.held)
WHERE new_rank <= {WANTED_PER_PAGE} - s"""


def extract_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-state JSON of each saved page and which script layout held it."""
    return pg.page_state(_pages(spark, data_dir)).select("page_id", "layout", "state")


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post of each saved post page, flagged when it is not the one requested."""
    return pg.extract_posts(_pages(spark, data_dir))


def harvest_video_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate post ids of listing pages: page-state ids first, then /video/ links."""
    return pg.harvest_video_links(_pages(spark, data_dir), BASE_URL)


def unseen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing page, candidates not stored yet, up to the wanted count minus those stored."""
    cands = pg.harvest_video_links(_pages(spark, data_dir), BASE_URL)
    stored = video_table(read_table(spark, data_dir, "video_exports")).select("video_id")
    return pg.unseen_videos(cands, stored, WANTED_PER_PAGE)
