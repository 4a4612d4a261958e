"""Building blocks for the DuckDB statements that state a job's result.

The statements run over views named like the input tables.  They spell out
each rule directly (window functions, filters) and serve as an independent
statement of what the Spark jobs return.
"""

from __future__ import annotations

# Upload time text of a flat export parsed to a naive timestamp, null when not a real time.
TYPED_VIDEOS = """
typed_videos AS (
  SELECT * REPLACE (
    nullif(video_id, '') AS video_id,
    CASE WHEN regexp_full_match(video_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(video_timestamp, '%Y-%m-%d %H:%M:%S') END AS video_timestamp)
  FROM video_exports
)"""

# First typed row per non-empty video id in file order.
VIDEO_TABLE = TYPED_VIDEOS + """,
video_table AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY source_file, line_no) AS rn
    FROM typed_videos WHERE video_id IS NOT NULL)
  WHERE rn = 1
)"""

# First comment export row per non-null cid in file order.
FIRST_COMMENTS = """
first_comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY source_file, line_no) AS rn
    FROM comment_exports WHERE cid IS NOT NULL)
  WHERE rn = 1
)"""


def histogram_sql(values_sql: str, bins: int, group: str | None = None, log10: bool = False) -> str:
    """Equal-width histogram over ``values_sql`` (columns ``g`` if grouped, and ``v``)."""
    g = "g, " if group else ""
    gsel = f"g AS {group}, " if group else ""
    join = "USING (g)" if group else "ON TRUE"
    val = "log10(v)" if log10 else "v"
    lo = "pow(10, blo)" if log10 else "blo"
    hi = "pow(10, bhi)" if log10 else "bhi"
    return f"""
WITH x AS (SELECT {g}{val}::DOUBLE AS v FROM ({values_sql}) WHERE v IS NOT NULL),
r AS (SELECT {g}CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM x {"GROUP BY g" if group else "HAVING count(*) > 0"}),
grid AS (SELECT {g}b.range + 1 AS bin, lo + b.range * (hi - lo) / {bins} AS blo,
                CASE WHEN b.range + 1 = {bins} THEN hi ELSE lo + (b.range + 1) * (hi - lo) / {bins} END AS bhi
         FROM r, range({bins}) b),
c AS (SELECT {g}least(greatest(floor((v - lo) * {bins} / (hi - lo))::INT + 1, 1), {bins}) AS bin, count(*) AS n
      FROM x JOIN r {join} GROUP BY ALL)
SELECT {gsel}bin::INT AS bin, {lo} AS lo, {hi} AS hi, coalesce(n, 0)::BIGINT AS n
FROM grid LEFT JOIN c USING ({g}bin)
"""
