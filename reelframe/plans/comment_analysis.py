"""Jobs over the flat comment exports and research comment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import comment_stats as cs
from reelframe.operators.comments import comment_table, enrich, first_comments
from reelframe.operators.comments import comment_view as comment_view_rows
from reelframe.operators.dedup import first_per_key
from reelframe.operators.ranking import rank_in_groups, top_n_per_group
from reelframe.operators.targets import largest_limits, rows_up_to_limits
from reelframe.plans.sqltext import FIRST_COMMENTS, histogram_sql
from reelframe.sources.storage import new_work_dir
from reelframe.sources.tables import read_table
from reelframe.functions.targets import video_id_of

# Requested count when a request gives none; 0 or less means no limit.
DEFAULT_COUNT = 30
# Lines of one export ranked together, so that a viral video in a single file is split too.
LINES_PER_BLOCK = 100_000
REPLIES_PER_PARENT = 50


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_exports")


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_table(_exports(spark, data_dir))


def ingest_comment_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated comment table and a report of repeated rows dropped; return the table."""
    exports = _exports(spark, data_dir)
    out = new_work_dir(spark, "comment_table")
    comment_table(exports).write.mode("error").parquet(f"{out}/comments")
    table = spark.read.parquet(f"{out}/comments")
    report = exports.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("_k", F.lit(1)).join(
        table.agg(F.count(F.lit(1)).alias("comments")).withColumn("_k", F.lit(1)), "_k"
    )
    report.select("rows_read", "comments", (F.col("rows_read") - F.col("comments")).alias("repeated_rows_dropped")).write.mode(
        "error"
    ).json(f"{out}/report")
    return table


def comment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: rows read, repeats dropped, comments, videos, commenters, time span."""
    exports = _exports(spark, data_dir)
    return cs.comment_overview(exports, comment_table(exports))


def comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of kept comments per video."""
    return cs.comments_per_video(_table(spark, data_dir))


COMMENTS_PER_VIDEO_SQL = "WITH " + FIRST_COMMENTS + """
SELECT aweme_id AS video_id, count(*)::BIGINT AS n FROM first_comments GROUP BY aweme_id"""


def comment_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment lengths capped at 500 characters in 40 bins."""
    return cs.comment_length_histogram(_table(spark, data_dir))


COMMENT_LENGTH_HISTOGRAM_SQL = histogram_sql(
    "WITH " + FIRST_COMMENTS + " SELECT least(coalesce(length(text), 0), 500) AS v FROM first_comments", 40
)


def comment_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median (truncated), mean and maximum comment length."""
    return cs.comment_length_stats(_table(spark, data_dir))


COMMENT_LENGTH_STATS_SQL = "WITH " + FIRST_COMMENTS + """
SELECT trunc(median(coalesce(length(text), 0)))::BIGINT AS median_length,
       avg(coalesce(length(text), 0)) AS mean_length, max(coalesce(length(text), 0))::BIGINT AS max_length
FROM first_comments"""


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common comment languages."""
    return cs.top_values(_table(spark, data_dir), "comment_language", 10)


TOP_LANGUAGES_SQL = "WITH " + FIRST_COMMENTS + """
SELECT row_number() OVER (ORDER BY n DESC, comment_language)::INT AS rank, comment_language, n FROM (
  SELECT comment_language, count(*)::BIGINT AS n FROM first_comments WHERE comment_language IS NOT NULL GROUP BY 1)
ORDER BY n DESC, comment_language LIMIT 10"""


def top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most active commenters with their likes and mean comment length."""
    return cs.top_commenters(_table(spark, data_dir))


def reply_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many comments draw replies, and how many replies they draw."""
    return cs.reply_stats(_table(spark, data_dir))


REPLY_STATS_SQL = "WITH " + FIRST_COMMENTS + """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE coalesce(reply_comment_total, 0) > 0)::BIGINT AS with_replies,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE coalesce(reply_comment_total, 0) > 0) / count(*) END AS pct_with_replies,
       avg(coalesce(reply_comment_total, 0)) AS mean_replies,
       coalesce(max(coalesce(reply_comment_total, 0)), 0)::BIGINT AS max_replies
FROM first_comments"""


def reply_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per comment capped at 50, in 51 bins."""
    return cs.reply_histogram(_table(spark, data_dir))


REPLY_HISTOGRAM_SQL = histogram_sql(
    "WITH " + FIRST_COMMENTS + " SELECT least(coalesce(reply_comment_total, 0), 50) AS v FROM first_comments", 51
)


def enrich_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with parsed user fields, UTC time and text length."""
    rows = _exports(spark, data_dir).select("source_file", "line_no", "cid", "user", "create_time", "text")
    return enrich(rows).select(
        "source_file", "line_no", "cid", "parsed_unique_id", "parsed_nickname", "create_ts", "text_length"
    )


def comment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column view callers get back, missing likes and time shown as 0."""
    cols = ["cid", "text", "digg_count", "create_time", "user_unique_id", "user_nickname", "source_file", "line_no"]
    return comment_view_rows(first_comments(_exports(spark, data_dir).select(*cols)))


COMMENT_VIEW_SQL = "WITH " + FIRST_COMMENTS + """
SELECT cid, text, coalesce(digg_count, 0) AS digg_count, coalesce(create_time, 0) AS create_time,
       user_unique_id, user_nickname FROM first_comments"""


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-mode keep-first: one row per cid, all null cids collapsed into one."""
    rows = _exports(spark, data_dir).select("cid", "source_file", "line_no", "digg_count")
    return first_per_key(rows, ["cid"], ["source_file", "line_no"])


DEDUP_FIRST_SQL = """
SELECT cid, source_file, line_no, digg_count FROM (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY source_file, line_no) AS rn FROM comment_exports)
WHERE rn = 1"""


def video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to N stored comments per requested video, in file order.

    A video's comments are ranked once, however many requests name the video, up to the largest of them.
    """
    targets = read_table(spark, data_dir, "targets").where(F.col("kind") == "comments")
    requests = targets.select(
        "request_id",
        video_id_of(F.col("raw")).alias("video_id"),
        F.coalesce(F.col("requested_count"), F.lit(DEFAULT_COUNT)).alias("_n"),
    ).where(F.col("video_id").isNotNull())
    requests = requests.select("request_id", "video_id", F.when(F.col("_n") > 0, F.col("_n")).alias("_limit"))
    top_level = F.coalesce(F.col("reply_id") == "0", F.lit(False)).alias("top_level")
    kept = first_comments(_exports(spark, data_dir).select("cid", F.col("aweme_id").alias("video_id"), top_level, "source_file", "line_no"))
    limits = largest_limits(requests, "video_id").withColumnRenamed("video_id", "_video")
    # With a plain equality the limits would stay as they were grouped, and Spark only splits the rows of a popular video
    # where both sides are shuffled for the join.
    wanted = kept.join(limits, F.col("video_id").eqNullSafe(F.col("_video"))).drop("_video").checkpoint()  # ranking reads them twice
    ranked = rank_in_groups(
        wanted,
        ["video_id"],
        [(F.col("source_file"), "asc"), (F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK)), "asc")],
        [F.col("source_file").asc(), F.col("line_no").asc()],
        limit=F.col("_most"),
    )
    found = rows_up_to_limits(requests, ranked.select("video_id", "rank", "cid", "top_level"), "video_id")
    return found.select("request_id", "rank", "cid", "top_level")


VIDEO_COMMENTS_SQL = "WITH " + FIRST_COMMENTS + r""",
req AS (
  SELECT request_id, coalesce(requested_count, 30) AS n,
         CASE WHEN regexp_extract(raw, '/(?:video|photo)/([0-9]+)', 1) <> '' THEN regexp_extract(raw, '/(?:video|photo)/([0-9]+)', 1)
              WHEN regexp_full_match(raw, '[0-9]+') THEN raw END AS video_id
  FROM targets WHERE kind = 'comments')
SELECT request_id, rank::INT AS rank, cid, top_level FROM (
  SELECT r.request_id, r.n, c.cid, coalesce(c.reply_id = '0', false) AS top_level,
         row_number() OVER (PARTITION BY r.request_id ORDER BY c.source_file, c.line_no) AS rank
  FROM req r JOIN first_comments c ON c.aweme_id = r.video_id
  WHERE r.video_id IS NOT NULL)
WHERE n <= 0 OR rank <= n"""


def comment_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to fifty replies per parent comment of the same video, in file order."""
    cols = ["cid", "aweme_id", "reply_id", "source_file", "line_no"]
    kept = first_comments(_exports(spark, data_dir).select(*cols))
    replies = kept.where(F.col("reply_id").isNotNull() & (F.col("reply_id") != "0"))
    parents = kept.select(F.col("cid").alias("parent_cid"), F.col("aweme_id").alias("video_id"))
    linked = replies.join(
        parents, (replies["reply_id"] == parents["parent_cid"]) & (replies["aweme_id"] == parents["video_id"]), "inner"
    )
    top = top_n_per_group(linked, ["parent_cid"], [F.col("source_file").asc(), F.col("line_no").asc()], REPLIES_PER_PARENT)
    return top.select("parent_cid", "video_id", F.col("rank").cast("int"), F.col("cid").alias("reply_cid"))


COMMENT_REPLIES_SQL = "WITH " + FIRST_COMMENTS + """
SELECT parent_cid, video_id, rank::INT AS rank, reply_cid FROM (
  SELECT p.cid AS parent_cid, p.aweme_id AS video_id, r.cid AS reply_cid,
         row_number() OVER (PARTITION BY p.cid ORDER BY r.source_file, r.line_no) AS rank
  FROM first_comments r JOIN first_comments p ON r.reply_id = p.cid AND r.aweme_id = p.aweme_id
  WHERE r.reply_id IS NOT NULL AND r.reply_id <> '0')
WHERE rank <= 50"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored comment exports and research comment batches as one list, by column name."""
    exports = _exports(spark, data_dir).select(
        F.lit(1).alias("batch"),
        F.col("cid").alias("comment_id"),
        F.col("aweme_id").alias("video_id"),
        "text",
        F.col("digg_count").alias("likes"),
        F.col("reply_comment_total").alias("replies"),
        "create_time",
    )
    research = read_table(spark, data_dir, "research_comments").select(
        F.lit(2).alias("batch"),
        F.col("id").alias("comment_id"),
        "video_id",
        "text",
        F.col("like_count").alias("likes"),
        F.col("reply_count").alias("replies"),
        "create_time",
    )
    return exports.unionByName(research, allowMissingColumns=True)


UNION_BATCHES_SQL = """
SELECT 1 AS batch, cid AS comment_id, aweme_id AS video_id, text, digg_count AS likes,
       reply_comment_total AS replies, create_time FROM comment_exports
UNION ALL
SELECT 2, id, video_id, text, like_count, reply_count, create_time FROM research_comments"""


def research_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per research video: distinct comments split into top-level and replies, with likes."""
    comments = read_table(spark, data_dir, "research_comments").select(
        "id", "video_id", "parent_comment_id", "like_count", "scraped_at", "text"
    )
    first = first_per_key(comments, ["id"], [F.col("scraped_at"), F.col("text").isNotNull(), F.col("text")])
    per_video = first.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.coalesce(F.col("parent_comment_id") == F.col("video_id"), F.lit(False))).alias("top_level"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("bigint").alias("total_likes"),
    )
    known = read_table(spark, data_dir, "research_videos").select(F.col("id").alias("video_id")).distinct()
    known = known.withColumn("in_videos", F.lit(True))
    out = per_video.join(known, "video_id", "left")
    return out.select(
        "video_id",
        "comments",
        "top_level",
        (F.col("comments") - F.col("top_level")).alias("replies"),
        "total_likes",
        F.coalesce("in_videos", F.lit(False)).alias("in_videos"),
    )


RESEARCH_COMMENT_THREADS_SQL = """
WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at, text NULLS FIRST) AS rn FROM research_comments)
  WHERE rn = 1)
SELECT video_id, count(*)::BIGINT AS comments,
       count(*) FILTER (WHERE parent_comment_id = video_id)::BIGINT AS top_level,
       count(*) FILTER (WHERE parent_comment_id IS NULL OR parent_comment_id <> video_id)::BIGINT AS replies,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       video_id IN (SELECT id FROM research_videos WHERE id IS NOT NULL) AS in_videos
FROM f GROUP BY video_id"""


