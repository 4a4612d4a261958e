"""Descriptive statistics of the video table (typed export rows)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.histogram import histogram
from reelframe.operators.quantiles import moments, quantiles_from_counts, value_counts
from reelframe.operators.ranking import rank_in_groups, top_n_per_group

ENGAGEMENT_METRICS = ["video_duration", "video_playcount", "video_diggcount", "video_commentcount", "video_sharecount"]
LOG_METRICS = {
    "plays": "video_playcount",
    "likes": "video_diggcount",
    "comments": "video_commentcount",
    "shares": "video_sharecount",
}
QUARTILES = (0.25, 0.5, 0.75)


def _long(videos: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return videos.select(*metrics).unpivot([], list(metrics), "metric", "value")


def _metric_names(videos: DataFrame, metrics: Sequence[str]) -> DataFrame:
    spark = videos.sparkSession
    return spark.createDataFrame([(m,) for m in metrics], "metric string")


def video_overview(videos: DataFrame) -> DataFrame:
    """Rows, distinct authors with their sorted list, first and last upload.

    One scan: rows are first reduced per author (null authors form one
    group) by a distributed aggregate, and the single output row is built
    from those per-author rows, so the final task sees each author once.
    """
    per_author = videos.groupBy("author_username").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("video_timestamp").alias("_first"),
        F.max("video_timestamp").alias("_last"),
    )
    author = F.col("author_username")
    return per_author.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("videos"),
        F.count(author).cast("bigint").alias("authors"),
        F.coalesce(F.array_sort(F.collect_list(author)), F.array().cast("array<string>")).alias("author_list"),
        F.min("_first").alias("first_upload"),
        F.max("_last").alias("last_upload"),
    )


def engagement_summary(videos: DataFrame, metrics: Sequence[str] = ENGAGEMENT_METRICS) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per metric.

    The table is scanned once, into value counts per metric; every figure
    is derived from those counts.
    """
    counts = value_counts(_long(videos, metrics), "metric", "value")
    mom = moments(counts, "metric")
    q = quantiles_from_counts(counts, "metric", QUARTILES)
    qw = q.groupBy("metric").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in zip(QUARTILES, ["q25", "q50", "q75"])]
    )
    names = _metric_names(videos, metrics)
    out = names.join(mom, "metric", "left").join(qw, "metric", "left")
    return out.select(
        "metric",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def engagement_quantiles_approx(
    videos: DataFrame, metrics: Sequence[str] = ENGAGEMENT_METRICS, accuracy: int = 10000
) -> DataFrame:
    """Exact n, min and max with approximate quartiles (relative rank error 1/accuracy)."""
    long = _long(videos, metrics).where(F.col("value").isNotNull())
    agg = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").cast("double").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
        F.max("value").cast("double").alias("max"),
    )
    out = _metric_names(videos, metrics).join(agg, "metric", "left")
    return out.select(
        "metric",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
    )


def duration_histogram(videos: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins of video duration."""
    return histogram(videos, "video_duration", bins)


def engagement_histograms(videos: DataFrame, bins: int = 40) -> DataFrame:
    """Log-scale bins per engagement metric, values raised to at least 1."""
    long = videos.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("metric"), F.col(c).alias("value")) for k, c in LOG_METRICS.items()])
        ).alias("m")
    ).select("m.*")
    long = long.where(F.col("value").isNotNull()).withColumn("value", F.greatest(F.col("value"), F.lit(1)))
    return histogram(long, "value", bins, groups=["metric"], log10=True)


def uploads_per_day(videos: DataFrame) -> DataFrame:
    """Videos per calendar date of the stored upload time."""
    return (
        videos.where(F.col("video_timestamp").isNotNull())
        .groupBy(F.to_date("video_timestamp").alias("upload_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def author_summary(videos: DataFrame) -> DataFrame:
    """Per author: rows with an id, total minutes, plays and likes."""
    return videos.where(F.col("author_username").isNotNull()).groupBy("author_username").agg(
        F.count_if(F.col("video_id").isNotNull() & (F.col("video_id") != "")).alias("video_count"),
        (F.coalesce(F.sum("video_duration"), F.lit(0)) / F.lit(60.0)).alias("total_duration_min"),
        F.coalesce(F.sum("video_playcount"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce(F.sum("video_diggcount"), F.lit(0)).cast("bigint").alias("total_likes"),
    )


def engine_agreement(videos: DataFrame) -> DataFrame:
    """Videos seen by two or more engines, with the spread of their counters."""
    seen = videos.where(F.col("video_id").isNotNull() & (F.col("video_id") != "") & F.col("data_collection_engine").isNotNull())
    agg = seen.groupBy("video_id").agg(
        F.array_sort(F.collect_set("data_collection_engine")).alias("engines"),
        F.count(F.lit(1)).alias("rows"),
        F.min("video_playcount").alias("min_plays"),
        F.max("video_playcount").alias("max_plays"),
        F.min("video_diggcount").alias("min_likes"),
        F.max("video_diggcount").alias("max_likes"),
    )
    return agg.where(F.size("engines") >= 2)


def top_videos_by_plays(table: DataFrame, k: int = 20) -> DataFrame:
    """The k most played videos (planned as a take-ordered, no full sort)."""
    order = [F.col("video_playcount").desc(), F.col("video_id").asc()]
    top = table.where(F.col("video_playcount").isNotNull()).select("video_id", "author_username", "video_playcount")
    top = top.orderBy(*order).limit(k)
    # k rows only: a single-partition window is fine here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def raw_time_bounds(date_start: str | None, date_end: str | None, column: str = "video_timestamp") -> Column:
    """The date bounds stated on the stored upload-time text.

    Valid times are ``YYYY-MM-DD HH:MM:SS`` text, whose order is time order,
    so these bounds keep every row the parsed bounds keep; being plain string
    comparisons on a stored column, they reach the Parquet scan and let it
    skip row groups.
    """
    c = F.col(column)
    cond = c.isNotNull()
    if date_start:
        cond = cond & (c >= F.lit(f"{date_start[:4]}-{date_start[4:6]}-{date_start[6:8]}"))
    if date_end:
        nxt = dt.date(int(date_end[:4]), int(date_end[4:6]), int(date_end[6:8])) + dt.timedelta(days=1)
        cond = cond & (c < F.lit(nxt.isoformat()))
    return cond


def filter_date_range(videos: DataFrame, date_start: str | None, date_end: str | None) -> DataFrame:
    """Rows uploaded within inclusive YYYYMMDD bounds; a null time never qualifies."""
    ts = F.col("video_timestamp")
    cond = ts.isNotNull()
    if date_start:
        start = f"{date_start[:4]}-{date_start[4:6]}-{date_start[6:8]}"
        cond = cond & (ts >= F.to_timestamp_ntz(F.lit(start + " 00:00:00")))
    if date_end:
        end = f"{date_end[:4]}-{date_end[4:6]}-{date_end[6:8]}"
        cond = cond & (ts < F.to_timestamp_ntz(F.lit(end + " 00:00:00")) + F.expr("INTERVAL 1 DAY"))
    return videos.where(cond)


def newest_first(ts: str = "video_timestamp", key: str = "video_id"):
    """Sort order: upload time descending with nulls last, then id ascending."""
    return [F.col(ts).desc_nulls_last(), F.col(key).asc()]


def newest_first_blocks(ts: str = "video_timestamp", key: str = "video_id"):
    """Blocks that coarsen ``newest_first``: days, and ranges of ids where the time is missing."""
    return [(F.to_date(F.col(ts)), "desc_nulls_last"), (F.when(F.col(ts).isNull(), F.substring(key, 1, 9)), "asc")]


def limit_per_target(table: DataFrame, n: int, offset: int = 0, target: str = "author_username") -> DataFrame:
    """Ranks offset+1 .. offset+n per target, newest first."""
    rows = table.where(F.col(target).isNotNull())
    ranked = rank_in_groups(rows, [target], newest_first_blocks(), newest_first(), limit=offset + n)
    return ranked.where(F.col("rank") > offset)


def search_videos(table: DataFrame, terms: Sequence[str], per_term: int = 10) -> DataFrame:
    """Per term, the newest videos whose description contains it, ignoring case."""
    arr = F.array(*[F.lit(t) for t in terms])
    desc = F.lower(F.col("video_description"))
    hits = table.where(F.col("video_description").isNotNull()).select(
        F.explode(F.filter(arr, lambda t: F.contains(desc, F.lower(t)))).alias("term"), "video_id", "video_timestamp"
    )
    return top_n_per_group(hits, ["term"], newest_first(), per_term).select(
        "term", F.col("rank").cast("int"), "video_id", "video_timestamp"
    )


def search_users(videos: DataFrame, terms: Sequence[str], per_term: int = 10) -> DataFrame:
    """Per term, authors whose handle or any display name contains it, most followed first."""
    rows = videos.where(F.col("author_username").isNotNull())
    arr = F.array(*[F.lit(t.lower()) for t in terms])
    arr_orig = F.array(*[F.lit(t) for t in terms])
    handle = F.lower(F.col("author_username"))
    name = F.lower(F.col("author_name"))
    idx = F.filter(
        F.sequence(F.lit(0), F.lit(len(terms) - 1)),
        lambda i: F.contains(handle, arr[i]) | F.coalesce(F.contains(name, arr[i]), F.lit(False)),
    )
    matches = rows.select("author_username", F.explode(idx).alias("_i")).select(
        "author_username", arr_orig[F.col("_i")].alias("term")
    ).distinct()
    followers = rows.groupBy("author_username").agg(F.max("author_followercount").alias("followers"))
    joined = matches.join(followers, "author_username")
    order = [F.col("followers").desc_nulls_last(), F.col("author_username").asc()]
    return top_n_per_group(joined, ["term"], order, per_term).select("term", "rank", "author_username", "followers")


def counter_growth(videos: DataFrame, stamp: Column) -> DataFrame:
    """Videos collected in more than one file: counters at the first and the last collection.

    ``stamp`` orders the files (the run stamp in the export name).  Rows of
    one video are reduced by ``min_by``/``max_by`` aggregates, so a video
    collected thousands of times is combined map-side.
    """
    rows = videos.where(F.col("video_id").isNotNull()).select(
        "video_id", "source_file", "line_no", stamp.alias("_stamp"), "video_playcount", "video_diggcount"
    )
    order = F.struct("_stamp", "source_file", "line_no")
    agg = rows.groupBy("video_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.min_by(F.struct("_stamp", "video_playcount", "video_diggcount"), order).alias("f"),
        F.max_by(F.struct("_stamp", "video_playcount", "video_diggcount"), order).alias("l"),
    )
    return agg.where(F.col("files") >= 2).select(
        "video_id",
        "files",
        F.col("f._stamp").alias("first_stamp"),
        F.col("l._stamp").alias("last_stamp"),
        F.col("f.video_playcount").alias("first_plays"),
        F.col("l.video_playcount").alias("last_plays"),
        (F.col("l.video_playcount") - F.col("f.video_playcount")).alias("play_growth"),
        (F.col("l.video_diggcount") - F.col("f.video_diggcount")).alias("like_growth"),
    )
