"""Descriptive statistics of the comment table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.histogram import histogram
from reelframe.operators.quantiles import quantiles_from_counts, value_counts


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    # Both sides are single-row aggregates; a constant key keeps it an equi-join.
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")


def comment_overview(exports: DataFrame, table: DataFrame) -> DataFrame:
    """Rows read, repeats dropped, kept comments, distinct videos and commenters, time span."""
    read = exports.agg(F.count(F.lit(1)).alias("rows_read"))
    kept = table.agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("user_unique_id").alias("commenters"),
        F.min("create_time").alias("first_time"),
        F.max("create_time").alias("last_time"),
    )
    both = _one_row_join(read, kept)
    return both.select(
        "rows_read",
        (F.col("rows_read") - F.col("comments")).alias("duplicates_dropped"),
        "comments",
        "videos",
        "commenters",
        "first_time",
        "last_time",
    )


def comments_per_video(table: DataFrame) -> DataFrame:
    """Kept comments per video."""
    return table.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))


def comment_length_histogram(table: DataFrame, cap: int = 500, bins: int = 40) -> DataFrame:
    """Comment lengths capped at ``cap``, in equal-width bins."""
    capped = table.select(F.least(F.col("text_length"), F.lit(cap)).alias("v"))
    return histogram(capped, "v", bins)


def comment_length_stats(table: DataFrame) -> DataFrame:
    """Median (truncated), mean and max of uncapped lengths, all from one scan's length counts."""
    counts = value_counts(table.withColumn("_g", F.lit(1)), "_g", "text_length")
    # A global aggregate always yields one row, with nulls when there are no comments.
    basic = counts.agg(
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean_length"),
        F.max("_v").cast("bigint").alias("max_length"),
    )
    med = quantiles_from_counts(counts, "_g", [0.5]).select(F.col("q").cast("bigint").alias("median_length"))
    return _one_row_join(basic, med).select("median_length", "mean_length", "max_length")


def top_values(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k commonest non-null values of a column, ties by value ascending."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(value).asc()]
    top = counts.orderBy(*order).limit(k)
    # k rows only: the unpartitioned window is over the top list.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), value, "n")


def top_commenters(table: DataFrame, k: int = 15) -> DataFrame:
    """The k commenters (handle, nickname) with most comments, their likes and mean length."""
    rows = table.where(F.col("user_unique_id").isNotNull() & F.col("user_nickname").isNotNull())
    agg = rows.groupBy("user_unique_id", "user_nickname").agg(
        F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum("digg_count"), F.lit(0)).cast("bigint").alias("total_likes"),
        F.avg("text_length").alias("avg_length"),
    )
    order = [F.col("comments").desc(), F.col("user_unique_id").asc(), F.col("user_nickname").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def _replies(c: DataFrame) -> Column:
    return F.coalesce(F.col("reply_comment_total"), F.lit(0))


def reply_stats(table: DataFrame) -> DataFrame:
    """Comments with replies: total, count, percentage, mean and maximum replies (null as 0)."""
    r = _replies(table)
    agg = table.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(r > 0).alias("with_replies"),
        F.avg(r).alias("mean_replies"),
        F.max(r).alias("_max"),
    )
    return agg.select(
        "total",
        "with_replies",
        F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("with_replies") / F.col("total")).alias("pct_with_replies"),
        "mean_replies",
        F.coalesce("_max", F.lit(0)).cast("bigint").alias("max_replies"),
    )


def reply_histogram(table: DataFrame, cap: int = 50, bins: int = 51) -> DataFrame:
    """Replies per comment (null as 0) capped at ``cap``, in equal-width bins."""
    capped = table.select(F.least(_replies(table), F.lit(cap)).alias("v"))
    return histogram(capped, "v", bins)
