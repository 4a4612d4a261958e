"""Research-API rows: field projection, the query model and date backfill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.timex import utc_date_of_epoch
from reelframe.operators.dedup import first_per_key
from reelframe.operators.trees import rooted


def project_fields(rows: DataFrame, fields: Sequence[str], types: dict[str, str]) -> DataFrame:
    """Exactly ``fields``, in order; a field the rows lack is a typed null column."""
    have = set(rows.columns)
    return rows.select(*[F.col(f) if f in have else F.lit(None).cast(types.get(f, "string")).alias(f) for f in fields])


@dataclass(frozen=True)
class Condition:
    """One condition of the research query model: ``field`` ``op`` ``values``."""

    field: str
    op: str
    values: tuple

    def column(self) -> Column:
        vals = list(self.values)
        if self.field == "hashtag_name":
            lowered = [v.lower() for v in vals]
            tags = F.coalesce(F.col("hashtag_names"), F.array().cast("array<string>"))
            if self.op in ("EQ", "IN"):
                return F.coalesce(F.exists(tags, lambda t: F.lower(t).isin(*lowered)), F.lit(False))
            raise ValueError(f"operation {self.op} is not defined for hashtag_name")
        if self.field == "keyword":
            desc = F.lower(F.col("video_description"))
            cond = F.lit(False)
            for v in vals:
                cond = cond | F.contains(desc, F.lit(v.lower()))
            return F.coalesce(cond, F.lit(False))
        c = F.col(self.field)
        if self.op == "EQ":
            expr = c == F.lit(vals[0])
        elif self.op == "IN":
            expr = c.isin(*vals)
        elif self.op == "GT":
            expr = c > F.lit(vals[0])
        elif self.op == "GTE":
            expr = c >= F.lit(vals[0])
        elif self.op == "LT":
            expr = c < F.lit(vals[0])
        elif self.op == "LTE":
            expr = c <= F.lit(vals[0])
        else:
            raise ValueError(f"unknown operation {self.op}")
        # A comparison with null is false.
        return F.coalesce(expr, F.lit(False))


@dataclass(frozen=True)
class Query:
    """and: all hold; or: one holds; not: none holds. Empty lists are ignored."""

    and_: Sequence[Condition] = field(default_factory=tuple)
    or_: Sequence[Condition] = field(default_factory=tuple)
    not_: Sequence[Condition] = field(default_factory=tuple)

    def column(self) -> Column:
        cond = F.lit(True)
        for c in self.and_:
            cond = cond & c.column()
        if self.or_:
            any_ = F.lit(False)
            for c in self.or_:
                any_ = any_ | c.column()
            cond = cond & any_
        for c in self.not_:
            cond = cond & ~c.column()
        return cond


def _date(yyyymmdd: str) -> dt.date:
    return dt.date(int(yyyymmdd[:4]), int(yyyymmdd[4:6]), int(yyyymmdd[6:8]))


def query_videos(rows: DataFrame, query: Query, start_date: str, end_date: str) -> DataFrame:
    """Rows that satisfy the query and whose UTC creation date lies within the inclusive dates."""
    first, last = (_date(d).toordinal() - dt.date(1970, 1, 1).toordinal() for d in (start_date, end_date))
    # Plain bounds on the stored seconds reach the Parquet scan.
    in_range = (F.col("create_time") >= first * 86400) & (F.col("create_time") < (last + 1) * 86400)
    return rows.where(in_range).where(query.column())


def run_queries(rows: DataFrame, keywords: Sequence[str], hashtags: Sequence[str], start_date: str, end_date: str, collected_at: Column) -> DataFrame:
    """The rows that each keyword and each hashtag finds, tagged with it and with the time of collection.

    All queries are matched in one pass.  A row that several queries find comes once for each, with the one in
    ``query_keyword`` or ``query_hashtag``.
    """
    both = [("keyword", word) for word in keywords] + [("hashtag_name", tag) for tag in hashtags]

    def found(field: str, term: str) -> Column:
        keyword, hashtag = (F.lit(term if field == name else None).cast("string") for name in ("keyword", "hashtag_name"))
        tags = F.struct(keyword.alias("query_keyword"), hashtag.alias("query_hashtag"))
        return F.when(Condition(field, "EQ", (term,)).column(), tags)

    listed = query_videos(rows, Query(), start_date, end_date).drop("query_keyword", "query_hashtag")
    listed = listed.withColumn("_tags", F.explode(F.array_compact(F.array(*[found(*query) for query in both]))))
    return listed.select("*", "_tags.*").drop("_tags").withColumn("scraped_at", collected_at)


def comment_trees(comments: DataFrame) -> DataFrame:
    """Thread of every research comment: its root, its depth below it and the number of replies at any depth.

    A repeated id counts as first returned.  A comment whose parent is its video starts a thread.  Comments that no
    chain of parents ties to such a one have null root, depth and descendants.
    """
    order = ["scraped_at", "video_id", F.col("parent_comment_id").isNull(), "parent_comment_id"]
    first = first_per_key(comments.select("id", "video_id", "parent_comment_id", "scraped_at"), ["id"], order).drop("scraped_at").checkpoint()
    # A comment without a parent belongs to no thread; as its own parent it is a cycle.
    parent = F.coalesce("parent_comment_id", "id")
    links = first.select("id", F.when(F.col("parent_comment_id").eqNullSafe(F.col("video_id")), None).otherwise(parent).alias("parent"))
    threads = rooted(links, "id", "parent")
    return first.join(threads, "id").select(
        "id", "video_id", "parent_comment_id", F.col("top").alias("root_id"), "depth", F.col("below").alias("descendants")
    )


def backfill_windows(rows: DataFrame, end_date: dt.date, window_days: int, max_total: int, floor_date: dt.date) -> DataFrame:
    """Walk back from ``end_date`` in windows, taking the newest videos until ``max_total``.

    Videos are distinct ids; each window takes its newest videos up to what
    the cap leaves.  Windows are emitted until the cap is reached or the next
    window would start before ``floor_date``; empty windows are emitted too.
    """
    spark = rows.sparkSession
    # A repeated id counts once, with the values it was first returned with.
    timed = rows.select("id", "create_time", "scraped_at").where(F.col("create_time").isNotNull())
    vids = first_per_key(timed, ["id"], [F.col("scraped_at"), F.col("create_time")])
    day = utc_date_of_epoch(F.col("create_time"))
    end = F.lit(end_date)
    vids = vids.withColumn("window_no", F.floor(F.datediff(end, day) / F.lit(window_days)).cast("int"))
    # Window 0 is always emitted; a later window only if it starts on or after the floor date.
    last_window = max(((end_date - floor_date).days + 1) // window_days - 1, 0)
    vids = vids.where((F.col("window_no") >= 0) & (F.col("window_no") <= last_window))
    counts = vids.groupBy("window_no").agg(F.count(F.lit(1)).alias("_avail"))
    grid = spark.range(0, last_window + 1).select(F.col("id").cast("int").alias("window_no"))
    w = grid.join(counts, "window_no", "left").withColumn("_avail", F.coalesce("_avail", F.lit(0)))
    before = Window.orderBy("window_no").rowsBetween(Window.unboundedPreceding, -1)
    # One row per window: this window-level running total is over a small, bounded table.
    w = w.withColumn("_prev_avail", F.coalesce(F.sum("_avail").over(before), F.lit(0)))
    prev_total = F.least(F.col("_prev_avail"), F.lit(max_total))
    taken = F.least(F.col("_avail"), F.lit(max_total) - prev_total)
    w = w.withColumn("taken", F.greatest(taken, F.lit(0)).cast("bigint")).withColumn(
        "running_total", (prev_total + F.col("taken")).cast("bigint")
    )
    # Emit windows up to and including the first one that reaches the cap.
    w = w.where(prev_total < F.lit(max_total))
    return w.select(
        "window_no",
        F.date_sub(end, (F.col("window_no") + 1) * window_days - 1).alias("window_start"),
        F.date_sub(end, F.col("window_no") * window_days).alias("window_end"),
        "taken",
        "running_total",
    )


def hashtag_summary(rows: DataFrame) -> DataFrame:
    """Per hashtag (lower-cased) of research videos: distinct videos, authors and views.

    A video returned by several queries counts once, with the view count of
    its first return.
    """
    first = first_per_key(rows.select("id", "username", "view_count", "hashtag_names", "scraped_at"), ["id"], ["scraped_at", "view_count", "username"])
    tags = first.select(
        "id", "username", "view_count", F.explode(F.array_distinct(F.transform("hashtag_names", lambda t: F.lower(t)))).alias("hashtag")
    ).where(F.col("hashtag").isNotNull())
    return tags.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_distinct("username").alias("authors"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views"),
    )
