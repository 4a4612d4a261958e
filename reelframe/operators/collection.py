"""Collection bookkeeping over many targets at once.

Each requested target is matched to the archived feeds that answer it, the
first engine in priority order whose feed succeeded is chosen, and the
request gets a status, a row count and an output name.  Everything is a
join between the request table and per-feed summaries, so one plan covers
any number of targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.text import is_ascii_digits
from reelframe.operators import feeds as fd
from reelframe.operators.captures import with_class

# Feed endpoint per request kind.
FEED_ENDPOINT = {"user": "user_videos", "hashtag": "hashtag_videos", "sound": "sound_videos", "comments": "video_comments"}
ENGINE_ORDER = ["api", "tikwm", "dom"]

# Collection statuses.
SKIP, OK, RATE_LIMIT, BLOCKED, ERROR = "skip", "ok", "rate-limit", "blocked", "error"


def _kind_of_endpoint() -> Column:
    k = F.lit(None).cast("string")
    for kind, ep in FEED_ENDPOINT.items():
        k = F.when(F.col("endpoint") == ep, F.lit(kind)).otherwise(k)
    return k


def _priority(engine: Column) -> Column:
    p = F.lit(None).cast("int")
    for i, e in enumerate(ENGINE_ORDER):
        p = F.when(engine == e, F.lit(i)).otherwise(p)
    return p


def feed_keys(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """(request_id, engine, feed_target) pairs: the feed target each engine uses for a request.

    Web-API user feeds are keyed by secUid and hashtag feeds by challenge id
    (from the collected profiles; a numeric tag already is an id); mirror
    feeds are keyed by the handle or tag itself.
    """
    users = profiles.where(F.col("kind") == "user").select(F.col("target").alias("_t"), F.col("sec_uid").alias("_sec"))
    tags = profiles.where(F.col("kind") == "hashtag").select(F.col("target").alias("_t"), F.col("entity_id").alias("_cid"))
    r = requests.join(users, requests["target"] == users["_t"], "left").drop("_t")
    r = r.join(tags, r["target"] == tags["_t"], "left").drop("_t")
    api_target = (
        F.when(F.col("kind") == "user", F.col("_sec"))
        .when(F.col("kind") == "hashtag", F.when(is_ascii_digits(F.col("target")), F.col("target")).otherwise(F.col("_cid")))
        .otherwise(F.col("target"))
    )
    per_engine = F.array(
        F.struct(F.lit("api").alias("engine"), api_target.alias("feed_target")),
        F.struct(F.lit("tikwm").alias("engine"), F.col("target").alias("feed_target")),
        F.struct(F.lit("dom").alias("engine"), F.col("target").alias("feed_target")),
    )
    out = r.select("request_id", "kind", "target", F.explode(per_engine).alias("e"))
    return out.select("request_id", "kind", "target", F.col("e.engine").alias("engine"), F.col("e.feed_target").alias("feed_target")).where(
        F.col("feed_target").isNotNull()
    )


def feed_outcomes(captures: DataFrame) -> DataFrame:
    """Per (kind, engine, feed target): whether any page succeeded and the worst failure seen."""
    rows = with_class(captures.where(F.col("endpoint").isin(*FEED_ENDPOINT.values())))
    rows = rows.select(_kind_of_endpoint().alias("kind"), "engine", F.col("target").alias("feed_target"), "response_class")
    failure = (
        F.when(F.col("response_class") == "rate_limit", F.lit(RATE_LIMIT))
        .when(F.col("response_class").isin("challenged", "transport") | F.startswith("response_class", F.lit("status:")), F.lit(BLOCKED))
        .when(F.col("response_class") != "ok", F.lit(ERROR))
    )
    rank = F.when(failure == RATE_LIMIT, 3).when(failure == BLOCKED, 2).when(failure == ERROR, 1).otherwise(0)
    return rows.groupBy("kind", "engine", "feed_target").agg(
        F.max(F.col("response_class") == "ok").alias("succeeded"),
        F.max_by(failure, rank).alias("failure"),
    )


def choose_engine(requests: DataFrame, profiles: DataFrame, captures: DataFrame) -> DataFrame:
    """Per request: chosen engine and feed target, or the failure status when none succeeded."""
    keys = feed_keys(requests, profiles)
    outcomes = feed_outcomes(captures)
    j = keys.join(outcomes, ["kind", "engine", "feed_target"], "left")
    j = j.withColumn("_p", _priority(F.col("engine")))
    chosen = j.where(F.col("succeeded")).groupBy("request_id").agg(
        F.min_by(F.struct("engine", "feed_target"), "_p").alias("c")
    )
    failed = j.where(F.col("failure").isNotNull()).groupBy("request_id").agg(F.min_by("failure", "_p").alias("failure"))
    out = requests.select("request_id").join(chosen, "request_id", "left").join(failed, "request_id", "left")
    return out.select(
        "request_id",
        F.col("c.engine").alias("engine"),
        F.col("c.feed_target").alias("feed_target"),
        F.when(F.col("c").isNotNull(), F.lit(OK)).otherwise(F.coalesce("failure", F.lit(ERROR))).alias("status"),
    )


def latest_runs(captures: DataFrame) -> DataFrame:
    """Captures of the latest run of every (engine, endpoint, target) feed.

    The run is the one that captured last, whether its pages succeeded or
    not, so an older run never answers for one that failed or found nothing.
    """
    feed = ["engine", "endpoint", "target"]
    last = captures.groupBy(*feed).agg(F.max_by("run_id", F.struct("captured_at", "run_id")).alias("run_id"))
    return captures.join(last, [*feed, "run_id"], "left_semi")


def classified(captures: DataFrame, wanted: DataFrame) -> DataFrame:
    """The captures that ``wanted`` (rows with a ``capture_id``) lists, with their class, written once to the shared folder.

    Which feeds and runs count is settled without bodies.  Bodies are then read and classed once, whatever number of
    steps follows; those of failed responses are left out.
    """
    rows = with_class(captures.join(wanted.select("capture_id").distinct(), "capture_id", "left_semi"))
    return rows.withColumn("body", F.when(F.col("response_class") == "ok", F.col("body"))).checkpoint()


def captures_for(captures: DataFrame, keys: DataFrame) -> DataFrame:
    """Latest captures, with their class, of the feeds that ``feed_keys`` names, so nothing else is parsed."""
    endpoint = F.create_map(*[F.lit(t) for pair in FEED_ENDPOINT.items() for t in pair])[F.col("kind")]
    wanted = keys.select(endpoint.alias("endpoint"), "engine", F.col("feed_target").alias("target")).distinct()
    return classified(captures, latest_runs(captures.drop("body").join(wanted, ["endpoint", "engine", "target"], "left_semi")))


def feed_items(captures: DataFrame) -> DataFrame:
    """Assembled items of requestable feeds; comment feeds hold both of their sort passes."""
    comments = F.col("endpoint") == FEED_ENDPOINT["comments"]
    videos, _ = fd.assemble(captures.where(~comments & (F.col("pass_no") == 0)))
    return videos.unionByName(comment_passes(captures, None))


def comment_passes(captures: DataFrame, count: int | None) -> DataFrame:
    """Both sort passes of comment feeds merged: pass 0 first, then new comments of pass 1.

    Pass 1 counts a comment as new only if pass 0 did not keep it, and ends
    at its first page with nothing new.  Unique by comment id, comments
    without one all kept, cut at ``count`` per (run, engine, video).
    """
    comments = captures.where(F.col("endpoint") == "video_comments")
    target_keys = ("run_id", "engine", "target")
    p0, _ = fd.assemble(comments.where(F.col("pass_no") == 0))
    # Pass 0 feeds three branches below; cut its lineage once.
    p0 = p0.checkpoint(eager=True)
    p1, _ = fd.assemble(comments.where(F.col("pass_no") == 1), known=p0, known_keys=target_keys)
    n0 = p0.groupBy(*target_keys).agg(F.max("feed_rank").alias("_n0"))
    p1 = p1.join(n0, [*target_keys], "left").withColumn("feed_rank", (F.coalesce("_n0", F.lit(0)) + F.col("feed_rank")).cast("int"))
    both = p0.unionByName(p1.drop("_n0"))
    return both if count is None else both.where(F.col("feed_rank") <= count)


# Items per feed when a request names no count.
DEFAULT_COUNT = 30


def requested_rows(df: DataFrame, rank_col: str, count_col: str = "requested_count", default: int = DEFAULT_COUNT) -> DataFrame:
    """Keep ranks up to the request's count (null gives ``default``, 0 or less keeps all)."""
    n = F.coalesce(F.col(count_col), F.lit(default))
    return df.where((n <= 0) | (F.col(rank_col) <= n))


def largest_request(requests: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with the largest ``requested_count`` (0: all items)."""
    n = F.coalesce(F.col("requested_count"), F.lit(DEFAULT_COUNT))
    return requests.groupBy(*keys).agg(F.when(F.min(n) <= 0, F.lit(0)).otherwise(F.max(n)).alias("requested_count"))
