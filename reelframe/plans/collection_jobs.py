"""Collection jobs over a request list: feeds per target, fallbacks, saves and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import targets as tg
from reelframe.functions.text import is_ascii_digits
from reelframe.functions.timex import yyyymmdd_to_date
from reelframe.operators import collection as col
from reelframe.operators import feeds as fd
from reelframe.operators import tables as tb
from reelframe.operators import targets as tgo
from reelframe.operators.captures import adapt_mirror_post, entity_profiles, flatten_post
from reelframe.operators.comments import first_comments
from reelframe.operators.pages import extract_posts
from reelframe.operators.ranking import rank_in_groups
from reelframe.operators.video_stats import newest_first, newest_first_blocks
from reelframe.operators.videos import FILE_ORDER, typed_videos, video_table
from reelframe.plans.page_jobs import BASE_URL
from reelframe.sources.csv_io import write_csv
from reelframe.sources.storage import new_work_dir
from reelframe.sources.tables import VIDEO_COLUMNS, read_table

COMMENT_COUNT = 30
# Run stamp that names the outputs of a collection run.
RUN_STAMP = "20260701T000000"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def merge_comment_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-first then newest-first comment passes per video, unique by cid, cut at the count."""
    merged = col.comment_passes(_read(spark, data_dir, "captures"), COMMENT_COUNT)
    return merged.select("run_id", "engine", F.col("target").alias("video_id"), F.col("feed_rank").alias("rank"), F.col("item_id").alias("cid"), "pass_no")


def _profile_keys(captures: DataFrame) -> DataFrame:
    """The ids that users and hashtags have in web-API feeds, worked out once."""
    return entity_profiles(captures).select("kind", "target", "sec_uid", "entity_id").checkpoint()


def _hashtag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _read(spark, data_dir, "targets").where(F.col("kind") == "hashtag")
    return t.select("request_id", "kind", tg.normalize_hashtag(F.col("raw")).alias("target"), "requested_count").where(
        F.col("target") != ""
    )


def hashtag_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested hashtag: its challenge id and the chosen engine's feed items up to the count."""
    caps = _read(spark, data_dir, "captures")
    req = _hashtag_requests(spark, data_dir)
    profiles = _profile_keys(caps)
    latest = col.captures_for(caps, col.feed_keys(req, profiles))
    chosen = col.choose_engine(req, profiles, latest).where(F.col("status") == col.OK)
    items, _ = fd.assemble(latest.where(F.col("pass_no") == 0))
    items = items.select("engine", F.col("target").alias("feed_target"), "feed_rank", F.col("item_id").alias("video_id"))
    out = req.join(chosen, "request_id").join(items, ["engine", "feed_target"])
    out = col.requested_rows(out, "feed_rank")
    cid = F.when(F.col("engine") == "api", F.col("feed_target")).when(is_ascii_digits(F.col("target")), F.col("target"))
    return out.select("request_id", F.col("target").alias("hashtag"), cid.alias("challenge_id"), "engine", "feed_rank", "video_id")


def top_up_hashtag_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag feeds whose latest collection failed, topped up with video-search results.

    A web-API hashtag feed failed when its walk stopped at a page that was
    tried but never succeeded, the first page included.  Its items, if any,
    come first; then the items of the archived search for '#tag', or for
    'tag' when there is none, with ranks continuing.  Feeds that ended
    normally are returned as they are.  Everything is cut at the requested
    count; nothing is deduplicated.
    """
    caps = _read(spark, data_dir, "captures")
    req = _hashtag_requests(spark, data_dir)
    keys = col.feed_keys(req, _profile_keys(caps)).where(F.col("engine") == "api")
    # Results for '#tag' are preferred to those for the bare tag.
    terms = req.select(
        "request_id",
        F.posexplode(F.array(F.concat(F.lit("#"), F.col("target")), F.col("target"))).alias("_p", "term"),
    )
    searches = caps.where((F.col("engine") == "api") & (F.col("endpoint") == "search_videos"))
    searches = searches.join(terms.select(F.col("term").alias("target")).distinct(), "target", "left_semi")
    searches = col.classified(caps, col.latest_runs(searches.drop("body")))
    wanted = col.captures_for(caps, keys).unionByName(searches)
    items, endings = fd.assemble(wanted.where(F.col("pass_no") == 0))
    items = items.select("endpoint", "target", "feed_rank", F.col("item_id").alias("video_id")).checkpoint(eager=True)
    feeds = req.join(keys.select("request_id", "feed_target"), "request_id")

    from_feed = feeds.join(
        items.where(F.col("endpoint") == "hashtag_videos").withColumnRenamed("target", "feed_target"), "feed_target"
    ).select("request_id", "target", "requested_count", F.lit("feed").alias("source"), "feed_rank", "video_id")
    failed = endings.where((F.col("endpoint") == "hashtag_videos") & (F.col("end_reason") == fd.INCOMPLETE)).select(
        F.col("target").alias("feed_target"), F.col("items").alias("_held")
    )
    hits = feeds.join(failed, "feed_target").join(terms, "request_id").join(
        items.where(F.col("endpoint") == "search_videos").withColumnRenamed("target", "term"), "term"
    )
    best = hits.groupBy("request_id").agg(F.min("_p").alias("_p"))
    topped = hits.join(best, ["request_id", "_p"]).select(
        "request_id",
        "target",
        "requested_count",
        F.lit("search").alias("source"),
        (F.col("_held") + F.col("feed_rank")).cast("int").alias("feed_rank"),
        "video_id",
    )
    out = col.requested_rows(from_feed.unionByName(topped), "feed_rank")
    return out.select("request_id", F.col("target").alias("hashtag"), "source", F.col("feed_rank").alias("rank"), "video_id")


def _collected(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, items, captures) of a batch collection: only feeds of unfinished requests are read.

    The report has one row per request with its status, row count and output
    name; items are the assembled feeds it draws on, without their text.
    """
    caps = _read(spark, data_dir, "captures")
    targets = _read(spark, data_dir, "targets").where(F.col("kind").isin(*col.FEED_ENDPOINT))
    resolved = tgo.resolve_targets(targets, BASE_URL).join(targets.select("request_id", "requested_count"), "request_id")
    resolved = resolved.where(F.col("target").isNotNull() & (F.col("target") != ""))
    by_kind = F.create_map(*[F.lit(t) for pair in tgo.STEMS.items() for t in pair])
    resolved = resolved.withColumn("_name", F.concat_ws("_", by_kind[F.col("kind")], F.col("target_key")))

    stored = _read(spark, data_dir, "stored_files").where(F.col("kind") == "table")
    stored = stored.withColumn("_name", F.regexp_extract("path", r"^tables/(.*)_.{15}\.csv$", 1))
    done = stored.groupBy("_name").agg(
        F.min_by(F.struct("path", "data_rows"), F.struct(-F.unix_micros("modified_at"), F.col("path"))).alias("_done")
    )
    resolved = resolved.join(done, "_name", "left")
    todo = resolved.where(F.col("_done").isNull()).select("request_id", "kind", "target")

    todo = todo.checkpoint()
    profiles = _profile_keys(caps)
    latest = col.captures_for(caps, col.feed_keys(todo, profiles))
    items = col.feed_items(latest).checkpoint(eager=True)
    counts = items.groupBy("engine", "endpoint", F.col("target").alias("feed_target")).agg(F.max("feed_rank").alias("_items"))
    endpoint = F.create_map(*[F.lit(t) for pair in col.FEED_ENDPOINT.items() for t in pair])[F.col("kind")]
    r = resolved.join(col.choose_engine(todo, profiles, latest), "request_id", "left").withColumn("endpoint", endpoint)
    r = r.join(counts, ["engine", "endpoint", "feed_target"], "left")
    n = F.coalesce(F.col("requested_count"), F.lit(col.DEFAULT_COUNT))
    got = F.coalesce(F.col("_items"), F.lit(0))
    finished, ok = F.col("_done").isNotNull(), F.col("status") == col.OK
    report = r.select(
        "request_id",
        "kind",
        "target",
        F.when(finished, F.lit(col.SKIP)).otherwise(F.col("status")).alias("status"),
        F.when(finished, F.col("_done.data_rows")).when(ok, F.when(n > 0, F.least(got, n)).otherwise(got)).otherwise(F.lit(0))
        .cast("bigint").alias("rows"),
        F.when(finished, F.col("_done.path")).when(ok, F.concat(F.lit("tables/"), F.col("_name"), F.lit(f"_{RUN_STAMP}.csv"))).alias("file"),
        "engine",
        "feed_target",
        "endpoint",
        "requested_count",
    )
    return report, items, latest


def collection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested target: skip, ok, rate-limit, blocked or error, with rows and output file."""
    report, _, _ = _collected(spark, data_dir)
    return report.select("request_id", "kind", "target", "status", "rows", "file")


OUTPUT_COLUMNS = ["kind", "target", "feed_rank", "item_id", "item"]


def collect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch collection: resolve, skip finished targets, choose the engine, write one output per target.

    Requests for one target share its output, a folder of headed CSV files
    (``output=<name>/target_id=<digest of the target>``, as names may clash) that holds as many items as the largest of them asked for.  A feed
    without items gets a file with the header alone, which marks it finished.
    ``file`` names the folder written, or the earlier file of a skipped target.
    """
    report, items, latest = _collected(spark, data_dir)
    # The report drives the writes and is also returned; cut its lineage once.
    report = report.checkpoint(eager=True)
    output = F.regexp_extract("file", r"^tables/(.*)$", 1)
    target_id = F.md5("target").alias("target_id")
    feed = ["engine", "endpoint", "feed_target"]
    outputs = col.largest_request(report.where(F.col("status") == col.OK).withColumn("output", output), ["output", "kind", "target", *feed])
    found = outputs.join(items.withColumnsRenamed({"target": "feed_target"}), feed)
    rows = fd.with_item_text(col.requested_rows(found, "feed_rank"), latest).select("output", target_id, *OUTPUT_COLUMNS)
    folder = new_work_dir(spark, "collect")
    write_csv(tb.spread_by_key(rows, "target_id"), folder, partition_by=["output", "target_id"])
    empty = outputs.join(items.select("engine", "endpoint", F.col("target").alias("feed_target")), feed, "left_anti")
    header = F.lit(",".join(OUTPUT_COLUMNS)).alias("value")
    empty.select("output", target_id, header).distinct().write.mode("append").partitionBy("output", "target_id").text(folder)
    written = F.when(F.col("status") == col.OK, F.concat(F.lit(f"{folder}/output="), output, F.lit("/target_id="), target_id)).otherwise(F.col("file"))
    return report.select("request_id", "kind", "target", "status", "rows", written.alias("file"))


def save_user_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested user: videos in the date range, newest first up to the count; report counts.

    Requests for one user share its backup: ``videos`` has every video that one of them keeps, once, with its ``place``
    among the user's videos, newest first.  What a single request keeps are the places ``first`` to ``last`` of its row
    in ``requests``.
    """
    caps = _read(spark, data_dir, "captures")
    targets = _read(spark, data_dir, "targets").where(F.col("kind") == "user")
    req = targets.select(
        "request_id",
        tg.normalize_handle(F.col("raw")).alias("handle"),
        "requested_count",
        yyyymmdd_to_date(F.col("date_start")).alias("_start"),
        yyyymmdd_to_date(F.col("date_end")).alias("_end"),
    )
    exports = _read(spark, data_dir, "video_exports")
    table = video_table(exports).select(F.col("author_username").alias("handle"), "video_id", "video_timestamp")
    table = table.join(req.select("handle").distinct(), "handle", "left_semi").checkpoint()
    out = new_work_dir(spark, "user_backup")
    tgo.kept_places(req, table).write.mode("error").parquet(f"{out}/requests")
    kept = spark.read.parquet(f"{out}/requests")
    ranked = rank_in_groups(table, ["handle"], newest_first_blocks(), newest_first(), "place")
    tgo.rows_in_places(ranked, kept).write.mode("error").parquet(f"{out}/videos")
    stored = kept.select("request_id", (F.col("last") - F.col("first") + 1).alias("stored"))
    cov = tgo.user_coverage(targets, entity_profiles(caps), exports).select("request_id", "reported", "discovered")
    rep = req.select("request_id", "handle", "requested_count").join(cov, "request_id", "left").join(stored, "request_id", "left")
    return rep.select("request_id", "handle", "requested_count", "reported", "discovered", F.coalesce("stored", F.lit(0)).alias("stored"))


def _stored_video_table(spark: SparkSession, data_dir: str, job: str) -> str:
    path = f"{new_work_dir(spark, job)}/videos"
    rows = typed_videos(_read(spark, data_dir, "video_exports"))
    tb.start_table(rows.where(F.col("video_id").isNotNull()), path, "video_id", FILE_ORDER)
    return path


def _sortable(number: Column) -> Column:
    """A number as text that sorts like the number, so the first page or capture wins in a merge."""
    return F.lpad(number.cast("string"), 19, "0")


def save_posts_from_pages(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Posts of saved pages as video rows, merged into the stored video table where stored rows win.

    ``stored_path`` names an existing Parquet video table to merge into; without it a table holding
    the first row per video of the flat exports is started in a fresh folder.
    """
    posts = extract_posts(_read(spark, data_dir, "saved_pages"))
    rows = posts.select(
        F.concat(F.lit("page_"), _sortable(F.col("page_id"))).alias("source_file"),
        F.lit(0).cast("bigint").alias("line_no"),
        *flatten_post(F.col("post_json"), "dom"),
    )
    path = stored_path or _stored_video_table(spark, data_dir, "save_pages")
    tb.merge_new_keys(spark, path, rows.select("source_file", "line_no", *VIDEO_COLUMNS), "video_id", FILE_ORDER)
    return spark.read.parquet(path)


VIDEO_FEEDS = ["user_videos", "hashtag_videos", "sound_videos", "playlist_videos", "related_videos", "trending", "search_videos"]


def save_feed_videos(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Feeds of every engine assembled, their posts flattened and merged into the stored video table.

    ``stored_path`` names an existing Parquet video table to merge into; without it a table holding
    the first row per video of the flat exports is started in a fresh folder.
    """
    caps = _read(spark, data_dir, "captures").where(F.col("endpoint").isin(*VIDEO_FEEDS))
    items, _ = fd.assemble(caps)
    items = fd.with_item_text(items, caps)
    src = F.concat(F.lit("capture_"), _sortable(F.col("capture_id")))
    web = items.where(F.col("engine") != "tikwm").select(
        src.alias("source_file"), F.col("pos").cast("bigint").alias("line_no"), *flatten_post(F.col("item"), "api")
    )
    mirror = items.where(F.col("engine") == "tikwm").select(
        src.alias("source_file"), F.col("pos").cast("bigint").alias("line_no"), *adapt_mirror_post(F.col("item"))
    )
    batch = web.unionByName(mirror).where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    path = stored_path or _stored_video_table(spark, data_dir, "save_feeds")
    tb.merge_new_keys(spark, path, batch.select("source_file", "line_no", *VIDEO_COLUMNS), "video_id", FILE_ORDER)
    return spark.read.parquet(path)


def save_video_comments(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Per requested video: comments of both passes from the preferred engine, merged into the
    comment table; returns this call's six-column view.

    ``stored_path`` names an existing Parquet comment table to merge into; without it a table holding
    the first row per comment of the flat exports is started in a fresh folder.
    """
    targets = _read(spark, data_dir, "targets").where(F.col("kind") == "comments")
    req = targets.select(tg.video_id_of(F.col("raw")).alias("target"), "requested_count").where(F.col("target").isNotNull())
    req = col.largest_request(req, ["target"])
    caps = _read(spark, data_dir, "captures").where(F.col("endpoint") == "video_comments")
    caps = col.classified(caps, col.latest_runs(caps.drop("body").join(req, "target", "left_semi")))
    pref = fd.prefer_source(caps).select(F.col("video_id").alias("target"), F.col("chosen_engine").alias("engine"))
    merged = col.comment_passes(caps, None).join(pref, ["target", "engine"]).join(req, "target")
    merged = fd.with_item_text(col.requested_rows(merged, "feed_rank"), caps)
    c = F.from_json(F.col("item"), "cid string, id string, text string, create_time string, digg_count string, user string")
    u = F.from_json(c["user"], "unique_id string, nickname string")
    picked = merged.select(
        F.col("target").alias("video_id"),
        "feed_rank",
        F.coalesce(c["cid"], c["id"]).alias("cid"),
        c["text"].alias("text"),
        F.trim(c["digg_count"]).try_cast("bigint").alias("digg_count"),
        F.trim(c["create_time"]).try_cast("bigint").alias("create_time"),
        u["unique_id"].alias("user_unique_id"),
        u["nickname"].alias("user_nickname"),
    )
    # The picked rows feed both the merge and the returned view; cut the lineage once.
    picked = picked.checkpoint(eager=True)
    # Merge into the stored comment table: stored rows win.
    path = stored_path
    if path is None:
        path = f"{new_work_dir(spark, 'save_comments')}/comments"
        cols = ["cid", "aweme_id", "text", "digg_count", "create_time", "user_unique_id", "user_nickname", "source_file", "line_no"]
        first_comments(_read(spark, data_dir, "comment_exports").select(*cols)).write.mode("error").parquet(path)
    batch = picked.select(
        "cid",
        F.col("video_id").alias("aweme_id"),
        "text",
        "digg_count",
        "create_time",
        "user_unique_id",
        "user_nickname",
        F.concat(F.lit("collected_"), F.col("video_id")).alias("source_file"),
        F.col("feed_rank").cast("bigint").alias("line_no"),
    ).where(F.col("cid").isNotNull())
    tb.merge_new_keys(spark, path, batch, "cid", ["source_file", "line_no"])
    return picked.select(
        "cid",
        "text",
        F.coalesce("digg_count", F.lit(0)).alias("digg_count"),
        F.coalesce("create_time", F.lit(0)).alias("create_time"),
        "user_unique_id",
        "user_nickname",
    )
