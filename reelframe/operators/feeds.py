"""Feed assembly: archived response pages to ranked feed items.

A feed is the pages captured for one ``(run_id, engine, endpoint, target,
parent_id, pass_no)``.  Only successful pages count; for each page number
the earliest capture wins (later retries are copies).  The walk starts at
page 0 and ends at the first gap, or after the first page that meets one
of the feed's stop rules (the stop page still contributes its items).

A viral video's comment feed may hold a quarter of all pages, so the walk
runs on blocks of page numbers and carries totals from block to block.
Only item ids take part; an item's rank is the number of items on earlier
pages plus its place in its own page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.captures import ok_pages
from reelframe.operators.dedup import first_per_key

FEED = ["run_id", "engine", "endpoint", "target", "parent_id", "pass_no"]
COMMENT_ENDPOINTS = ("video_comments", "comment_replies")

# Stop reasons, in the order they are checked on a page.
EXHAUSTED = "exhausted"
SINGLE_PAGE = "single_page"
EMPTY_PAGE = "empty_page"
NOTHING_NEW = "nothing_new"
CURSOR_REPEATED = "cursor_repeated"
INCOMPLETE = "incomplete"
COUNT_REACHED = "count_reached"

# Consecutive snapshots without a new id that end a mirror trending feed.
TRENDING_IDLE_SNAPSHOTS = 3


def _objects(arr: Column) -> Column:
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda e: F.startswith(F.ltrim(e), F.lit("{")))


def _truthy(raw: Column) -> Column:
    """JSON value that Python would treat as true."""
    return F.coalesce(~raw.isin("false", "0", "", "0.0", "null", "[]", "{}"), F.lit(False))


def _truthy_text(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c)


def search_post_list(body: Column) -> Column:
    """Posts of a video-search page: item_list, else itemList, else the first non-empty object of each data entry."""
    p = F.from_json(body, "item_list array<string>, itemList array<string>, data array<string>")

    def first_obj(e):
        cands = [F.from_json(e, f"{k} string").getField(k) for k in ("item", "item_info", "itemInfo")]
        ok = [F.when(F.startswith(F.ltrim(c), F.lit("{")) & (F.size(F.json_object_keys(c)) > 0), c) for c in cands]
        return F.coalesce(*ok)

    from_data = F.filter(F.transform(_objects(p["data"]), first_obj), lambda e: e.isNotNull())
    chosen = F.when(F.size(p["item_list"]) > 0, p["item_list"]).when(F.size(p["itemList"]) > 0, p["itemList"]).otherwise(from_data)
    return _objects(chosen)


def _parsed(df: DataFrame) -> DataFrame:
    """Add the page's items (raw object texts), more-flag and returned cursor."""
    # Columns of their own, so that each text is parsed once whatever number of rules reads it.
    names = df.columns
    df = df.withColumn("_top", F.from_json(
        F.col("body"),
        "itemList array<string>, comments array<string>, user_list array<string>, data string, "
        "hasMore string, has_more string, cursor string",
    ))
    df = df.withColumn("_data", F.from_json(
        F.col("_top.data"),
        "videos array<string>, comments array<string>, challenge_list array<string>, "
        "hasMore string, has_more string, cursor string",
    ))
    top, d = F.col("_top"), F.col("_data")
    data = top["data"]
    data_list = F.when(F.startswith(F.ltrim(data), F.lit("[")), F.from_json(data, "array<string>"))
    eng, ep = F.col("engine"), F.col("endpoint")
    mirror = eng == "tikwm"
    items = (
        F.when(mirror & ep.isin(*COMMENT_ENDPOINTS), d["comments"])
        .when(mirror & (ep == "search_hashtags"), d["challenge_list"])
        .when(mirror & (ep == "trending"), F.coalesce(data_list, d["videos"]))
        .when(mirror, d["videos"])
        .when(ep.isin(*COMMENT_ENDPOINTS) | (eng == "dom"), top["comments"])
        .when(ep == "search_users", top["user_list"])
        .when(ep == "search_videos", search_post_list(F.col("body")))
        .otherwise(top["itemList"])
    )
    more = (
        F.when(mirror, _truthy(d["hasMore"]) | _truthy(d["has_more"]))
        .when(ep.isin(*COMMENT_ENDPOINTS, "search_users") | (eng == "dom"), _truthy(top["has_more"]))
        .when(ep == "search_videos", _truthy(top["hasMore"]) | _truthy(top["has_more"]))
        .otherwise(_truthy(top["hasMore"]))
    )
    cursor = F.when(mirror, d["cursor"]).otherwise(top["cursor"])
    return df.select(*names, _objects(items).alias("_items"), more.alias("more"), cursor.alias("cursor"))


def item_key(item: Column) -> Column:
    """Identity of a feed item, by feed kind; null when the item has none."""
    eng, ep = F.col("engine"), F.col("endpoint")

    def g(path):
        return _truthy_text(F.get_json_object(item, path))

    return (
        F.when((eng == "tikwm") & ep.isin(*COMMENT_ENDPOINTS), F.coalesce(g("$.id"), g("$.cid")))
        .when(ep.isin(*COMMENT_ENDPOINTS) | (eng == "dom"), g("$.cid"))
        .when(ep == "search_users", g("$.user_info.secUid"))
        .when(eng == "tikwm", F.coalesce(g("$.video_id"), g("$.id")))
        .otherwise(F.get_json_object(item, "$.id"))
    )


def feed_pages(captures: DataFrame, feed: list[str] = FEED) -> DataFrame:
    """Successful pages, one capture per page number, with the ids of their items but no bodies.

    ``_feed`` holds the feed's columns as one struct: structs with equal
    parts are equal even where a part is null, so plain joins work on it.
    Bodies are parsed once; the narrow result is checkpointed to the shared
    folder because the walk reads it several times.
    """
    pages = _parsed(ok_pages(captures)).where(F.col("seq") >= 0).select(
        F.struct(*feed).alias("_feed"), "engine", "endpoint", "seq", "captured_at", "capture_id", "request_cursor",
        "more", "cursor", F.transform("_items", item_key).alias("_ids"),
    )
    return first_per_key(pages, ["_feed", "seq"], ["captured_at", "capture_id"]).checkpoint(eager=True)


# Page numbers per block when totals are carried along a feed.
BLOCK_PAGES = 4096


def carried(pages: DataFrame, sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None) -> DataFrame:
    """Add totals over each feed's earlier pages: a sum (0 at first) or a maximum (null at first) per named value.

    Every feed is cut into blocks of page numbers.  A window inside each
    block and one over the small table of block totals give the result, so
    no task ever holds the pages of a whole feed.
    """
    named = [(n, v, F.sum) for n, v in (sums or {}).items()] + [(n, v, F.max) for n, v in (maxes or {}).items()]
    blocked = pages.withColumn("_block", F.floor(F.col("seq") / F.lit(BLOCK_PAGES)))
    totals = blocked.groupBy("_feed", "_block").agg(*[agg(v).alias(f"_of_{n}") for n, v, agg in named])
    earlier = Window.partitionBy("_feed").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_feed", "_block", *[agg(f"_of_{n}").over(earlier).alias(f"_to_{n}") for n, _, agg in named])
    inside = Window.partitionBy("_feed", "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)

    def total(name: str, value: Column, agg) -> Column:
        start, here = F.col(f"_to_{name}"), agg(value).over(inside)
        if agg is F.max:
            return F.greatest(start, here)
        return F.coalesce(start, F.lit(0)) + F.coalesce(here, F.lit(0))

    joined = blocked.join(totals, ["_feed", "_block"])
    return joined.select(*pages.columns, *[total(n, v, agg).alias(n) for n, v, agg in named])


def _first_places(pages: DataFrame, known: DataFrame | None = None, known_keys: tuple = ()) -> DataFrame:
    """Per page (``_feed``, ``seq``), the positions ``_new`` of items seen for the first time in their feed.

    Comments without an id can't repeat, so each is new; trending videos
    without one are left out.
    """
    listed = pages.select("_feed", "endpoint", "seq", F.posexplode("_ids").alias("pos", "item_id"))
    listed = listed.where(F.col("item_id").isNotNull() | (F.col("endpoint") != "trending"))
    if known is not None:
        listed = listed.select("*", *[F.col("_feed")[k].alias(k) for k in known_keys])
        listed = listed.join(known.select(*known_keys, "item_id"), [*known_keys, "item_id"], "left_anti")
    firsts = first_per_key(
        listed.select("_feed", "item_id", "seq", "pos"), ["_feed", "item_id"], ["seq", "pos"], keep_null_keys=True
    )
    return firsts.groupBy("_feed", "seq").agg(F.collect_list("pos").alias("_new"))


def _ranked_items(pages: DataFrame, limit: int | None) -> DataFrame:
    """Items of walked pages with their place in the feed: the page's offset plus the place in the page."""
    if limit is not None:
        pages = pages.where(F.col("_offset") < limit)
    listed = pages.select("_feed.*", "seq", "capture_id", "_offset", F.posexplode("_entries").alias("_i", "_e"))
    rank = (F.col("_offset") + F.col("_i") + 1).cast("int")
    out = listed.select(
        *listed.columns[:-3], F.col("_e.pos").alias("pos"), rank.alias("feed_rank"), F.col("_e.item_id").alias("item_id")
    )
    return out if limit is None else out.where(F.col("feed_rank") <= limit)


def _int_or_zero(c: Column) -> Column:
    """Cursor text as an integer; text that is not an integer reads as 0."""
    return F.coalesce(F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint")), F.lit(0))


def _cursor_rule(eng: Column, ep: Column) -> Column:
    """Which cursor test ends the feed: 'int_unchanged_seen', 'int_seen', 'int_unchanged', 'unchanged', 'blank_seen' or null."""
    return (
        F.when((eng == "api") & (ep == "user_videos"), F.lit("int_unchanged_seen"))
        .when((eng == "api") & ep.isin(*COMMENT_ENDPOINTS), F.lit("int_seen"))
        .when((eng == "api") & (ep == "search_users"), F.lit("int_unchanged"))
        .when((eng == "api") & (ep == "search_videos"), F.lit("unchanged"))
        .when((eng == "tikwm") & ~ep.isin("trending"), F.lit("blank_seen"))
    )


def _cursor_stop(eng: Column, ep: Column) -> Column:
    """True when the returned cursor leads nowhere new; ``_first_use`` is the first page that was asked for with it."""
    rule = _cursor_rule(eng, ep)
    cur, req = F.col("cursor"), F.col("request_cursor")
    is_int = F.coalesce(cur.rlike(r"^-?[0-9]+$"), F.lit(False))
    blank = cur.isNull() | (F.trim(cur) == "")
    seen = F.coalesce(F.col("_first_use") <= F.col("seq"), F.lit(False))
    zero_seen = F.coalesce(ep.isin(*COMMENT_ENDPOINTS) & (cur == "0"), F.lit(False))
    unchanged = F.coalesce(cur == req, F.lit(False))
    return (
        F.when(rule == "int_unchanged_seen", ~is_int | unchanged | seen)
        .when(rule == "int_seen", ~is_int | seen | zero_seen)
        .when(rule == "int_unchanged", ~is_int | unchanged)
        .when(rule == "unchanged", _int_or_zero(cur) == _int_or_zero(req))
        .when(rule == "blank_seen", blank | seen | zero_seen)
        .otherwise(F.lit(False))
    )


def assemble(
    captures: DataFrame,
    feed: list[str] = FEED,
    count: int | None = None,
    known: DataFrame | None = None,
    known_keys: tuple = (),
) -> tuple[DataFrame, DataFrame]:
    """(items, endings): ranked items of every feed and why each feed ended.

    ``known`` lists items (``known_keys`` plus ``item_id``) that count as
    already seen, as the rows kept from an earlier pass over the same target.
    ``count`` cuts every feed at that many items.

    A feed that ends by no rule of its own is incomplete when a further page
    was tried, and has reached its count when none was.  Feeds without any
    successful page have an ending too, with no pages.  Items carry no text;
    ``with_item_text`` adds it.
    """
    pages = feed_pages(captures, feed)
    eng, ep = F.col("engine"), F.col("endpoint")
    trending_mirror = (eng == "tikwm") & (ep == "trending")
    unique = ep.isin(*COMMENT_ENDPOINTS) | trending_mirror

    pages = pages.join(_first_places(pages.where(unique), known, known_keys), ["_feed", "seq"], "left")
    entries = F.transform("_ids", lambda e, i: F.struct(i.alias("pos"), e.alias("item_id")))
    new_entries = F.filter(entries, lambda e: F.coalesce(F.array_contains("_new", e["pos"]), F.lit(False)))
    pages = pages.withColumn("_entries", F.when(unique, new_entries).otherwise(entries))
    n_kept = F.size("_entries")

    used = pages.where(F.col("request_cursor").isNotNull()).groupBy("_feed", F.col("request_cursor").alias("cursor")).agg(
        F.min("seq").alias("_first_use")
    )
    pages = pages.join(used, ["_feed", "cursor"], "left")

    walked = carried(pages, {"_before": F.lit(1)}, {"_last_new": F.when(n_kept > 0, F.col("seq"))})
    walked = walked.where(F.col("seq") == F.col("_before"))
    idle = (n_kept == 0) & (F.col("seq") - F.coalesce("_last_new", F.lit(-1)) >= TRENDING_IDLE_SNAPSHOTS)
    has_more_flag = ~(((eng == "api") & ep.isin("related_videos", "trending")) | trending_mirror)
    stops_on_empty = ((eng == "api") & (ep == "trending")) | ((eng == "tikwm") & ~ep.isin("video_comments", "trending"))
    reason = (
        F.when(has_more_flag & ~F.col("more"), F.lit(EXHAUSTED))
        .when((eng == "api") & (ep == "related_videos"), F.lit(SINGLE_PAGE))
        .when(stops_on_empty & (F.size("_ids") == 0), F.lit(EMPTY_PAGE))
        .when(ep.isin(*COMMENT_ENDPOINTS) & (eng != "dom") & (n_kept == 0), F.lit(NOTHING_NEW))
        .when(trending_mirror & idle, F.lit(NOTHING_NEW))
        .when(_cursor_stop(eng, ep), F.lit(CURSOR_REPEATED))
    )
    walked = walked.withColumn("_reason", reason)
    kept = carried(walked, {"_offset": n_kept, "_stops": F.col("_reason").isNotNull().cast("int")}).where(F.col("_stops") == 0)

    ends = kept.groupBy("_feed").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(n_kept).alias("items"),
        F.max("seq").alias("_last"),
        F.max_by("_reason", "seq").alias("_reason"),
    )
    tried = captures.groupBy(F.struct(*feed).alias("_feed")).agg(F.max("seq").alias("_tried"))
    more_tried = F.col("_last").isNull() | (F.col("_tried") > F.col("_last"))
    end_reason = F.coalesce("_reason", F.when(more_tried, F.lit(INCOMPLETE)).otherwise(F.lit(COUNT_REACHED)))
    total = F.coalesce("items", F.lit(0))
    if count is not None:
        end_reason = F.when(total >= count, F.lit(COUNT_REACHED)).otherwise(end_reason)
        total = F.least(total, F.lit(count))
    endings = tried.join(ends, "_feed", "left").select(
        "_feed.*", F.coalesce("pages", F.lit(0)).alias("pages"), total.alias("items"), end_reason.alias("end_reason")
    )
    return _ranked_items(kept, count), endings


def with_item_text(items: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``item``, the JSON text of assembled items, and their page's ``captured_at``.

    Pages are read again, but only the texts of wanted items are shuffled.
    """
    wanted = items.groupBy("capture_id").agg(F.collect_set("pos").alias("_wanted"))
    pages = _parsed(captures.join(wanted, "capture_id"))
    texts = F.transform("_wanted", lambda pos: F.struct(pos.alias("pos"), F.get("_items", pos).alias("item")))
    found = pages.select("capture_id", "captured_at", texts.alias("_texts")).dropDuplicates(["capture_id"])
    return items.join(found.select("capture_id", "captured_at", F.inline("_texts")), ["capture_id", "pos"])


def simple_item_feed(captures: DataFrame, engine: str, endpoint: str, max_rank: int) -> DataFrame:
    """Items of paged feeds that stop after the first page whose more-flag is not true."""
    caps = captures.where((F.col("engine") == engine) & (F.col("endpoint") == endpoint))
    pages = feed_pages(caps, ["run_id", "target"]).withColumn(
        "_entries", F.transform("_ids", lambda e, i: F.struct(i.alias("pos"), e.alias("item_id")))
    )
    walked = carried(pages, {"_before": F.lit(1), "_offset": F.size("_ids"), "_stops": (~F.col("more")).cast("int")})
    kept = walked.where((F.col("seq") == F.col("_before")) & (F.col("_stops") == 0))
    return _ranked_items(kept, max_rank).select("run_id", "target", "feed_rank", F.col("item_id").alias("video_id"))


def related_edges(captures: DataFrame, max_rank: int = 16) -> DataFrame:
    """Seed video to recommended video, from the first page of each related feed."""
    caps = captures.where((F.col("engine") == "api") & (F.col("endpoint") == "related_videos"))
    pages = _parsed(ok_pages(caps)).select("run_id", "target", "seq", "captured_at", "capture_id", "_items")
    first = first_per_key(pages, ["run_id", "target"], ["seq", "captured_at", "capture_id"])
    edges = first.select("run_id", F.col("target").alias("parent_video_id"), F.posexplode("_items").alias("pos", "item"))
    return edges.select(
        "run_id", "parent_video_id", (F.col("pos") + 1).cast("int").alias("rank"), F.get_json_object("item", "$.id").alias("video_id")
    ).where(F.col("rank") <= max_rank)


def trending_feed(captures: DataFrame, max_ids: int = 30, idle: int = TRENDING_IDLE_SNAPSHOTS) -> DataFrame:
    """Mirror trending snapshots combined per region in first-seen order.

    Snapshots are walked in page order whatever the gaps, and end after
    ``idle`` snapshots in a row without a new video.
    """
    caps = captures.where((F.col("engine") == "tikwm") & (F.col("endpoint") == "trending"))
    pages = feed_pages(caps, ["run_id", "target"])
    snaps = pages.join(_first_places(pages), ["_feed", "seq"], "left")
    snaps = carried(snaps, {"_nth": F.lit(1)})
    snaps = carried(snaps, maxes={"_last_new": F.when(F.col("_new").isNotNull(), F.col("_nth"))})
    ends = F.col("_new").isNull() & (F.col("_nth") - F.coalesce("_last_new", F.lit(-1)) >= idle)
    snaps = carried(snaps, {"_stops": ends.cast("int")}).where(F.col("_stops") == 0)
    found = snaps.select("_feed.*", "seq", "_ids", F.explode("_new").alias("pos"))
    # At most max_ids rows per feed survive the window group limit before the shuffle.
    w = Window.partitionBy("run_id", "target").orderBy("seq", "pos")
    ranked = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_ids)
    return ranked.select(
        "run_id", F.col("target").alias("region"), F.col("rank").cast("int"), F.get("_ids", F.col("pos")).alias("video_id")
    )


ENGINE_PRIORITY = {"api": 0, "tikwm": 1, "dom": 2}


def prefer_source(captures: DataFrame, endpoint: str = "video_comments") -> DataFrame:
    """Per target, the first engine in priority order with a successful response."""
    from reelframe.operators.captures import with_class

    rows = with_class(captures.where(F.col("endpoint") == endpoint)).select(
        "target", "engine", (F.col("response_class") == "ok").alias("ok")
    )
    prio = F.lit(None).cast("int")
    for e, p in ENGINE_PRIORITY.items():
        prio = F.when(F.col("engine") == e, F.lit(p)).otherwise(prio)
    per_engine = rows.groupBy("target", "engine").agg(F.max("ok").alias("ok")).withColumn("_p", prio)
    return per_engine.groupBy("target").agg(
        F.array_sort(F.collect_set("engine")).alias("engines_tried"),
        F.min_by(F.when(F.col("ok") & F.col("_p").isNotNull(), F.col("engine")), F.when(F.col("ok") & F.col("_p").isNotNull(), F.col("_p"))).alias("chosen_engine"),
    ).select(F.col("target").alias("video_id"), "engines_tried", "chosen_engine")
