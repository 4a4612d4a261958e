"""Streaming jobs over the collected-data tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from reelframe.functions.jsonx import is_json_object
from reelframe.functions.responses import OK
from reelframe.operators.captures import adapt_mirror_videos, flatten_videos, with_class
from reelframe.operators.dedup import first_per_key
from reelframe.operators.nested import flatten_nested, readable, seen_item_type, widened
from reelframe.operators.tables import add_unseen
from reelframe.operators.videos import video_table
from reelframe.sources.storage import new_work_dir
from reelframe.sources.tables import SCHEMAS, VIDEO_COLUMNS, read_table, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """A table of ``data_dir`` read as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder, so
    new part files arriving later are picked up; a table stored as one file
    is streamed from its parent folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(writer, path: str | None = None) -> None:
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_unseen_keys(stream: DataFrame, key: str, columns: Sequence[str], sink: str, checkpoint: str) -> None:
    """Append each key's first arriving row to a Parquet sink, exactly once; rows with a null key are left out.

    Streaming deduplication keeps the seen keys in checkpointed state and the
    file sink commits each micro-batch once, so replays and restarts never
    add or change rows.
    """
    rows = stream.where(F.col(key).isNotNull()).dropDuplicates([key]).select(*columns)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    _run(writer, sink)


def stream_merge_comments(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Comment exports streamed into a table keyed by cid; restarts add nothing.

    ``work`` is the folder of the table and its checkpoint.  A call with the
    folder of an earlier one goes on where that one stopped; without it the
    job starts anew.
    """
    work = work or new_work_dir(spark, "stream_comments")
    cols = ["cid", "aweme_id", "source_file", "line_no", "digg_count"]
    merge_unseen_keys(table_stream(spark, data_dir, "comment_exports"), "cid", cols, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


def stream_merge_videos(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Video exports streamed into a table keyed by video_id; ``work`` as in ``stream_merge_comments``."""
    work = work or new_work_dir(spark, "stream_videos")
    cols = SCHEMAS["video_exports"].split(", ")
    names = [c.split(" ")[0] for c in cols]
    rows = table_stream(spark, data_dir, "video_exports").where(F.col("video_id") != "")
    merge_unseen_keys(rows, "video_id", names, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(
        "video_id", "source_file", "line_no", "video_timestamp", "video_playcount", "author_username"
    )


def stream_response_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of captures per engine, endpoint and response class."""
    work = new_work_dir(spark, "stream_classes")
    caps = table_stream(spark, data_dir, "captures")
    counts = with_class(caps).groupBy("engine", "endpoint", "response_class").agg(F.count(F.lit(1)).alias("n"))
    out = f"{work}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch's complete result goes to its own folder; a replayed batch rewrites the same one.
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(publish)
    _run(writer)
    published = spark.read.parquet(out)
    latest = published.agg(F.max("batch_id").alias("batch_id"))
    return published.join(latest, "batch_id").select("engine", "endpoint", "response_class", "n")


ITEM_TAGS = ("item_seq", "dataset_id", "source_file", "received_at")


def append_flat_items(items: DataFrame, work: str) -> None:
    """Append streamed scraper items to a flat table whose columns grow with the keys that arrive.

    The item type is kept in ``types`` and widened by each micro-batch.  Rows go to ``items/<since>/<batch>``, ``since``
    being the batch that last changed the type, so all files of a ``since`` folder have the same columns.  A batch that
    runs again finds the type as it was and writes the same folder.
    """
    spark = items.sparkSession
    types = f"{work}/types"

    def keep_type(item_type: StructType, batch_id: int, mode: str) -> None:
        spark.range(1).select(F.lit(item_type.json()).alias("type")).write.mode(mode).parquet(f"{types}/batch_id={batch_id}")

    def append(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema("type string, batch_id bigint").parquet(types).where(F.col("batch_id") < batch_id)
        last = earlier.orderBy(F.desc("batch_id")).first()
        known, since = StructType.fromJson(json.loads(last["type"])), last["batch_id"]
        item_type = widened(known, seen_item_type(batch, "item"))
        if item_type != known:
            keep_type(item_type, batch_id, "overwrite")
            since = batch_id
        flat = flatten_nested(batch, "item", readable(item_type), keep=ITEM_TAGS)
        flat.write.mode("overwrite").parquet(f"{work}/items/{since}/{batch_id}")

    keep_type(StructType([]), -1, "ignore")
    _run(items.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(append))


def _as_type(column: Column, held: DataType, wanted: DataType) -> Column:
    if isinstance(held, (StructType, ArrayType)):
        text = F.to_json(column)
        return text if isinstance(wanted, StringType) else F.from_json(text, wanted)
    return column.cast(wanted)


def read_flat_items(spark: SparkSession, work: str) -> DataFrame:
    """The table of ``append_flat_items`` with the columns of its latest type; rows from before a key was known have nulls."""
    changes = spark.read.schema("type string, batch_id bigint").parquet(f"{work}/types").select("batch_id").orderBy(F.desc("batch_id"))
    table = None
    for since in [r["batch_id"] for r in changes.collect()]:  # one row per change of the type
        try:
            rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/items/{since}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # the first batch already had a type of its own
        if table is not None:
            types = {f.name: f.dataType for f in table.schema.fields}
            rows = rows.select(
                *[
                    _as_type(F.col(quoted), f.dataType, types[f.name]).alias(f.name) if types.get(f.name, f.dataType) != f.dataType else F.col(quoted)
                    for f in rows.schema.fields
                    for quoted in ["`" + f.name.replace("`", "``") + "`"]
                ]
            )
        table = rows if table is None else table.unionByName(rows, allowMissingColumns=True)
    return table if table is not None else spark.createDataFrame([], SCHEMAS["scraper_items"]).select(*ITEM_TAGS)


def stream_scraper_items(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Scraper items as a stream: parse, flatten two levels, tag with dataset and arrival, append.

    ``work`` as in ``stream_merge_comments``; keys that first appear later get columns of their own.
    """
    work = work or new_work_dir(spark, "stream_items")
    append_flat_items(table_stream(spark, data_dir, "scraper_items"), work)
    return read_flat_items(spark, work)


def add_feed_videos(captures: DataFrame, table: str, failed: str, checkpoint: str) -> None:
    """Add the posts of streamed responses to a stored video table that may have rows from elsewhere.

    Every micro-batch is compared with the table as it then is, so a batch that runs again adds nothing, nor does one
    with videos that another job has added meanwhile.  Two jobs must not append at the same moment.  Responses that
    aren't ok go to ``failed``, one folder per batch, with their class.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classed = with_class(batch).persist()
        try:
            aside = classed.where(F.col("response_class") != OK)
            aside.write.mode("overwrite").parquet(f"{failed}/batch_id={batch_id}")
            ok = classed.where(F.col("response_class") == OK)
            posts = flatten_videos(ok).unionByName(adapt_mirror_videos(ok)).where(F.col("video_id") != "")
            first = first_per_key(posts, ["video_id"], ["capture_id", "item_pos"])
            add_unseen(spark, table, first.select(*VIDEO_COLUMNS, F.lit(False).alias("was_stored")), "video_id")
        finally:
            classed.unpersist()

    _run(captures.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))


def stream_feed_videos(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The stored video table, kept up to date from responses of batch runs as they arrive.

    Without ``work`` the table starts with the first row per video of the flat exports.  With the folder of an earlier
    call the job goes on with that table (``videos``) and reads only responses that have arrived since.
    """
    if work is None:
        work = new_work_dir(spark, "stream_feeds")
        stored = video_table(read_table(spark, data_dir, "video_exports"))
        stored.select(*VIDEO_COLUMNS, F.lit(True).alias("was_stored")).write.parquet(f"{work}/videos")
    add_feed_videos(table_stream(spark, data_dir, "batch_captures"), f"{work}/videos", f"{work}/failed", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/videos").select(
        "video_id", "was_stored", "video_playcount", "video_description", "author_username", "data_collection_engine"
    )


def fresh_items(items: DataFrame, memory: str = "2 days") -> DataFrame:
    """Streamed scraper items without those whose video was passed on less than ``memory`` before.

    A video is forgotten once items are ``memory`` newer than the end of its time, so the state holds some days of
    videos however long the stream runs.  Items must arrive roughly in order of ``received_at``: those older than the
    newest by more than ``memory`` are dropped when their batch begins.  Items without an id are told apart by
    ``item_seq``.
    """
    found = F.from_json(F.when(is_json_object(F.col("item")), F.col("item")), "id string")["id"]
    rows = items.select("item_seq", F.nullif(found, F.lit("")).alias("video_id"), "dataset_id", "received_at")
    unnamed = rows.withColumn("unnamed", F.when(F.col("video_id").isNull(), F.col("item_seq")))
    return unnamed.withWatermark("received_at", memory).dropDuplicatesWithinWatermark(["video_id", "unnamed"]).drop("unnamed")


def stream_fresh_items(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int = 10_000) -> DataFrame:
    """Scraper items passed on once per video and two days; ``work`` as in ``stream_merge_comments``.

    Files that are there at the start may be in any order as long as they fit in one batch.
    """
    work = work or new_work_dir(spark, "stream_fresh")
    fresh = fresh_items(table_stream(spark, data_dir, "scraper_items", files_per_batch))
    writer = fresh.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint").outputMode("append")
    _run(writer, f"{work}/items")
    return spark.read.schema(fresh.schema).parquet(f"{work}/items")
