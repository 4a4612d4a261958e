import os

import pandas as pd
from pyspark.sql import functions as F

from reelframe.functions.responses import response_class
from reelframe.sources.tables import read_table
from reelframe.streaming import jobs as sj


def test_stream_merge_comments_one_row_per_cid(spark, sf_dir):
    got = sj.stream_merge_comments(spark, sf_dir).toPandas()
    src = pd.read_parquet(os.path.join(sf_dir, "comment_exports.parquet"))
    src = src[src.cid.notna()]
    assert got.cid.is_unique
    assert set(got.cid) == set(src.cid)
    keys = set(map(tuple, src[["cid", "aweme_id", "source_file", "line_no"]].astype(str).values))
    assert all(tuple(map(str, r)) in keys for r in got[["cid", "aweme_id", "source_file", "line_no"]].values)


def test_an_empty_comment_id_is_a_key_like_any_other(spark, tmp_path):
    rows = spark.createDataFrame([("", 1), ("", 2), (None, 3), ("a", 4)], "cid string, line_no bigint")
    rows.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "in"))
    sj.merge_unseen_keys(stream, "cid", ["cid"], str(tmp_path / "sink"), str(tmp_path / "ck"))
    assert sorted(r.cid for r in spark.read.parquet(str(tmp_path / "sink")).collect()) == ["", "a"]


def test_restart_and_replay_add_nothing(spark, sf_dir, tmp_path):
    rows = read_table(spark, sf_dir, "comment_exports").select("cid", "aweme_id", "source_file", "line_no", "digg_count")
    inbox = tmp_path / "inbox"
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, p in enumerate(parts):
        p.write.parquet(str(inbox / f"drop{i}"))
    stream = (
        spark.readStream.schema(rows.schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(str(inbox))
    )
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    cols = ["cid", "aweme_id", "source_file", "line_no", "digg_count"]
    sj.merge_unseen_keys(stream, "cid", cols, sink, ck)
    first = spark.read.parquet(sink).count()
    # Replay: the same rows arrive again as a new drop; then restart from the checkpoint.
    parts[0].write.parquet(str(inbox / "replay"))
    for _ in range(2):
        sj.merge_unseen_keys(stream, "cid", cols, sink, ck)
    out = spark.read.parquet(sink)
    distinct = rows.where(F.col("cid").isNotNull()).select("cid").distinct().count()
    assert first == distinct == out.count() == out.select("cid").distinct().count()


def test_stream_response_classes_equals_batch(spark, sf_dir):
    caps = read_table(spark, sf_dir, "captures")
    batch = caps.select(
        "engine", "endpoint", response_class(F.col("engine"), F.col("endpoint"), F.col("http_status"), F.col("body")).alias("c")
    ).groupBy("engine", "endpoint", "c").count()
    exp = {(r[0], r[1], r[2]): r[3] for r in batch.collect()}
    got = {(r[0], r[1], r[2]): r[3] for r in sj.stream_response_classes(spark, sf_dir).collect()}
    assert got == exp


def test_stream_videos_and_items(spark, sf_dir):
    v = sj.stream_merge_videos(spark, sf_dir).toPandas()
    src = pd.read_parquet(os.path.join(sf_dir, "video_exports.parquet"))
    src = src[src.video_id.notna() & (src.video_id != "")]
    assert v.video_id.is_unique and set(v.video_id) == set(src.video_id)
    items = sj.stream_scraper_items(spark, sf_dir)
    n = pd.read_parquet(os.path.join(sf_dir, "scraper_items.parquet")).shape[0]
    assert items.count() == n and "authorMeta_name" in items.columns


def test_stream_reads_a_table_stored_as_part_files(spark, sf_dir, tmp_path):
    src = read_table(spark, sf_dir, "video_exports")
    table = str(tmp_path / "video_exports.parquet")
    work = str(tmp_path / "work")
    early, late = src.randomSplit([1.0, 1.0], seed=3)
    early.repartition(3).write.parquet(table)
    first = sj.stream_merge_videos(spark, str(tmp_path), work).count()
    # More files arrive; the job is called again with its folder and adds only their new videos.
    late.write.mode("append").parquet(table)
    got = sj.stream_merge_videos(spark, str(tmp_path), work).toPandas()
    assert 0 < first < len(got)
    want = src.where(F.col("video_id").isNotNull() & (F.col("video_id") != "")).select("video_id").distinct().count()
    assert got.video_id.is_unique and len(got) == want
