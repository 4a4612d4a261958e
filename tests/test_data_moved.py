"""How much data jobs move between machines, read from Spark's event log of a session of their own."""

import json
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelframe.sources.tables import SCHEMAS

SESSION = """
import importlib, sys
from pyspark.sql import SparkSession
work, module, job, data_dir = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8", "spark.local.dir": work + "/local", "spark.checkpoint.dir": work + "/shared",
        "spark.sql.warehouse.dir": work + "/warehouse", "spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + work + "/events",
        "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}
spark = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
spark.sparkContext.setCheckpointDir(work + "/shared")
getattr(importlib.import_module(module), job)(spark, data_dir).write.format("noop").mode("overwrite").save()
spark.stop()
"""


def moved(work, module, job, data_dir):
    """MB that a job shuffles and broadcasts."""
    (work / "events").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    command = [sys.executable, "-c", SESSION, str(work), f"reelframe.plans.{module}", job, data_dir]
    subprocess.run(command, check=True, cwd=root, env=os.environ | {"PYTHONPATH": root}, capture_output=True, timeout=300)
    sums, sent = Counter(), set()

    def broadcasts(plan):
        own = {m["accumulatorId"] for m in plan["metrics"] if m["name"] == "data size"} if plan["nodeName"].startswith("BroadcastExchange") else set()
        return own.union(*map(broadcasts, plan["children"]))

    (log,) = (p for p in (work / "events").iterdir() if not p.name.startswith("."))
    for event in map(json.loads, log.read_text().splitlines()):
        if "sparkPlanInfo" in event:
            sent |= broadcasts(event["sparkPlanInfo"])
        if event["Event"].endswith("DriverAccumUpdates"):
            sums["broadcast"] += sum(size / 1e6 for number, size in event["accumUpdates"] if number in sent)
        if event["Event"] == "SparkListenerTaskEnd" and event.get("Task Metrics"):
            sums["shuffled"] += event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] / 1e6
    return sums


def write_tables(spark, folder, made):
    for name, rows in made.items():
        spark.createDataFrame([], SCHEMAS[name]).unionByName(rows, allowMissingColumns=True).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("module, job", [("collection_jobs", "save_user_backup")])
def test_many_requests_for_one_user_do_not_multiply_its_videos(spark, tmp_path, module, job):
    # Made-up tables: 400 requests for all 5,000 videos of one user.
    made = {
        "targets": spark.range(400).select(F.col("id").alias("request_id"), F.lit("user").alias("kind"), F.lit("@ann").alias("raw"), F.lit(0).alias("requested_count")),
        "video_exports": spark.range(5000).select(
            F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("video_id"), F.lit("ann").alias("author_username"),
            F.date_format(F.timestamp_seconds(F.col("id") * 9999), "yyyy-MM-dd HH:mm:ss").alias("video_timestamp"),
        ),
        "captures": spark.range(0).select(F.col("id").alias("capture_id")),
    }
    assert moved(tmp_path, module, job, write_tables(spark, tmp_path / "data", made))["shuffled"] < 3


def test_many_requests_for_one_video_do_not_multiply_its_comments(spark, tmp_path):
    # Made-up tables: 400 requests for all 5,000 comments of one video.
    made = {
        "targets": spark.range(400).select(F.col("id").alias("request_id"), F.lit("comments").alias("kind"), F.lit("7").alias("raw"), F.lit(0).alias("requested_count")),
        "comment_exports": spark.range(5000).select(F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("cid"), F.lit("7").alias("aweme_id")),
    }
    assert moved(tmp_path, "comment_analysis", "video_comments", write_tables(spark, tmp_path / "data", made))["shuffled"] < 1
