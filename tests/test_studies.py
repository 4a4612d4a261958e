import json
import random

import pytest
from pyspark.sql import functions as F
from reelframe.operators.research import comment_trees


def test_threads_of_repeated_and_orphaned_comments(spark):
    """The comments are made up: a long chain of replies, a cycle, an unknown parent and a repeated id."""
    rows = [("top", "v", "v", 2)] + [(f"r{n}", "v", f"r{n - 1}" if n else "top", 1) for n in range(300)]
    rows += [("a", "v", "b", 1), ("b", "v", "a", 1), ("lost", "v", "gone", 1), ("under", "v", "lost", 1), ("none", "v", None, 1)]
    rows += [("top", "v", "r5", 3), ("other", "w", "r0", 1)]
    comments = spark.createDataFrame(rows, "id string, video_id string, parent_comment_id string, at int")
    got = {r.id: (r.root_id, r.depth, r.descendants) for r in comment_trees(comments.withColumn("scraped_at", F.timestamp_seconds("at"))).collect()}
    assert got["top"] == ("top", 0, 301) and got["r0"] == ("top", 1, 300) and got["r299"] == ("top", 300, 0) and got["other"] == ("top", 2, 0)
    assert all(got[c] == (None, None, None) for c in ("a", "b", "lost", "under", "none"))


def page(capture_id, seq, comments, more, run="a", target="v1", at=0):
    body = json.dumps({"comments": comments, "has_more": more, "cursor": seq + 1, "statusCode": 0})
    return (capture_id, run, "dom", "video_comments", target, None, 0, seq, None if seq == 0 else str(seq), 200, at, body)
