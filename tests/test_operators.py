"""Generic operators against direct computations on random made-up rows."""

import random

import pandas as pd
from pyspark.sql import functions as F

from reelframe.operators.dedup import first_per_key
from reelframe.operators.ranking import rank_in_groups


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about half of the rows; some orders are null.
        g = "hot" if rnd.random() < 0.5 else f"g{rnd.randrange(12)}"
        o = None if rnd.random() < 0.1 else rnd.randrange(50)
        rows.append((g, o, i, rnd.choice([1, 2, 5, 0])))
    return rows


def test_rank_in_groups_equals_row_number(spark):
    for seed in range(3):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, "g string, o int, k int, lim int")
        order = [F.col("o").desc_nulls_last(), F.col("k").asc()]
        blocks = [(F.floor(F.col("o") / 7), "desc_nulls_last")]
        got = {(r["g"], r["k"]): r["rank"] for r in rank_in_groups(df, ["g"], blocks, order).collect()}
        pdf = pd.DataFrame(rows, columns=["g", "o", "k", "lim"])
        pdf["nul"] = pdf.o.isna()
        pdf = pdf.sort_values(["g", "nul", "o", "k"], ascending=[True, True, False, True])
        pdf["rank"] = pdf.groupby("g").cumcount() + 1
        assert got == {(r.g, r.k): r.rank for r in pdf.itertuples()}
        limited = rank_in_groups(df.withColumn("_l", F.lit(3)), ["g"], blocks, order, limit=F.col("_l"))
        assert {(r["g"], r["k"]) for r in limited.collect()} == {(r.g, r.k) for r in pdf.itertuples() if r.rank <= 3}


def test_first_per_key_modes(spark):
    rows = [("a", 2, "x"), ("a", 1, "y"), (None, 5, "n1"), (None, 3, "n2"), ("b", 1, "z")]
    df = spark.createDataFrame(rows, "key string, o int, v string")
    table = {(r["key"], r["v"]) for r in first_per_key(df, ["key"], ["o"]).collect()}
    assert table == {("a", "y"), ("b", "z"), (None, "n2")}
    feed = sorted((r["key"] or "", r["v"]) for r in first_per_key(df, ["key"], ["o"], keep_null_keys=True).collect())
    assert feed == [("", "n1"), ("", "n2"), ("a", "y"), ("b", "z")]


def test_histogram_matches_numpy(spark):
    import numpy as np

    from reelframe.operators.histogram import histogram

    rnd = random.Random(11)
    cases = {
        "spread": [rnd.randrange(0, 600) for _ in range(300)] + [None] * 5,
        "constant": [7] * 20,
        "edges": [0, 10, 20, 30, 40, 10, 20],
    }
    for name, vals in cases.items():
        df = spark.createDataFrame([(v,) for v in vals], "v bigint")
        got = sorted((r["bin"], r["n"]) for r in histogram(df, "v", 8).collect())
        clean = np.array([v for v in vals if v is not None], dtype=float)
        lo, hi = clean.min(), clean.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, _ = np.histogram(clean, bins=8, range=(lo, hi))
        assert got == [(i + 1, int(c)) for i, c in enumerate(counts)], name


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from reelframe.operators.quantiles import exact_quantiles

    rnd = random.Random(5)
    rows = [("a", rnd.randrange(-50, 5000)) for _ in range(500)] + [("b", 3)] + [("c", v) for v in (1, 1, 1, 9)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "g", "v", probs).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g], dtype=float)
        for p in probs:
            assert abs(got[(g, p)] - np.percentile(vals, p * 100)) < 1e-9, (g, p)


def test_long_literal_blobs_are_read(spark):
    from reelframe.functions.blobs import user_fields

    # A commenter object made up for the test, longer than any real one.
    blob = "{'unique_id': 'someone', 'nickname': None, 'signature': '" + "x" * 200_000 + "'}"
    row = spark.createDataFrame([(blob,)], "user string").select(user_fields(F.col("user")).alias("u")).first()
    assert row.u.unique_id == "someone"


def test_items_that_are_no_objects_keep_their_rows(spark):
    from reelframe.operators.nested import flatten_nested, infer_item_type

    items = spark.createDataFrame([(1, '{"a": {"b": 1}, "c": "x"}'), (2, "[1, 2]"), (3, '{"a": '), (4, None)], "n int, item string")
    rows = flatten_nested(items, "item", infer_item_type(items, "item"), keep=("n",)).orderBy("n").collect()
    assert [(r.n, r.a_b, r.c) for r in rows] == [(1, 1, "x"), (2, None, None), (3, None, None), (4, None, None)]


def test_exports_with_extra_columns_and_equal_names(spark, tmp_path):
    from reelframe.sources.exports import read_video_csvs

    extra = ",".join(f"extra{k}" for k in range(20))
    for folder, video in (("one", "11"), ("two", "22")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "f.csv").write_text(f"{extra},video_id,data_collection_engine\n{',' * 20}{video},api\n")
    rows = read_video_csvs(spark, f"{tmp_path}/*/f.csv").collect()
    assert sorted((r.video_id, r.data_collection_engine, r.line_no) for r in rows) == [("11", "api", 1), ("22", "api", 1)]


def test_negated_tag_condition_keeps_rows_with_a_null_tag(spark):
    from reelframe.operators.research import Condition, Query

    rows = spark.createDataFrame([(1, ["x", None]), (2, ["food"]), (3, None)], "id int, hashtag_names array<string>")
    query = Query(not_=(Condition("hashtag_name", "EQ", ("food",)),))
    assert sorted(r.id for r in rows.where(query.column()).collect()) == [1, 3]
