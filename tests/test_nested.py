from reelframe.operators.nested import flatten_nested, infer_item_type


def test_keys_may_have_any_characters(spark, tmp_path):
    """The items are made up: odd and repeated keys, keys that differ in case only, empty objects and no object."""
    items = [
        '{"a-b": 1, "d e": {"@type": "x", "y.z": [{"Q q": 1, "q Q": 2}]}, "id": "1", "Id": 2, "mixed": 1}',
        '{"a-b": 2, "a-b": 3, "id": "r"}',
        '{"o": {"p": {"q": {"r": 1}}}, "none": null, "e": {}, "t`k": 5, "OBJECT<x: y": 1, "mixed": [1]}',
        "no object",
    ]
    rows = spark.createDataFrame(list(enumerate(items)), "n int, item string")
    flat = flatten_nested(rows, "item", infer_item_type(rows, "item"), keep=("n",))
    flat.write.parquet(str(tmp_path / "flat"))
    got = [r.asDict(recursive=True) for r in spark.read.parquet(str(tmp_path / "flat")).orderBy("n").collect()]
    held = [{k: v for k, v in r.items() if v is not None} for r in got]
    assert held[0] == {"n": 0, "Id": 2, "a-b": 1, "d e_@type": "x", "d e_y.z": [{"Q q": 1, "q Q_2": 2}], "id_2": "1", "mixed": "1"}
    assert held[1] == {"n": 1, "a-b": 3, "id_2": "r"}
    assert held[2] == {"n": 2, "o_p_q": {"r": 1}, "e": "{}", "t`k": 5, "OBJECT<x: y": 1, "mixed": "[1]"}
    assert held[3] == {"n": 3}


def test_without_objects_only_kept_columns_remain(spark):
    rows = spark.createDataFrame([(1, "[]"), (2, None), (3, "{}")], "n int, item string")
    assert flatten_nested(rows, "item", infer_item_type(rows, "item"), keep=("n",)).columns == ["n"]
