"""Keyed-stream operators on tables and streams, with overlapping predicates and duplicate rows."""

import collections

from pyspark.sql import functions as F

from voxflow.operators import routing, transforms


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _events(spark):
    # Made-up events; (k1, 1) appears twice on purpose.
    data = [("k1", 1, "a,b"), ("k1", 1, "a,b"), ("k2", 5, ""), (None, 9, "c"), ("k3", None, None)]
    return spark.createDataFrame(data, "key string, n int, tags string")


def test_map_values_keeps_key_and_rows(spark):
    out = transforms.map_values(_events(spark), doubled=F.col("n") * 2, tags=None)
    assert out.columns == ["key", "n", "doubled"]
    assert rows(out.select("key")) == rows(_events(spark).select("key"))


def test_select_key_rekeys_without_dropping(spark):
    out = transforms.select_key(_events(spark), F.col("n"))
    assert sorted(r["key"] for r in out.collect() if r["key"]) == ["1", "1", "5", "9"]
    assert out.count() == 5


def test_flat_map_positions_and_empties(spark):
    out = transforms.flat_map(_events(spark), F.split(F.col("tags"), ","), "tag")
    got = rows(out.select("key", "position", "tag"))
    assert got == collections.Counter({("k1", 0, "a"): 2, ("k1", 1, "b"): 2, ("k2", 0, ""): 1, (None, 0, "c"): 1})


def test_merge_keeps_duplicates(spark):
    a = _events(spark)
    out = transforms.merge(a, a.filter(F.col("n") > 1))
    assert out.count() == 5 + 2


def test_split_first_match_wins_with_overlap(spark):
    df = _events(spark)
    label = routing.split_label([("big", F.col("n") > 1), ("odd", F.col("n") % 2 == 1)], "rest")
    parts = routing.split_named(df, "s-", [("big", F.col("n") > 1), ("odd", F.col("n") % 2 == 1)], "rest")
    assert {k: v.count() for k, v in parts.items()} == {"s-big": 2, "s-odd": 2, "s-rest": 1}
    labelled = df.withColumn("b", label)
    assert transforms.branch(labelled, F.col("b"), "odd").count() == 2


def test_operators_on_a_stream(spark, tmp_path):
    src = tmp_path / "in"
    _events(spark).write.parquet(str(src))
    stream = spark.readStream.schema("key string, n int, tags string").parquet(str(src))
    out = transforms.merge(transforms.flat_map(transforms.select_key(stream, F.col("n")),
                                               F.split(F.col("tags"), ","), "tag"),
                           transforms.flat_map(stream, F.array(F.col("tags")), "tag"))
    q = (out.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start(str(tmp_path / "out")))
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6 + 5
