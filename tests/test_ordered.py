"""Bucketed per-key scans equal plain whole-key windows, also across many buckets.

Small bucket and block sizes force every carry and copy path; one key holds a
third of the rows, the others are sparse, and some keys repeat order values of
other keys.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import BUCKET, Running, running_aggregates, with_order_buckets, with_previous_row, with_recent_rows
from keyflow.operators.running import count_avg_changelog


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(600):
        key = "hot" if seq % 3 == 0 else None if seq % 20 == 1 else f"k{rnd.randint(0, 40)}"
        value = None if rnd.random() < 0.05 else round(rnd.uniform(-20, 40), 1)
        data.append((seq * 3 + rnd.randint(0, 2), key, rnd.randint(0, 50), value))
    return spark.createDataFrame(data, "seq BIGINT, id STRING, ts BIGINT, v DOUBLE")


def _sorted(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


@pytest.mark.parametrize("rows_per_bucket", [5, 37, 100000])
def test_running_aggregates_match_windows(spark, rows, rows_per_bucket):
    specs = [
        Running("cnt", "sum", F.lit(1).cast("long")),
        Running("total", "sum", F.col("v")),
        Running("hi", "max", F.col("v")),
        Running("lo_before", "min", F.col("v"), inclusive=False),
        Running("best", "max", F.struct(F.col("v"), (-F.col("seq")).alias("s"))),
    ]
    got = running_aggregates(rows, ["id"], ["seq"], specs, rows_per_bucket=rows_per_bucket)
    w = Window.partitionBy("id").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select(
        "*",
        F.count(F.lit(1)).over(upto).alias("cnt"),
        F.sum("v").over(upto).alias("total"),
        F.max("v").over(upto).alias("hi"),
        F.min("v").over(before).alias("lo_before"),
        F.max(F.struct(F.col("v"), (-F.col("seq")).alias("s"))).over(upto).alias("best"),
    )
    cols = ["seq", "id", "cnt", "hi", "lo_before", "best"]
    assert _sorted(got.select(*cols), "seq") == _sorted(want.select(*cols), "seq")
    a = {r["seq"]: r["total"] for r in got.select("seq", "total").collect()}
    b = {r["seq"]: r["total"] for r in want.select("seq", "total").collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)


def test_global_prefix_without_keys(spark, rows):
    got = running_aggregates(rows, [], ["seq"], [Running("m", "max", F.col("ts"), inclusive=False)], rows_per_bucket=11)
    want = rows.select("seq", F.max("ts").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert _sorted(got.select("seq", "m"), "seq") == _sorted(want, "seq")


@pytest.mark.parametrize("n,block_rows", [(2, 3), (5, 4), (5, 1000)])
def test_recent_rows_match_windows(spark, rows, n, block_rows):
    got = with_recent_rows(rows, ["id"], ["ts", "seq"], n, ["v"], name="r", rows_per_bucket=13, block_rows=block_rows)
    frame = Window.partitionBy("id").orderBy("ts", "seq").rowsBetween(-(n - 1), 0)
    want = rows.select("seq", F.collect_list(F.struct("v")).over(frame).alias("r"))
    assert _sorted(got.select("seq", "r"), "seq") == _sorted(want, "seq")


def test_previous_row_matches_lag(spark, rows):
    got = with_previous_row(rows, ["id"], ["ts", "seq"], ["v"], name="p", rows_per_bucket=9)
    w = Window.partitionBy("id").orderBy("ts", "seq")
    want = rows.select("seq", F.lag("v").over(w).alias("pv"), F.lag("seq").over(w).alias("ps"))
    got_rows = {r["seq"]: (None if r["p"] is None else (r["p"]["v"], r["p"]["_o1"])) for r in got.collect()}
    want_rows = {r["seq"]: (None if r["ps"] is None else (r["pv"], r["ps"])) for r in want.collect()}
    assert got_rows == want_rows


@pytest.mark.parametrize("rows_per_bucket", [7, 100000])
def test_changelog_nets_to_the_final_result(spark, rows, rows_per_bucket):
    readings = rows.repartition(7).select("seq", "id", F.col("v").alias("temperature"))
    changes = count_avg_changelog(readings, rows_per_bucket)
    sign = F.when(F.col("is_add"), 1).otherwise(-1)
    left = changes.groupBy("id", "cnt", "avg_temp").agg(F.sum(sign).alias("net")).where("net != 0").collect()
    want = {r["id"]: (r["n"], r["m"]) for r in readings.groupBy("id").agg(F.count("*").alias("n"), F.avg("temperature").alias("m")).collect()}
    assert len(left) == len(want) and all(r["net"] == 1 for r in left)
    for r in left:
        n, mean = want[r["id"]]
        assert r["cnt"] == n and (r["avg_temp"] == mean or abs(r["avg_temp"] - mean) < 1e-9)


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_buckets_follow_the_order_and_stay_small_where_values_bunch_up(spark, keys):
    values = [2**i for i in range(40)] + list(range(100_000, 100_200)) + [10**12] * 30 + [None] * 3
    data = spark.createDataFrame([("hot", v) for v in values] + [("small", 5)], "id STRING, seq BIGINT")
    placed = [tuple(r) for r in with_order_buckets(data, "seq", keys, rows_per_bucket=20).select("id", "seq", BUCKET).collect()]
    assert len(placed) == len(values) + 1
    hot = sorted((-1 if v is None else v, b) for k, v, b in placed if k == "hot")
    assert [b for _, b in hot] == sorted(b for _, b in hot)
    sizes = Counter(b for v, b in hot if v < 10**12)
    assert max(sizes.values()) <= 40 and len(sizes) >= 10
    assert len({b for v, b in hot if v == 10**12}) == 1
