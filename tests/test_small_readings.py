"""Operators on nine readings made up for these tests, with results worked out by hand.

Three sensors; the last two rows arrive after later events. Times are seconds after BASE,
the start of a 15-second window.
"""

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import java_hash_times
from keyflow.functions.udf import register_id_hash, sensor_avg
from keyflow.operators import alerts, lateness, routing, running, text, windows

BASE = 1_790_000_010
ROWS = [
    (1, "boiler", 0, 61.5),
    (2, "attic", 3, 18.25),
    (3, "boiler", 4, 64.0),
    (4, "yard_9", 6, 9.5),
    (5, "attic", 11, 31.0),
    (6, "boiler", 12, 50.0),
    (7, "yard_9", 18, 8.0),
    (8, "boiler", 2, 66.5),
    (9, "attic", 3, 17.0),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(s, i, BASE + t, v) for s, i, t, v in ROWS]
    return spark.createDataFrame(rows, "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE")


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_running_count_and_maximum(readings):
    assert by_seq(running.keyed_running_count(readings), "n") == [1, 1, 2, 1, 2, 3, 2, 4, 3]
    hottest = running.rolling_max_record(readings)
    assert by_seq(hottest, "max_temperature") == [61.5, 18.25, 64.0, 9.5, 31.0, 64.0, 9.5, 66.5, 31.0]
    assert [t - BASE for t in by_seq(hottest, "max_ts")] == [0, 3, 4, 6, 11, 4, 6, 2, 11]
    assert [t - BASE for t in by_seq(running.rolling_max_reduce(readings), "ts")] == [r[2] for r in ROWS]


def test_sliding_mean_of_four(readings):
    got = [round(x, 4) for x in by_seq(running.sliding_count_avg(readings, 4), "avg_temp")]
    assert got == [61.5, 18.25, 62.75, 9.5, 24.625, 58.5, 8.75, 60.5, 22.0833]


def test_watermark_before_each_row(readings):
    want = [None] + [(BASE + t) * 1000 for t in [-2, 1, 2, 4, 9, 10, 16, 16]]
    assert by_seq(lateness.watermark_trace(readings), "wm_before_ms") == want


def test_mean_per_sensor(readings):
    want = {"boiler": 60.5, "attic": 22.0833, "yard_9": 8.75}
    assert {r["id"]: round(r["avg_temp"], 4) for r in sensor_avg(readings).collect()} == want


def test_hash_function_in_table_and_sql(spark):
    ids = spark.createDataFrame([("a",), ("ab",)], "id STRING")
    assert sorted(r[0] for r in ids.select(java_hash_times("id", 23)).collect()) == [97 * 23, (97 * 31 + 98) * 23]
    assert spark.sql(f"SELECT {register_id_hash(spark, 'small_hash')}('ab')").first()[0] == 3105 * 23


def test_count_window_pairs(readings):
    pairs = running.count_window_pairs(readings).orderBy("first_seq").collect()
    assert [(r["first_seq"], r["last_seq"], r["temp_sum"]) for r in pairs] == [
        (1, 3, 125.5), (2, 5, 49.25), (4, 7, 17.5), (6, 8, 116.5)]
    assert pairs[0]["ids"] == "boilerboiler" and pairs[0]["ts_sum"] == 2 * BASE + 4


def test_tumbling_windows(readings):
    sums = {(r["id"], int(r["window_end"].timestamp()) - BASE, r["int_sum"]) for r in windows.tumbling_int_sum(readings).collect()}
    assert sums == {("boiler", 5, 191), ("boiler", 15, 50), ("attic", 5, 35), ("attic", 15, 31), ("yard_9", 10, 9), ("yard_9", 20, 8)}
    counts = {(r["id"], r["window_end_ms"] // 1000 - BASE, r["cnt"]) for r in windows.tumbling_window_count(readings).collect()}
    assert {("boiler", 5, 3), ("attic", 5, 2)} <= counts
    coldest = {(r["id"], int(r["window_start"].timestamp()) - BASE, r["temperature"]) for r in windows.min_record(readings, 15).collect()}
    assert coldest == {("boiler", 0, 50.0), ("attic", 0, 17.0), ("yard_9", 0, 9.5), ("yard_9", 15, 8.0)}


def test_late_rows_fire_again(readings):
    classes = by_seq(lateness.late_row_classes(readings), "class")
    assert classes[7:] == ["late", "late"] and "late" not in classes[:7]
    firings, side = lateness.min_window_with_late(readings)
    assert sorted(r["min_temperature"] for r in firings.where("emit_no > 1").collect()) == [17.0, 50.0]
    assert side.count() == 0


def test_jump_alerts(readings):
    got = {(r["id"], r["previous_temperature"], r["temperature"]) for r in alerts.jump_alerts(readings).collect()}
    assert got == {("attic", 18.25, 31.0), ("boiler", 64.0, 50.0), ("boiler", 50.0, 66.5), ("attic", 31.0, 17.0)}


def test_routes_and_tokens(readings):
    tagged = routing.with_route(readings)
    assert tagged.where("route = 'high'").count() == 5
    assert routing.union_high_low_all(readings).count() == 18
    assert routing.high_warning_merge(readings).where("status = 'normal' AND temperature IS NULL").count() == 4
    assert text.starts_with(readings, "boil").count() == 4
    assert {(r["word"], r["length"]) for r in text.id_tokens(readings).where("id = 'yard_9'").collect()} == {("yard", 4), ("9", 1)}


def test_changelog_and_rows_over(readings):
    log = running.count_avg_changelog(readings)
    assert log.where("is_add").count() == 9 and log.where("NOT is_add").count() == 6
    got = running.rows_over_count_avg(readings).where("id = 'boiler'").orderBy("ts", "seq").collect()
    assert [(r["seq"], r["cnt"], round(r["avg_temp"], 4)) for r in got] == [(1, 1, 61.5), (8, 2, 64.0), (3, 3, 64.0), (6, 3, 60.1667)]
