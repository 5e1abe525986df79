"""Periods, incidents, as-of matches, inventory and archive against plain Python; all rows are made up for the test."""

import math
import random

from pyspark.sql import functions as F

from keyflow.operators import lateness, ordered, periods
from keyflow.operators.asof import latest_before
from keyflow.plans.reports import correct_windows, inventory, readings_in_force
from keyflow.session import new_work_dir
from keyflow.sinks.archive import archive_hours, open_archive
from keyflow.sources.tables import READINGS_SCHEMA


def made_up(n, seed=3):
    """Mostly one sensor, with equal times, nulls, NaN and values right at the limit."""
    pick = random.Random(seed)
    values = [None, math.nan, 29.0, 30.0, 31.0, 31.5]
    return [(i, pick.choice("aaab"), pick.randrange(-50, n), pick.choice(values)) for i in range(n)]


def small_ranges(monkeypatch):
    """Cut keys of over 20 rows, as keys of a million rows are."""
    monkeypatch.setattr(ordered.with_order_buckets, "__defaults__", ((), 20, 1 << 18))
    monkeypatch.setattr(ordered.running_aggregates, "__defaults__", (20, 1 << 18, False))


def test_hot_periods_of_cut_keys(spark, monkeypatch):
    small_ranges(monkeypatch)
    rows = made_up(300)
    expected = set()
    for sensor in "ab":
        run = []
        usable = sorted((ts, seq, t) for seq, i, ts, t in rows if i == sensor and t is not None and not math.isnan(t))
        for ts, seq, t in [*usable, (None, None, -math.inf)]:
            if t > 30:
                run.append((ts, seq, t))
            elif run:
                expected.add((run[0][1], sensor, run[0][0], ts, len(run), max(r[2] for r in run)))
                run = []
    assert {tuple(r) for r in periods.hot_periods(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()} == expected


def test_incidents_join_alerts_up_to_the_gap(spark, monkeypatch):
    small_ranges(monkeypatch)
    pick = random.Random(5)
    jumps = [(pick.choice("aab"), pick.randrange(6000), 1.0, float(pick.randrange(-30, 30))) for _ in range(120)]
    jumps += [("c", 0, 0.0, 12.0), ("c", 60, 0.0, -15.0), ("c", 121, 0.0, 11.0)]
    rises = [(pick.choice("aab"), pick.randrange(6000)) for _ in range(60)] + [("c", 60), ("d", 5)]
    expected = []
    for sensor in "abcd":
        events = sorted([(ts, abs(b - a)) for i, ts, a, b in jumps if i == sensor] + [(ts, -1.0) for i, ts in rises if i == sensor])
        groups = []
        for event in events:
            if groups and event[0] - groups[-1][-1][0] <= 60:
                groups[-1].append(event)
            else:
                groups.append([event])
        for group in groups:
            sizes = [size for _, size in group if size >= 0]
            expected.append((sensor, group[0][0], group[-1][0], len(sizes), len(group) - len(sizes), max(sizes, default=None)))
    found = periods.incidents(
        spark.createDataFrame(jumps, "id STRING, ts BIGINT, previous_temperature DOUBLE, temperature DOUBLE"),
        spark.createDataFrame(rises, "id STRING, fired_at BIGINT"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_latest_reading_of_cut_keys(spark, monkeypatch):
    small_ranges(monkeypatch)
    rows = made_up(200)
    records = [("t", 0, n, sensor, ms, 1.0) for n, (sensor, ms) in enumerate([(s, ms) for s in "abz" for ms in range(-60_500, 200_000, 777)])]
    schema = "topic STRING, partition INT, offset BIGINT, id STRING, ts_ms BIGINT, temperature DOUBLE"
    found = readings_in_force(spark.createDataFrame(records, schema), spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    assert len(found) == len(records)
    for row in found:
        before = [(ts, seq, t) for seq, i, ts, t in rows if i == row["id"] and ts * 1000 <= row["ts_ms"] and t is not None and not math.isnan(t)]
        ts, seq, t = max(before, default=(None, None, None))
        assert (row["ref_seq"], row["ref_ts"], row["ref_temperature"]) == (seq, ts, t)
        assert row["diff"] == (None if t is None else 1.0 - t)


def test_latest_before_keeps_rows_without_key(spark):
    left = spark.createDataFrame([(None, 5, "x"), ("a", None, "y"), ("a", 5, "z")], "k STRING, at BIGINT, other STRING")
    right = spark.createDataFrame([("a", 5, "new"), ("a", 4, "old")], "k STRING, t BIGINT, other STRING")
    found = latest_before(left, right, "k", "at", ["t"], ["other"]).select("other", "match.other").collect()
    assert sorted(map(tuple, found)) == [("x", None), ("y", None), ("z", "new")]


def test_inventory_joins_spellings(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "id STRING")

    found = inventory({"first": ids("s1", "S1", "s1", " s 1"), "second": ids("\ts1 ", "é"), "third": ids()})
    assert sorted(map(tuple, found.collect())) == [("s 1", [" s 1"], 1, 0, 0), ("s1", ["\ts1 ", "S1", "s1"], 3, 1, 0), ("é", ["é"], 0, 1, 0)]


def test_corrected_windows_equal_the_right_ones(spark):
    late = [(i, "a", 15 * i, 20.0) for i in range(20)] + [(20, "a", 1, 5.0), (21, "a", 16, 20.0), (22, "b", 3, 7.0), (23, "b", 4, 6.0), (24, "b", 4, None)]
    rows = spark.createDataFrame(late, READINGS_SCHEMA)
    changed, table = correct_windows(rows, new_work_dir(spark, "corrections"))
    assert sorted((r["id"], r["published_seq"], r["seq"]) for r in changed.collect()) == [("a", 0, 20), ("b", None, 23)]
    right = lateness.window_corrections(rows).select("id", "window_start", "right.seq", "right.ts", "right.temperature")
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(map(tuple, right.collect()))


def test_archive_keeps_any_text_and_replaces_hours(spark, tmp_path):
    ids = ["", " ", " a ", 'q"', '"', '""', "c,d", "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "\r", "\t", "NaN", "null", "#x", "Ω漢🙂", "'"]
    values = [None, math.nan, math.inf, -math.inf, -0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    rows = [(i, sensor, 1800 * i - 3600, values[i % len(values)]) for i, sensor in enumerate(ids)]
    table = spark.createDataFrame(rows, READINGS_SCHEMA)
    root = str(tmp_path / "archive")
    archive_hours(table, root)
    for _ in range(2):
        found = open_archive(spark, root, "archive_of_test").orderBy("seq").collect()
        assert [repr(tuple(r)[1:]) for r in found] == [repr(r) for r in rows]
        archive_hours(table, root)
    archive_hours(table.where("seq = 2").withColumn("id", F.lit("changed")), root)
    assert [tuple(r) for r in spark.sql("SELECT id FROM archive_of_test WHERE seq = 2").collect()] == [(" a ",)]
    again = open_archive(spark, root, "archive_of_test")
    assert [r["id"] for r in again.orderBy("seq").collect()] == ["", " ", "changed", *ids[4:]]


def test_empty_archive(spark, tmp_path):
    assert open_archive(spark, str(tmp_path / "none"), "no_archive").count() == 0
