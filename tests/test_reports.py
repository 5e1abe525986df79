"""Reports over several tables and jobs; all rows are made up for the test."""

import math

from keyflow.operators import alerts, lateness
from keyflow.plans.reports import copy_changes, sensor_health, unified_readings
from keyflow.session import new_work_dir
from keyflow.sources.tables import READINGS_SCHEMA, SENSOR_LINES_SCHEMA, SENSOR_TOPIC_SCHEMA
from tests.test_step_jobs import at


def test_history_counts_every_good_line_and_record(spark, tmp_path):
    lines = [
        ("a.csv", 1, "s1,100,1.5", at(1)), ("a.csv", 2, "s1,100,1.5", at(1)), ("b.txt", 1, "s1 100 1.5", at(2)),
        ("a.csv", 3, "s2,100,NA", at(1)), ("a.csv", 4, "s2,9223372036854775,2", at(1)), ("a.csv", 5, "s2,9223372036854776,2", at(1)),
    ]
    record = (None, b"s1,100000,1.5", "t", 0, 1, at(5), 1)
    records = [record, record, (None, b"s1,100000,1.5", "t", 1, 1, at(5), 1), (None, b"s3,1,2", "t", 1, 2, at(5), 1), (None, None, "t", 1, 3, at(5), 1)]
    spark.createDataFrame(lines, SENSOR_LINES_SCHEMA).write.parquet(str(tmp_path / "sensor_lines.parquet"))
    spark.createDataFrame(records, SENSOR_TOPIC_SCHEMA).write.parquet(str(tmp_path / "sensor_topic.parquet"))
    history, bad = unified_readings(spark, str(tmp_path), new_work_dir(spark, "history"))
    assert sorted(map(tuple, history.collect())) == [("s1", 100_000, 1.5, 3, 2), ("s2", 9223372036854775000, 2.0, 1, 0), ("s3", 1, 2.0, 0, 1)]
    assert sorted(r["place"] for r in bad.collect()) == ["a.csv:3", "a.csv:5", "t:1:3"]


def test_health_report(spark):
    rows = [(i, "a", 10 * i, float(i % 4 * 9)) for i in range(30)] + [(40, "a", 0, 0.0), (41, "b", 5, None), (42, "b", 5, None), (43, "c", 700, math.nan), (44, "c", 700, math.nan), (45, "c", 1, 2.0)]
    table = spark.createDataFrame(rows, READINGS_SCHEMA)
    found = {r["id"]: r for r in sensor_health(table).collect()}
    assert [tuple(found[i])[1:4] for i in "abc"] == [(31, 0, 1), (2, 2, 1), (3, 2, 1)]
    assert [tuple(found[i])[7:] for i in "abc"] == [(0, 290), (5, 5), (1, 700)]
    for name, part in {"too_late": lateness.too_late_rows(table), "jumps": alerts.jump_alerts(table), "rises": alerts.rise_alerts(table)}.items():
        assert sum(r[name] for r in found.values()) == part.count() > 0


def test_copying_again_changes_nothing(spark):
    schema = "id STRING, temp DOUBLE"
    source = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), ("c", math.nan), ("c", 5.0), ("d", 4.0), ("e", None)], schema)
    target = spark.createDataFrame([("a", 1.0), ("b", None), ("c", math.nan), ("e", 7.0), ("z", 9.0)], schema)
    changes = copy_changes(source, target)
    assert sorted(map(tuple, changes.collect())) == [("a", "update", 1.0, 2.0), ("d", "insert", None, 4.0), ("e", "update", 7.0, None)]
    kept = target.join(changes, "id", "left_anti").unionAll(changes.select("id", "new_temp"))
    assert copy_changes(source, kept).count() == 0
