"""What the jobs over sensor histories shuffle; all rows are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from keyflow.operators import ordered
from keyflow.operators.periods import hot_periods
from keyflow.plans.reports import topic_asof_readings
from keyflow.sources.tables import READINGS_SCHEMA, SENSOR_TOPIC_SCHEMA


def made_up(spark):
    return spark.createDataFrame([(i, f"s{i % 7}", i // 2, 25.0 + i % 11) for i in range(400)], READINGS_SCHEMA)


def test_tasks_of_a_scan_follow_the_rows(spark, monkeypatch):
    """However few shuffle partitions the session has, and without a second shuffle for a second scan."""
    rows = made_up(spark)
    total = [ordered.Running("total", "sum", F.col("ts"))]
    expected = sorted(tuple(r) for r in ordered.running_aggregates(rows, ["id"], ["seq"], total).collect())
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    bucketed = ordered.with_order_buckets(rows, "seq", ["id"])
    once = ordered.running_aggregates(bucketed, ["id"], ["seq"], total)
    twice = ordered.running_aggregates(once, ["id"], ["seq"], [ordered.Running("most", "max", F.col("ts"))])
    assert once.rdd.getNumPartitions() == 40
    assert twice._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in once.drop(ordered.BUCKET).collect()) == expected


def test_hot_periods_sort_readings_once(spark):
    """Readings are reduced to periods without a sort before the parts of the periods are put together."""
    plan = hot_periods(made_up(spark))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan[: plan.index("Window")]


def test_topic_records_are_decoded_once(spark, tmp_path):
    """The search for readings goes over the records several times, but redeliveries are found only once."""
    made_up(spark).write.parquet(f"{tmp_path}/readings.parquet")
    record = (None, bytearray(b"s1,20500,21.5"), "t", 0, 7, datetime(2024, 1, 1), 0)
    spark.createDataFrame([record, record], SENSOR_TOPIC_SCHEMA).write.parquet(f"{tmp_path}/sensor_topic.parquet")
    found = topic_asof_readings(spark, str(tmp_path))
    assert "HashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("t", 0, 7, "s1", 20500, 21.5, 36, 18, 28.0, -6.5)]
