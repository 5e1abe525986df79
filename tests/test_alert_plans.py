"""What the alert jobs shuffle; all rows are made up for the test."""

from keyflow.operators.alerts import rise_alerts
from keyflow.operators.periods import incidents
from keyflow.sources.tables import READINGS_SCHEMA


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_alerts_shuffle_readings_once(spark):
    rows = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 5, 2.0), (3, "a", 20, 1.0)], READINGS_SCHEMA)
    alerts = rise_alerts(rows)
    assert plan_of(alerts).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in alerts.collect()] == [("a", 0, 10)]


def test_incidents_work_out_alerts_once(spark):
    """The steps that group alerts read them stored instead of working them out again."""
    rows = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 5, 20.0)], READINGS_SCHEMA)
    jumps = spark.createDataFrame([("a", 5, 1.0, 20.0)], "id STRING, ts BIGINT, previous_temperature DOUBLE, temperature DOUBLE")
    found = incidents(jumps, rise_alerts(rows))
    assert "MapInPandas" not in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [("a", 5, 10, 1, 1, 19.0)]
