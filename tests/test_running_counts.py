"""Running counts over micro-batches; all rows are made up for the test."""

from keyflow.streaming.arrival import RunningCounts


def test_counts_go_on_without_a_table_of_all_keys_in_every_task(spark):
    job = RunningCounts("word STRING, position BIGINT", ["word"], ["position"], "n")
    batch = spark.createDataFrame([("a", 0), ("b", 1), ("a", 2), (None, 3)], "word STRING, position BIGINT")
    totals = spark.createDataFrame([("a", 5), (None, 2), ("old", 9)], job.state["totals"])
    outputs, state = job.step(batch, {"totals": totals})
    assert "Join" not in outputs["counts"]._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in outputs["counts"].collect()} == {("a", 0, 6), ("b", 1, 1), ("a", 2, 7), (None, 3, 3)}
    assert {tuple(r) for r in state["totals"].collect()} == {("a", 7), ("b", 1), (None, 3), ("old", 9)}
