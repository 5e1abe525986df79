"""Stretches of a sensor's history: hot periods and incidents of alerts.

Both number the rows of a sensor with a running sum that goes up where a stretch ends and
then aggregate by that number. The running sum comes from :mod:`keyflow.operators.ordered`,
so a sensor with very many rows is spread over many tasks, and so is a stretch that never ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import BUCKET, Running, running_aggregates, with_order_buckets, with_previous_row
from keyflow.operators.routing import is_high
from keyflow.operators.running import has_value
from keyflow.session import stored


def hot_periods(readings: DataFrame, limit: float = 30.0) -> DataFrame:
    """Unbroken runs of readings above ``limit`` per sensor, in (ts, seq) order.

    Null and NaN temperatures are passed over. ``ended_at`` is the time of the first reading
    at or below the limit after the run, null while the sensor is still hot.
    """
    rows = with_order_buckets(readings.where(has_value()).select("seq", "id", "ts", "temperature"), "ts", ["id"])
    hot, order = is_high(limit), ["ts", "seq"]
    # A run and the reading that ends it have the same number of cool readings before them.
    cool = F.when(hot, 0).otherwise(1).cast("long")
    numbered = running_aggregates(rows, ["id"], order, [Running("_run", "sum", cool, inclusive=False)])
    marked = numbered.withColumn("_after_hot", F.lag(hot).over(Window.partitionBy("id", BUCKET).orderBy(*order)))
    # Cool readings after cool ones belong to no run. What came before a bucket is not known here.
    near = marked.where(hot | F.coalesce("_after_hot", F.lit(True)))
    starts = hot & ~F.coalesce("_after_hot", F.lit(False))
    # First the part of each run inside a bucket, where its rows are, so that only runs are shuffled.
    parts = near.groupBy("id", BUCKET, F.coalesce("_run", F.lit(0)).alias("_run")).agg(
        F.max(F.when(starts, F.col("ts"))).alias("ts"),
        F.max(F.when(starts, F.col("seq"))).alias("seq"),
        F.min(F.when(~hot, F.col("ts"))).alias("ended_at"),
        F.count_if(hot).alias("cnt"),
        F.max(F.when(hot, F.col("temperature"))).alias("peak"),
    )
    runs = parts.groupBy("id", "_run").agg(
        F.min(F.when(F.col("cnt") > 0, F.struct("ts", "seq"))).alias("_first"),
        F.min("ended_at").alias("ended_at"),
        F.sum("cnt").alias("cnt"),
        F.max("peak").alias("peak"),
    )
    return runs.where(F.col("cnt") > 0).select(
        F.col("_first.seq").alias("first_seq"), "id", F.col("_first.ts").alias("started_at"), "ended_at", "cnt", "peak"
    )


def incidents(jumps: DataFrame, rises: DataFrame, gap: int = 60) -> DataFrame:
    """Alerts of one sensor that follow each other within ``gap`` seconds, as one incident each.

    ``jumps`` holds ``id, ts, previous_temperature, temperature`` and ``rises`` holds
    ``id, fired_at``. ``max_jump`` is null for incidents without a jump.
    """
    size = F.abs(F.col("temperature") - F.col("previous_temperature"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = jumps.select("id", F.col("ts").alias("at"), one.alias("jumps"), none.alias("rises"), size.alias("max_jump")).unionByName(
        rises.select("id", F.col("fired_at").alias("at"), none.alias("jumps"), one.alias("rises"), F.lit(None).cast("double").alias("max_jump"))
    )
    counts = [F.sum("jumps").alias("jumps"), F.sum("rises").alias("rises"), F.max("max_jump").alias("max_jump")]
    # One row per moment, so that the order within a sensor is unique. Stored, as the steps below read it more than once.
    moments = with_order_buckets(stored(both.groupBy("id", "at").agg(*counts), "alert-moments"), "at", ["id"])
    paired = with_previous_row(moments, ["id"], ["at"], [], name="_prev")
    follows = F.coalesce(F.col("at") - F.col("_prev._o0") <= gap, F.lit(False))
    starts = paired.withColumn("_new", F.when(follows, 0).otherwise(1).cast("long")).drop("_prev")
    numbered = running_aggregates(starts, ["id"], ["at"], [Running("_incident", "sum", F.col("_new"))])
    return numbered.groupBy("id", "_incident").agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), *counts).drop("_incident")
