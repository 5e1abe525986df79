"""Time windows per sensor: tumbling windows and gap sessions on event time.

Windows are half-open ``[start, start + size)`` and aligned to the epoch. They
are computed as plain ``groupBy(key, window_start)`` aggregates with map-side
combining, so a hot sensor spreads over its many windows and never needs one
task. Window bounds come from arithmetic on epoch seconds rather than
``F.window``, which avoids an expand step for tumbling windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import Running, running_aggregates, with_order_buckets, with_previous_row
from keyflow.operators.running import has_value


def window_start(ts: Column | str, size: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned window of ``size`` seconds holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.pmod(c, F.lit(size))


def _window_cols(size: int) -> list[Column]:
    start = window_start("ts", size)
    return [F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + size).alias("window_end")]


def tumbling_int_sum(readings: DataFrame, size: int = 5) -> DataFrame:
    """Per sensor and window, the sum of temperatures each truncated toward zero first."""
    usable = readings.where(has_value())
    return usable.groupBy("id", *_window_cols(size)).agg(
        F.sum(F.col("temperature").cast("long")).cast("long").alias("int_sum")
    )


def tumbling_window_count(readings: DataFrame, size: int = 5) -> DataFrame:
    """Per sensor and window: the window end in epoch milliseconds and the row count."""
    end = window_start("ts", size) + size
    return readings.groupBy("id", (end * 1000).cast("long").alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def tumbling_field_sum(readings: DataFrame, size: int = 15) -> DataFrame:
    """Sum of temperatures per window; other fields from the window's first-arrived record.

    All three aggregates keep fixed-width buffers, so this is a hash aggregate.
    """
    return readings.groupBy("id", F.timestamp_seconds(window_start("ts", size)).alias("window_start")).agg(
        F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts"), F.sum("temperature").alias("temp_sum")
    )


def tumbling_max_record(readings: DataFrame, size: int = 10) -> DataFrame:
    """Per sensor and window, the hottest record; the earlier-arrived one wins a tie."""
    best = F.max(F.struct(F.col("temperature"), (-F.col("seq")).alias("neg_seq"), F.col("ts")))
    return (
        readings.where(has_value())
        .groupBy("id", F.timestamp_seconds(window_start("ts", size)).alias("window_start"))
        .agg(best.alias("_b"))
        .select(
            "id",
            "window_start",
            (-F.col("_b.neg_seq")).alias("seq"),
            F.col("_b.ts").alias("ts"),
            F.col("_b.temperature").alias("temperature"),
        )
    )


def hottest_sensors(readings: DataFrame, size: int = 10, top: int = 3) -> DataFrame:
    """The sensors with the ``top`` highest temperatures of each window, by their hottest records.

    Equal temperatures share a rank and the next rank is skipped. Spark drops lower ranks
    before the windows are shuffled.
    """
    by_heat = Window.partitionBy("window_start").orderBy(F.desc("temperature"))
    ranked = tumbling_max_record(readings, size).withColumn("rank", F.rank().over(by_heat)).where(F.col("rank") <= top)
    return ranked.select("window_start", "rank", "id", "seq", "ts", "temperature")


def min_record(readings: DataFrame, size: int = 15) -> DataFrame:
    """Per sensor and window, the coldest record; the earlier-arrived one wins a tie."""
    best = F.min(F.struct(F.col("temperature"), F.col("seq"), F.col("ts")))
    return (
        readings.where(has_value())
        .groupBy("id", *_window_cols(size))
        .agg(best.alias("_b"))
        .select(
            "id",
            "window_start",
            "window_end",
            F.col("_b.seq").alias("seq"),
            F.col("_b.ts").alias("ts"),
            F.col("_b.temperature").alias("temperature"),
        )
    )


def tumble_count_avg(readings: DataFrame, size: int = 10) -> DataFrame:
    """Per sensor and window: window end, row count (nulls included) and mean temperature."""
    end = F.timestamp_seconds(window_start("ts", size) + size)
    return readings.groupBy("id", end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")
    )


TUMBLE_COUNT_AVG_SQL = """
SELECT id,
       window.end AS window_end,
       count(*) AS cnt,
       avg(temperature) AS avg_temp
FROM {view}
GROUP BY id, window(timestamp_seconds(ts), '{size} seconds')
"""


def tumble_count_avg_sql(spark, view: str, size: int = 10) -> DataFrame:
    """The same aggregate written in SQL over a readings view."""
    return spark.sql(TUMBLE_COUNT_AVG_SQL.format(view=view, size=int(size)))


def session_int_sum(readings: DataFrame, gap: int = 60) -> DataFrame:
    """Event-time sessions per sensor closed by a gap; row count and truncated-int sum.

    A row joins the previous row's session when its ts is at most ``gap`` later.
    Session boundaries come from a skew-safe lag in (ts, seq) order, session
    numbers from a running sum of boundaries, and the sessions themselves from a
    grouped aggregate, so a sensor that never pauses is still split across tasks.
    """
    # Both ordered scans below run in (ts, seq) order and share one bucketing.
    rows = with_order_buckets(readings.select("seq", "id", "ts", "temperature"), "ts", ["id"])
    paired = with_previous_row(rows, ["id"], ["ts", "seq"], [], name="_prev")
    prev_ts = F.col("_prev._o0")
    starts = paired.withColumn(
        "_new", F.when(prev_ts.isNull() | (F.col("ts") - prev_ts > gap), 1).otherwise(0).cast("long")
    ).drop("_prev")
    numbered = running_aggregates(starts, ["id"], ["ts", "seq"], [Running("_session", "sum", F.col("_new"))])
    t = F.col("temperature")
    return numbered.groupBy("id", "_session").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.when(t.isNotNull() & ~F.isnan(t), t.cast("long"))).cast("long").alias("int_sum"),
    ).select(
        "id",
        F.timestamp_seconds("_first").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + gap).alias("session_end"),
        "cnt",
        "int_sum",
    )
