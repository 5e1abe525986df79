"""Keyed alert rules over readings: temperature jumps and sustained rises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import BUCKET, WHOLE, Running, all_whole, running_aggregates, with_order_buckets, with_previous_row

# The rise rule's initial "last temperature" is the smallest positive double.
MIN_POSITIVE_DOUBLE = 4.9e-324


def jump_alerts(
    readings: DataFrame,
    threshold: float = 10.0,
    key: str = "id",
    order: tuple[str, ...] = ("seq",),
    carry: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Alert when a sensor's temperature differs from its previous one by ``threshold`` or more.

    Rows with a null temperature are ignored; every other reading becomes the
    previous one for the next. A NaN reading never alerts, nor does the one after.
    Returns ``carry`` columns, ``key``, ``previous_temperature`` and ``temperature``.
    """
    cols = list(dict.fromkeys([*order, *carry, key, "temperature"]))
    kept = readings.where(F.col("temperature").isNotNull()).select(*cols)
    pairs = with_previous_row(kept, [key], list(order), ["temperature"], name="_prev")
    prev = F.col("_prev.temperature")
    cur = F.col("temperature")
    alert = prev.isNotNull() & ~F.isnan(prev) & ~F.isnan(cur) & (F.abs(cur - prev) >= F.lit(threshold))
    return pairs.where(alert).select(*carry, key, prev.alias("previous_temperature"), "temperature")


def rise_alerts(readings: DataFrame, interval: int = 10, key: str = "id") -> DataFrame:
    """Alert when a temperature rises and no fall follows within ``interval`` seconds.

    Per key in (ts, seq) order with ``last`` starting at the smallest positive
    double: a pending timer due at or before a row's ts fires first; then a strict
    rise with no timer pending starts one for ts + interval, a strict fall cancels
    the pending one, an equal reading changes nothing. Pending timers fire at the
    end of input. Returns (key, started_at, fired_at).

    The timer chain is a fold over a sensor's rises and falls in order, streamed through
    ``mapInPandas`` with constant state, so no group is ever collected. Rows are shuffled once.
    A strict fall always clears the timer, so a sensor too large for one task is split into
    segments that each end with a fall; only the rows of such sensors are shuffled again.
    """
    usable = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature")).select(
        "seq", key, "ts", "temperature"
    )
    # Both ordered scans of large sensors run in (ts, seq) order and share one bucketing.
    usable = with_order_buckets(usable, "ts", [key])

    def direction(previous: Column) -> Column:
        prev, cur = F.coalesce(previous, F.lit(MIN_POSITIVE_DOUBLE)), F.col("temperature")
        return F.when(cur > prev, 1).when(cur < prev, -1).otherwise(0).alias("_dir")

    def fold(batches):
        import pandas as pd

        current = None  # (key, segment)
        started = None  # start of the running timer
        rows = []
        for pdf in batches:
            for k, s, t, d in zip(*[pdf[c].tolist() for c in (key, "_seg", "ts", "_dir")]):
                if (k, s) != current:
                    if started is not None:
                        rows.append((current[0], started, started + interval))
                    current, started = (k, s), None
                if started is not None and started + interval <= t:
                    rows.append((k, started, started + interval))
                    started = None
                if d < 0:
                    started = None
                elif started is None:
                    started = t
            if len(rows) > 10000:
                yield pd.DataFrame(rows, columns=[key, "started_at", "fired_at"])
                rows = []
        if started is not None:
            rows.append((current[0], started, started + interval))
        # An empty frame would lose its column types, so none is yielded.
        if rows:
            yield pd.DataFrame(rows, columns=[key, "started_at", "fired_at"])

    def timers(moves: DataFrame) -> DataFrame:
        return moves.where("_dir <> 0").select(key, "_seg", "ts", "_dir").mapInPandas(
            fold, f"`{key}` STRING, started_at BIGINT, fired_at BIGINT"
        )

    whole = usable.where(F.col(BUCKET) == WHOLE).drop(BUCKET).repartition(key)
    previous = F.lag("temperature").over(Window.partitionBy(key).orderBy("ts", "seq"))
    moves = whole.select(key, "ts", "seq", direction(previous), F.lit(0).cast("long").alias("_seg"))
    found = timers(moves.sortWithinPartitions(key, "ts", "seq"))
    if all_whole(usable):
        return found

    paired = with_previous_row(usable.where(F.col(BUCKET) != WHOLE), [key], ["ts", "seq"], ["temperature"], name="_prev")
    marked = paired.select(key, "ts", "seq", BUCKET, direction(F.col("_prev.temperature")))
    # A segment's number is the count of falls before it, so a fall belongs to the segment that it ends.
    falls = Running("_falls", "sum", F.when(F.col("_dir") < 0, 1).otherwise(0).cast("long"), inclusive=False)
    segments = running_aggregates(marked, [key], ["ts", "seq"], [falls]).withColumn("_seg", F.coalesce("_falls", F.lit(0)))
    moves = segments.where("_dir <> 0").repartition(key, "_seg").sortWithinPartitions(key, "_seg", "ts", "seq")
    return found.unionByName(timers(moves))


def event_time_timers(readings: DataFrame, delay: int = 10, key: str = "id") -> DataFrame:
    """Distinct (key, fire_ts) timers set at ts + delay by every reading; all fire at end of input."""
    return readings.select(key, (F.col("ts") + F.lit(delay)).alias("fire_ts")).distinct()
