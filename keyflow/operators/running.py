"""Running (per-record) aggregates over readings in arrival order.

Each function takes a readings-shaped DataFrame and returns one row per input
record (or per change), the way a keyed stream emits after every element. All of
them go through :mod:`keyflow.operators.ordered`, so a hot sensor is split
across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import (
    ROWS_PER_BUCKET,
    Running,
    running_aggregates,
    with_recent_rows,
    with_row_number,
)


def has_value(temperature: str = "temperature") -> Column:
    """True for a usable reading: neither null nor NaN."""
    t = F.col(temperature)
    return t.isNotNull() & ~F.isnan(t)


def mean_with_nan(total: Column, nonnull: Column, nans: Column) -> Column:
    """Mean of non-null values from (sum of finite values, non-null count, NaN count).

    NaN when any value was NaN, null when there were no non-null values.
    """
    return (
        F.when(nans > 0, F.lit(float("nan")))
        .when(nonnull == 0, F.lit(None).cast("double"))
        .otherwise(total / nonnull)
    )


def keyed_running_count(readings: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Number every record within its key in arrival order: 1, 2, 3, ..."""
    return with_row_number(readings.select(order, key), [key], [order], "n").select(order, key, "n")


def rolling_max_record(readings: DataFrame) -> DataFrame:
    """For every usable reading, its sensor's hottest record so far; the earlier wins a tie."""
    usable = readings.where(has_value()).select("seq", "id", "ts", "temperature")
    best = F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq"), F.col("ts").alias("ts"))
    out = running_aggregates(usable, ["id"], ["seq"], [Running("_best", "max", best)])
    return out.select(
        "seq",
        "id",
        (-F.col("_best.neg_seq")).alias("max_seq"),
        F.col("_best.ts").alias("max_ts"),
        F.col("_best.t").alias("max_temperature"),
    )


def rolling_max_reduce(readings: DataFrame) -> DataFrame:
    """Highest temperature of the sensor so far, paired with the current record's own ts."""
    usable = readings.where(has_value()).select("seq", "id", "ts", "temperature")
    out = running_aggregates(usable, ["id"], ["seq"], [Running("max_temperature", "max", F.col("temperature"))])
    return out.select("seq", "id", "ts", "max_temperature")


def running_sum_by_parity(readings: DataFrame, value: str = "ts") -> DataFrame:
    """Running sum of an integer column keyed by its parity (remainder keeps the sign)."""
    keyed = readings.select("seq", F.col(value).alias("_v")).withColumn("parity", (F.col("_v") % 2).cast("int"))
    out = running_aggregates(keyed, ["parity"], ["seq"], [Running("running_sum", "sum", F.col("_v"))])
    return out.select("seq", "parity", F.col("running_sum").cast("long").alias("running_sum"))


def count_avg_changelog(readings: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per-sensor (count, mean) as a retract stream: one change set per arriving record.

    The first record of a sensor adds its result; each later one retracts the
    previous result and adds the new one. Count includes null temperatures; the
    mean covers non-null ones and is NaN once any NaN arrived.
    """
    t = F.col("temperature")
    base = readings.select(
        "seq",
        "id",
        F.lit(1).cast("long").alias("_one"),
        F.when(t.isNotNull(), 1).otherwise(0).cast("long").alias("_nn"),
        F.when(F.isnan(t), 1).otherwise(0).cast("long").alias("_nan"),
        F.when(t.isNotNull() & ~F.isnan(t), t).alias("_fin"),
    )
    specs = []
    for inclusive, tag in ((True, "now"), (False, "was")):
        specs += [
            Running(f"cnt_{tag}", "sum", F.col("_one"), inclusive),
            Running(f"nn_{tag}", "sum", F.col("_nn"), inclusive),
            Running(f"nan_{tag}", "sum", F.col("_nan"), inclusive),
            Running(f"sum_{tag}", "sum", F.col("_fin"), inclusive),
        ]
    # A retraction must equal the addition it takes back to the last bit.
    runs = running_aggregates(base, ["id"], ["seq"], specs, rows_per_bucket, sum_in_order=True)

    def result(tag: str) -> Column:
        nn = F.coalesce(F.col(f"nn_{tag}"), F.lit(0))
        nans = F.coalesce(F.col(f"nan_{tag}"), F.lit(0))
        return F.struct(
            F.col(f"cnt_{tag}").alias("cnt"),
            mean_with_nan(F.coalesce(F.col(f"sum_{tag}"), F.lit(0.0)), nn, nans).alias("avg_temp"),
        )

    changes = F.when(
        F.col("cnt_was").isNull(),
        F.array(F.struct(F.lit(True).alias("is_add"), result("now").alias("r"))),
    ).otherwise(
        F.array(
            F.struct(F.lit(False).alias("is_add"), result("was").alias("r")),
            F.struct(F.lit(True).alias("is_add"), result("now").alias("r")),
        )
    )
    return runs.select("seq", "id", F.explode(changes).alias("c")).select(
        "seq",
        F.col("c.is_add").alias("is_add"),
        "id",
        F.col("c.r.cnt").cast("long").alias("cnt"),
        F.col("c.r.avg_temp").alias("avg_temp"),
    )


def last_values(readings: DataFrame, length: int = 5) -> DataFrame:
    """After each reading, the sensor's last ``length`` temperatures, oldest first."""
    kept = readings.where(F.col("temperature").isNotNull()).select("seq", "id", "temperature")
    out = with_recent_rows(kept, ["id"], ["seq"], length, ["temperature"], name="_recent")
    return out.select("seq", "id", F.col("_recent.temperature").alias("recent"))


def _frame_mean(values: Column) -> Column:
    """Mean of an array of doubles ignoring nulls; NaN if any NaN, null if none."""
    nonnull = F.filter(values, lambda v: v.isNotNull())
    nans = F.size(F.filter(nonnull, lambda v: F.isnan(v)))
    total = F.aggregate(nonnull, F.lit(0.0), lambda acc, v: acc + v)
    return mean_with_nan(total, F.size(nonnull), nans)


def sliding_count_avg(readings: DataFrame, size: int = 4) -> DataFrame:
    """After each non-null reading, the mean of the sensor's last ``size`` readings."""
    kept = readings.where(F.col("temperature").isNotNull()).select("seq", "id", "temperature")
    out = with_recent_rows(kept, ["id"], ["seq"], size, ["temperature"], name="_recent")
    values = F.col("_recent.temperature")
    return out.select("seq", "id", F.size(values).cast("int").alias("n"), _frame_mean(values).alias("avg_temp")).withColumn(
        "avg_temp_2dp", F.round("avg_temp", 2)
    )


def rows_over_count_avg(readings: DataFrame, preceding: int = 2) -> DataFrame:
    """Per sensor in event-time order (ts, seq): count and mean over a row and ``preceding`` before it."""
    rows = readings.select("seq", "id", "ts", "temperature")
    out = with_recent_rows(rows, ["id"], ["ts", "seq"], preceding + 1, ["temperature"], name="_frame")
    values = F.col("_frame.temperature")
    return out.select(
        "seq", "id", "ts", F.size(values).cast("long").alias("cnt"), _frame_mean(values).alias("avg_temp")
    )


def count_window_pairs(readings: DataFrame, size: int = 2) -> DataFrame:
    """Fold every ``size`` consecutive non-null readings of a sensor into one record.

    ids are concatenated, timestamps and temperatures summed; an unfinished last
    window emits nothing.
    """
    kept = readings.where(F.col("temperature").isNotNull()).select("seq", "id", "ts", "temperature")
    numbered = with_row_number(kept, ["id"], ["seq"], "_rn")
    grouped = numbered.groupBy("id", F.floor((F.col("_rn") - 1) / size).alias("_w")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("ts").alias("ts_sum"),
        F.sum("temperature").alias("temp_sum"),
    )
    return grouped.where(F.col("_n") == size).select(
        "id",
        "first_seq",
        "last_seq",
        F.repeat(F.col("id"), size).alias("ids"),
        F.col("ts_sum").cast("long").alias("ts_sum"),
        "temp_sum",
    )
