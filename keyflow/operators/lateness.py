"""Event-time progress over arrival order: watermarks, late rows and late firings.

The watermark before a record is the highest event time among all earlier
arrivals, across every sensor, minus a fixed delay (a bounded-out-of-orderness
watermark advanced after every record). That is a global prefix maximum over
``seq``; :func:`keyflow.operators.ordered.running_aggregates` computes it with a
per-range maximum, a prefix over the small range table and a finishing window
inside each range, so it never runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import Running, running_aggregates
from keyflow.operators.running import has_value
from keyflow.session import stored

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_watermark_before(
    readings: DataFrame,
    delay_ms: int = 2000,
    name: str = "wm_before_ms",
    event_ms: Column | None = None,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add the watermark in force just before each record, in epoch milliseconds.

    ``event_ms`` is the event time in milliseconds (default ``ts * 1000``) and
    ``order`` the arrival order (default ``seq``; its first column numeric).
    """
    event = event_ms if event_ms is not None else F.col("ts") * 1000
    out = running_aggregates(
        readings.withColumn("_kf_event_ms", event),
        [],
        list(order),
        [Running("_kf_max_ms", "max", F.col("_kf_event_ms"), inclusive=False)],
    )
    return out.withColumn(name, (F.col("_kf_max_ms") - F.lit(delay_ms)).cast("long")).drop("_kf_max_ms", "_kf_event_ms")


def watermark_trace(readings: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """One row per record: seq and the watermark in force just before it."""
    return with_watermark_before(readings.select("seq", "ts"), delay_ms).select("seq", "wm_before_ms")


def lateness_class(wm: Column, last_ms: Column, lateness_ms: int) -> Column:
    """on_time while the watermark is below the window's last millisecond, then late for
    ``lateness_ms``, then too_late."""
    return (
        F.when(wm.isNull() | (wm < last_ms), F.lit(ON_TIME))
        .when(wm < last_ms + F.lit(lateness_ms), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )


def with_lateness(
    readings: DataFrame,
    size: int = 15,
    delay_ms: int = 2000,
    lateness_ms: int = 60000,
    event_ms: Column | None = None,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add ``_ws`` (window start, epoch ms) and the record's lateness ``class``."""
    event = event_ms if event_ms is not None else F.col("ts") * 1000
    marked = with_watermark_before(readings, delay_ms, "_wm", event, order)
    size_ms = size * 1000
    ws = event - F.pmod(event, F.lit(size_ms))
    last_ms = ws + size_ms - 1
    return marked.withColumn("_ws", ws).withColumn("class", lateness_class(F.col("_wm"), last_ms, lateness_ms))


def late_row_classes(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000) -> DataFrame:
    """Classify every record as on_time, late or too_late for its event-time window."""
    rows = readings.select("seq", "id", "ts")
    return with_lateness(rows, size, delay_ms, lateness_ms).select(
        "seq", "id", "ts", F.timestamp_millis("_ws").alias("window_start"), "class"
    )


def delay_profile(readings: DataFrame, size: int = 15) -> DataFrame:
    """How many records need which watermark delay to be on time for their window.

    One row per needed delay in whole seconds: ``cnt`` records need exactly this one,
    ``still_late`` a longer one, which is the share ``late_share`` of all.
    """
    seen = running_aggregates(readings.select("seq", "ts"), [], ["seq"], [Running("_max", "max", F.col("ts"), inclusive=False)])
    # On time means that the watermark is below the window's last millisecond.
    last_second = F.col("ts") - F.pmod("ts", F.lit(size)) + (size - 1)
    needed = F.greatest(F.lit(0).cast("long"), F.coalesce(F.col("_max") - last_second, F.lit(0)))
    counts = stored(seen.groupBy(needed.alias("delay_s")).agg(F.count("*").alias("cnt")), "delays")
    total = counts.agg(F.sum("cnt")).first()[0]
    upto = running_aggregates(counts, [], ["delay_s"], [Running("_upto", "sum", F.col("cnt"))])
    still = F.lit(total).cast("long") - F.col("_upto")
    return upto.select("delay_s", "cnt", still.alias("still_late"), (still / F.lit(total)).alias("late_share"))


def window_corrections(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000) -> DataFrame:
    """Per sensor and window, the coldest record that was ``published`` and the ``right`` one.

    Published is what the window's last firing gave, null if all its records came too late;
    right counts them too. Both are structs of ``temperature, seq, ts``.
    """
    classified = with_lateness(readings.select("seq", "id", "ts", "temperature"), size, delay_ms, lateness_ms)
    record = F.struct("temperature", "seq", "ts")
    return classified.where(has_value()).groupBy("id", F.timestamp_millis("_ws").alias("window_start")).agg(
        F.min(F.when(F.col("class") != TOO_LATE, record)).alias("published"), F.min(record).alias("right")
    )


def too_late_rows(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000) -> DataFrame:
    """The records that miss even the allowed lateness, all columns unchanged."""
    cols = readings.columns
    return with_lateness(readings, size, delay_ms, lateness_ms).where(F.col("class") == TOO_LATE).select(*cols)


def min_window_firings(
    classified: DataFrame, order: Sequence[str] = ("seq",), fields: Sequence[str] = ("seq", "ts")
) -> DataFrame:
    """Firings of a coldest-record window given classified records.

    Input: records with ``id``, ``temperature``, the ``order`` and ``fields``
    columns, ``_ws`` and ``class``. A window with on-time records fires once
    with the coldest of them (when the watermark passes its end, or at end of
    input); every late record then fires it again at once, with the coldest of
    everything joined so far. Ties go to the earliest arrival. Records with null
    or NaN temperature and too-late records never join. One window pass per
    (sensor, window), whose rows are bounded by the window size plus lateness.
    Returns ``id, window_start, emit_no`` and ``min_<field>`` for ``fields`` and
    ``temperature``.
    """
    joined = classified.where(has_value() & (F.col("class") != TOO_LATE))
    is_late = (F.col("class") == LATE).cast("int")
    part = Window.partitionBy("id", "_ws")
    ordered = part.orderBy(is_late, *[F.col(c) for c in order])
    order = list(order)
    packed = F.struct(
        F.col("temperature").alias("temperature"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(f).alias(f) for f in fields if f not in order],
    )
    coldest = F.min(packed).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n_on = F.sum(1 - is_late).over(part)
    pos = F.row_number().over(ordered)
    staged = joined.select("id", "_ws", "class", coldest.alias("_c"), n_on.alias("_n_on"), pos.alias("_pos"))
    fires = staged.where(
        ((F.col("class") == ON_TIME) & (F.col("_pos") == F.col("_n_on"))) | (F.col("class") == LATE)
    )
    emit_no = F.when(F.col("class") == ON_TIME, F.lit(1)).otherwise(
        F.when(F.col("_n_on") > 0, 1).otherwise(0) + F.col("_pos") - F.col("_n_on")
    )
    return fires.select(
        "id",
        F.timestamp_millis("_ws").alias("window_start"),
        emit_no.cast("int").alias("emit_no"),
        *[F.col(f"_c._o{order.index(f)}" if f in order else f"_c.{f}").alias(f"min_{f}") for f in fields],
        F.col("_c.temperature").alias("min_temperature"),
    )


def min_window_with_late(
    readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000
) -> tuple[DataFrame, DataFrame]:
    """(firings, too-late side output) of the coldest-record window job."""
    classified = with_lateness(readings.select("seq", "id", "ts", "temperature"), size, delay_ms, lateness_ms)
    side = classified.where(F.col("class") == TOO_LATE).select("seq", "id", "ts", "temperature")
    return min_window_firings(classified), side
