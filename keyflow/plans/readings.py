"""Batch jobs over the typed ``readings`` table.

Every job takes ``(spark, tables_dir)``, reads ``<tables_dir>/readings.parquet``
and returns a DataFrame; nothing is collected. Arrival order is the ``seq``
column, event time is ``ts`` in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import java_hash_times
from keyflow.functions.udf import register_id_hash, register_sensor_avg, sensor_avg, sensor_avg_sql
from keyflow.operators import alerts, lateness, periods, routing, running, text, windows
from keyflow.session import prepare
from keyflow.sources.tables import readings as read_readings

READINGS_VIEW = "readings"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_readings(spark, tables_dir)


# --- per-sensor aggregates -------------------------------------------------

GROUP_COUNT_AVG_SQL = """
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM {view}
GROUP BY id
"""


def group_count_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of readings (nulls included) and mean temperature per sensor, table form."""
    return _readings(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")
    )


def group_count_avg_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same aggregate in SQL over a readings view."""
    _readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(GROUP_COUNT_AVG_SQL.format(view=READINGS_VIEW))


def udaf_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per sensor through the (sum, count) user-defined aggregate."""
    return sensor_avg(_readings(spark, tables_dir))


def udaf_avg_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same aggregate from SQL with the merging aggregate registered by name."""
    _readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    name = register_sensor_avg(spark)
    return sensor_avg_sql(spark, READINGS_VIEW, name)


def running_max_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the running fold: highest temperature and ts of the last arrival."""
    usable = _readings(spark, tables_dir).where(running.has_value())
    return usable.groupBy("id").agg(
        F.max("temperature").alias("max_temperature"), F.max_by("ts", "seq").alias("last_ts")
    )


# --- running, per-record results ------------------------------------------


def keyed_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.keyed_running_count(_readings(spark, tables_dir))


def rolling_max_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.rolling_max_record(_readings(spark, tables_dir))


def rolling_max_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.rolling_max_reduce(_readings(spark, tables_dir))


def running_sum_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.running_sum_by_parity(_readings(spark, tables_dir))


def group_count_avg_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.count_avg_changelog(_readings(spark, tables_dir))


def last_values_per_sensor(spark: SparkSession, tables_dir: str, length: int = 5) -> DataFrame:
    return running.last_values(_readings(spark, tables_dir), length)


def count_window_sliding_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.sliding_count_avg(_readings(spark, tables_dir), 4)


def rows_over_count_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.rows_over_count_avg(_readings(spark, tables_dir), 2)


ROWS_OVER_COUNT_AVG_SQL = """
SELECT seq, id, ts,
       count(*) OVER w AS cnt,
       avg(temperature) OVER w AS avg_temp
FROM {view}
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def rows_over_count_avg_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form with a plain OVER window (one partition per sensor; for modest data)."""
    _readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(ROWS_OVER_COUNT_AVG_SQL.format(view=READINGS_VIEW))


def count_window_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.count_window_pairs(_readings(spark, tables_dir), 2)


# --- alerts and timers -------------------------------------------------------


def temperature_jump_alerts(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    return alerts.jump_alerts(_readings(spark, tables_dir), threshold)


def temperature_rise_alerts(spark: SparkSession, tables_dir: str, interval: int = 10) -> DataFrame:
    return alerts.rise_alerts(_readings(spark, tables_dir), interval)


def event_time_timers(spark: SparkSession, tables_dir: str, delay: int = 10) -> DataFrame:
    return alerts.event_time_timers(_readings(spark, tables_dir), delay)


# --- time windows ------------------------------------------------------------


def tumbling_int_sum(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    return windows.tumbling_int_sum(_readings(spark, tables_dir), size)


def tumbling_window_count(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    return windows.tumbling_window_count(_readings(spark, tables_dir), size)


def tumbling_field_sum(spark: SparkSession, tables_dir: str, size: int = 15) -> DataFrame:
    return windows.tumbling_field_sum(_readings(spark, tables_dir), size)


def tumbling_max_record(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    return windows.tumbling_max_record(_readings(spark, tables_dir), size)


def hottest_sensors_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hottest sensors of every 10-second window."""
    return windows.hottest_sensors(_readings(spark, tables_dir))


def hot_periods(spark: SparkSession, tables_dir: str, limit: float = 30.0) -> DataFrame:
    """When and for how long each sensor stayed above ``limit``."""
    return periods.hot_periods(_readings(spark, tables_dir), limit)


def event_time_min_record(spark: SparkSession, tables_dir: str, size: int = 15) -> DataFrame:
    return windows.min_record(_readings(spark, tables_dir), size)


def tumble_count_avg(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    return windows.tumble_count_avg(_readings(spark, tables_dir), size)


def tumble_count_avg_sql(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    _readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    return windows.tumble_count_avg_sql(spark, READINGS_VIEW, size).select("id", "window_end", "cnt", "avg_temp")


def session_int_sum(spark: SparkSession, tables_dir: str, gap: int = 60) -> DataFrame:
    return windows.session_int_sum(_readings(spark, tables_dir), gap)


# --- event-time progress -----------------------------------------------------


def watermark_trace(spark: SparkSession, tables_dir: str, delay_ms: int = 2000) -> DataFrame:
    return lateness.watermark_trace(_readings(spark, tables_dir), delay_ms)


def late_row_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.late_row_classes(_readings(spark, tables_dir))


def watermark_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings would be late under each watermark delay."""
    return lateness.delay_profile(_readings(spark, tables_dir))


def too_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.too_late_rows(_readings(spark, tables_dir))


def event_time_min_window_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firings of the coldest-record window with lateness (batch form; no side output written)."""
    firings, _ = lateness.min_window_with_late(_readings(spark, tables_dir))
    return firings


# --- projections, filters and routing ---------------------------------------


def filter_id_prefix(spark: SparkSession, tables_dir: str, prefix: str = "sensor_1") -> DataFrame:
    return text.starts_with(_readings(spark, tables_dir), prefix)


# One sensor's rows; the id is a bound parameter, never spliced into the text.
SELECT_SENSOR_ROWS_SQL = """
SELECT seq, id, temperature FROM {view} WHERE id = :sensor
"""


def select_sensor_rows(spark: SparkSession, tables_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """One sensor's temperatures through SQL over the readings view."""
    _readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(SELECT_SENSOR_ROWS_SQL.format(view=READINGS_VIEW), args={"sensor": sensor})


def id_token_lateral(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.id_tokens(_readings(spark, tables_dir))


def id_token_lateral_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    _readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(text.ID_TOKENS_SQL.format(view=READINGS_VIEW))


def id_hash_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with hashCode(id) * 23 (32-bit), table form."""
    return _readings(spark, tables_dir).select("seq", "id", java_hash_times("id", 23).alias("hash_code"))


def id_hash_udf_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same through a function registered for SQL."""
    _readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    name = register_id_hash(spark, "id_hash", 23)
    return spark.sql(f"SELECT seq, id, {name}(id) AS hash_code FROM {READINGS_VIEW}")


def high_low_routes(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every reading tagged with its route, high or low (batch form; nothing written)."""
    return routing.with_route(_readings(spark, tables_dir), threshold)


def high_warning_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.high_warning_merge(_readings(spark, tables_dir))


def union_high_low_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.union_high_low_all(_readings(spark, tables_dir))


# --- processing time and per-task maps ----------------------------------------


def processing_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the time it was processed, for processing-time windows."""
    from keyflow.operators.tasks import with_processing_time

    return with_processing_time(_readings(spark, tables_dir))


def _open_task(task: int) -> dict:
    return {"task": task, "rows": 0}


def _close_task(resource: dict) -> None:
    resource.clear()


def _tag_task(batch, resource: dict, task: int):
    import pandas as pd

    resource["rows"] += len(batch)
    return pd.DataFrame({"seq": batch["seq"], "id": batch["id"], "task_index": task})


def rich_map_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map readings with per-task setup and teardown; each id with the index of its task."""
    from keyflow.operators.tasks import map_with_task_resource

    rows = _readings(spark, tables_dir).select("seq", "id")
    return map_with_task_resource(rows, _tag_task, "seq BIGINT, id STRING, task_index INT", _open_task, _close_task)
