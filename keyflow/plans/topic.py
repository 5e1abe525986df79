"""Batch jobs over ``sensor_topic``, the records of the readings topic.

A record is identified by (topic, partition, offset); redeliveries are identical
copies and count once. Values are CSV text ``id,timestamp_ms,temperature``.
Arrival order across partitions is (broker timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.numbers import shortest_text
from keyflow.operators import alerts, lateness
from keyflow.operators.ordered import with_row_number
from keyflow.session import prepare, stored
from keyflow.sources.parsing import decode_topic, dedupe_records, good_topic_readings
from keyflow.sources.tables import sensor_topic

DECODED_COLUMNS = ["topic", "partition", "offset", "broker_time", "id", "ts_ms", "rt", "temperature"]


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return sensor_topic(spark, tables_dir)


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return good_topic_readings(_topic(spark, tables_dir)).withColumnRenamed("timestamp", "broker_time")


def topic_readings_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records decoded into typed readings; undecodable ones are left out."""
    return _good(spark, tables_dir).select(*DECODED_COLUMNS)


def topic_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records that do not decode, with their coordinates and the reason."""
    bad = decode_topic(dedupe_records(_topic(spark, tables_dir))).where(F.col("reason").isNotNull())
    return bad.select("topic", "partition", "offset", F.col("timestamp").alias("broker_time"), "value", "reason")


def topic_jump_alerts(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts per sensor in event-time order (ts_ms, partition, offset)."""
    return alerts.jump_alerts(
        _good(spark, tables_dir),
        threshold,
        order=("ts_ms", "partition", "offset"),
        carry=("partition", "offset"),
    )


def topic_group_count_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean temperature of good records per sensor."""
    return _good(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")
    )


def latest_per_id(good: DataFrame) -> DataFrame:
    """The last-arriving good record's temperature per id; arrival is (broker_time, partition, offset)."""
    order = F.struct("broker_time", "partition", "offset")
    return good.groupBy("id").agg(F.max_by("temperature", order).alias("temperature"))


def hash_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries (field, value) of the sensor_temp hash after consuming the topic."""
    latest = latest_per_id(_good(spark, tables_dir))
    return latest.select(F.col("id").alias("field"), shortest_text("temperature").alias("value"))


def latest_by_partition_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, a map from topic partition to the temperature at its highest offset there."""
    per_partition = _good(spark, tables_dir).groupBy("id", "partition").agg(
        F.max_by("temperature", "offset").alias("temperature")
    )
    return per_partition.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("partition", "temperature"))).alias("latest")
    )


def record_text(id_col, ts_col, temp_col):
    """``SensorReading{id='…', timestamp=…, temperature=…}`` for a reading."""
    return F.concat(
        F.lit("SensorReading{id='"),
        id_col,
        F.lit("', timestamp="),
        ts_col.cast("string"),
        F.lit(", temperature="),
        shortest_text(temp_col),
        F.lit("}"),
    )


def topic_relay_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each good record rendered as record text: the payload for the output topic."""
    good = _good(spark, tables_dir)
    return good.select("partition", "offset", record_text(F.col("id"), F.col("ts_ms"), F.col("temperature")).alias("value"))


def topic_filter_csv_relay(spark: SparkSession, tables_dir: str, sensor: str = "sensor_6") -> DataFrame:
    """One sensor's good records as ``id,temperature`` CSV messages for another topic."""
    good = _good(spark, tables_dir).where(F.col("id") == F.lit(sensor))
    return good.select(
        "partition", "offset", F.concat(F.col("id"), F.lit(","), shortest_text("temperature")).alias("value")
    )


def shard_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of distinct records per (topic, partition) in offset order."""
    records = dedupe_records(_topic(spark, tables_dir)).select("topic", "partition", "offset")
    counted = with_row_number(records, ["topic", "partition"], ["offset"], "n")
    return counted.select("partition", "offset", "n")


def topic_min_window(
    spark: SparkSession, tables_dir: str, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000
) -> tuple[DataFrame, DataFrame]:
    """Coldest reading per sensor and event-time window of the topic, with lateness.

    Event time is the value's timestamp (ms); arrival order is (broker time,
    partition, offset), over which the watermark (highest event time so far minus
    ``delay_ms``) advances after every record. Returns (firings, too-late side
    output): a window fires once with its on-time records, then again for every
    late record; records past the allowed lateness go only to the side output.

    The scan for the watermark reads the decoded records several times and both outputs
    read the classified ones, so each of the two tables is stored.
    """
    columns = ["topic", "partition", "offset", "broker_time", "id", "ts_ms", "temperature"]
    good = stored(_good(spark, tables_dir).select(*columns), "topic-readings")
    order = ["_arrival", "partition", "offset"]
    classified = lateness.with_lateness(
        good.withColumn("_arrival", F.unix_micros("broker_time")), size, delay_ms, lateness_ms, event_ms=F.col("ts_ms"), order=order
    )
    classified = stored(classified, "topic-lateness")
    firings = lateness.min_window_firings(classified, order=order, fields=["partition", "offset", "ts_ms"])
    return firings, classified.where(F.col("class") == lateness.TOO_LATE).select(*columns)


QUARANTINE_COLUMNS = ["topic", "partition", "offset", "broker_time", "value", "reason"]


def decode_to_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode distinct records once; good ones to a readings table, the rest to a quarantine.

    Both tables are partitions of one write (``status=good`` / ``status=bad``).
    """
    from keyflow.sinks import files

    decoded = decode_topic(dedupe_records(_topic(spark, tables_dir))).withColumnRenamed("timestamp", "broker_time")
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    columns = list(dict.fromkeys(DECODED_COLUMNS + QUARANTINE_COLUMNS))
    tagged = decoded.select(*columns, status.alias("status"))
    files.write_table(tagged, out_dir, partition_by=["status"])
    return files.read_part(tagged, out_dir, "status", "good"), files.read_part(tagged, out_dir, "status", "bad")


def topic_readings_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic, write decoded readings and the quarantine; return the readings."""
    from keyflow.session import new_work_dir

    good, _ = decode_to_tables(spark, tables_dir, f"{new_work_dir(spark, 'topic-decode')}/tables")
    return good.select(*DECODED_COLUMNS)


def topic_quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic and return the quarantine: undecodable records with coordinates and reason."""
    from keyflow.session import new_work_dir

    _, bad = decode_to_tables(spark, tables_dir, f"{new_work_dir(spark, 'topic-quarantine')}/tables")
    return bad.select(*QUARANTINE_COLUMNS)
