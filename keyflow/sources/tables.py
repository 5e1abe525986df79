"""Readers for the stored tables, always with an explicit schema.

``tables_dir`` is a folder holding one Parquet dataset per table
(``<tables_dir>/<name>.parquet``). Declaring the schema keeps reads stable when
files differ slightly and lets Spark prune columns before anything is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE"
SENSOR_LINES_SCHEMA = "file_name STRING, line_no BIGINT, value STRING, arrived_at TIMESTAMP"
SENSOR_TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
TEXT_LINES_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"
SENSOR_TEMP_SCHEMA = "id STRING, temp DOUBLE"

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sensor_lines": SENSOR_LINES_SCHEMA,
    "sensor_topic": SENSOR_TOPIC_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "sensor_temp": SENSOR_TEMP_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings ``(seq, id, ts, temperature)``; ``seq`` is the arrival order."""
    return read_table(spark, tables_dir, "readings")


def sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed reading files."""
    return read_table(spark, tables_dir, "sensor_lines")


def sensor_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the readings topic, shaped as a topic source delivers them."""
    return read_table(spark, tables_dir, "sensor_topic")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of plain-text note files."""
    return read_table(spark, tables_dir, "text_lines")


def sensor_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-temperature table as it stands before a job."""
    return read_table(spark, tables_dir, "sensor_temp")
