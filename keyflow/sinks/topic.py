"""Publishing to a topic.

Records are shaped the way Spark's Kafka sink takes them: ``value`` (binary),
optional ``key`` and ``headers``. With ``servers`` the Kafka sink writes them;
otherwise they are appended to a folder that keeps one table per topic, which
lets jobs and tests run without a broker. Source coordinates travel in headers
so a consumer can trace every message back to the record that produced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_TABLE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


def records(value: Column, headers: dict[str, Column] | None = None, key: Column | None = None) -> list[Column]:
    """Columns of a topic record: unkeyed unless ``key`` is given; header values as text."""
    cols = [
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("binary").alias("value"),
    ]
    if headers:
        cols.append(
            F.array(
                *[F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value")) for k, v in headers.items()]
            ).alias("headers")
        )
    return cols


def publish(df: DataFrame, topic: str, servers: str | None = None, folder: str | None = None) -> None:
    """Publish a DataFrame of topic records to ``topic``."""
    if servers:
        (
            df.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("includeHeaders", "true")
            .save()
        )
        return
    if folder is None:
        raise ValueError("publish needs either servers or a folder")
    df.withColumn("topic", F.lit(topic)).write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")


def read_folder_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Messages published to a folder-backed topic."""
    return spark.read.schema(TOPIC_TABLE_SCHEMA).parquet(f"{folder.rstrip('/')}/{topic}")


def header(name: str) -> Column:
    """A header's value as text, from a ``headers`` column."""
    return F.element_at(F.filter("headers", lambda h: h["key"] == F.lit(name)), 1)["value"].cast("string")
