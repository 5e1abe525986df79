"""Small sources: CSV tables, text files and topics.

Every reader takes an explicit schema; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_table(spark: SparkSession, path: str, schema: str, view: str | None = None, streaming: bool = False) -> DataFrame:
    """A headerless CSV folder as a typed table, optionally registered as a view."""
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.schema(schema)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if view:
        df.createOrReplaceTempView(view)
    return df


def text_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path`` with file name and 1-based line number."""
    from keyflow.sources.landed import landed_rows, numbered_lines

    return numbered_lines(landed_rows(spark, path, streaming=False)).drop("position")


def kafka_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Records of a Kafka topic as a stream, with the source's standard columns.

    Needs Spark's Kafka connector on the classpath. The columns match the stored
    topic table, so every topic job runs unchanged on either.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Prefix each record with a label column, as a labelled print sink shows it."""
    return df.select(F.lit(label).alias("label"), "*")
