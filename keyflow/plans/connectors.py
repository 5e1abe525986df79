"""Jobs that end in an external sink: hashes, search indexes, topics and routed files.

Each job writes through the sink interfaces in :mod:`keyflow.sinks` into a fresh
folder under the session's checkpoint root, then returns what the sink holds,
read back. External services (Redis, Elasticsearch, Kafka) plug in through the
same interfaces by passing their transport instead of the table-backed one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.numbers import shortest_text
from keyflow.operators import lateness, routing
from keyflow.plans import topic as topic_jobs
from keyflow.session import new_work_dir, prepare, scratch_tables
from keyflow.sinks import files
from keyflow.sinks import topic as topic_sink
from keyflow.sinks.stores import TableDocumentIndex, TableHashStore, latest_entries
from keyflow.sources.tables import readings as read_readings

HASH_NAME = "sensor_temp"
INDEX_NAME = "sensor"


def latest_temperature_entries(readings: DataFrame) -> DataFrame:
    """(field, value) per sensor: the text of the temperature with the highest seq."""
    kept = readings.where(F.col("temperature").isNotNull())
    latest = latest_entries(kept, "id", "temperature", "seq")
    return latest.select("field", shortest_text("value").alias("value"))


def latest_temperature_hash(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """Keep the hash sensor_temp at each sensor's last-arrived temperature as text."""
    prepare(spark)
    store = store or TableHashStore(new_work_dir(spark, "kv"))
    store.write(latest_temperature_entries(read_readings(spark, tables_dir)), HASH_NAME)
    return store.read(spark, HASH_NAME)


def hash_from_topic_batch(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """The same hash fed from the topic; last arrival by (broker time, partition, offset)."""
    prepare(spark)
    store = store or TableHashStore(new_work_dir(spark, "kv-topic"))
    store.write(topic_jobs.hash_entries(spark, tables_dir), HASH_NAME)
    return store.read(spark, HASH_NAME)


def search_documents(readings: DataFrame) -> DataFrame:
    """One document per reading; all values as strings, id derived from (id, seq)."""
    doc_id = F.sha2(F.concat(F.col("seq").cast("string"), F.lit("|"), F.col("id")), 256)
    return readings.select(
        "seq",
        doc_id.alias("doc_id"),
        "id",
        F.col("ts").cast("string").alias("ts"),
        shortest_text("temperature").alias("temp"),
    )


def reading_search_documents(spark: SparkSession, tables_dir: str, index=None) -> DataFrame:
    """Index every reading into the index 'sensor'; a replay overwrites by document id."""
    prepare(spark)
    index = index or TableDocumentIndex(new_work_dir(spark, "index"))
    index.index(search_documents(read_readings(spark, tables_dir)), INDEX_NAME)
    return index.read(spark, INDEX_NAME).select("seq", "doc_id", "id", "ts", "temp")


def high_low_side_outputs(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Split readings in one pass: high to the main output, the rest to the side output lowTemp."""
    prepare(spark)
    tagged = routing.with_route(read_readings(spark, tables_dir), threshold)
    out = f"{new_work_dir(spark, 'routes')}/outputs"
    written = files.write_routes(tagged, out, {routing.HIGH: "main", routing.LOW: "lowTemp"})
    return written["main"].unionByName(written["lowTemp"]).select("seq", "id", "ts", "temperature", "route")


def min_window_job(readings: DataFrame, out_dir: str) -> dict[str, str]:
    """Coldest-record windows with lateness: firings to ``main``, too-late rows to ``late``.

    The classification (a global watermark scan) is computed once and reused by
    both outputs.
    """
    classified = lateness.with_lateness(readings.select("seq", "id", "ts", "temperature")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        firings = lateness.min_window_firings(classified)
        late = classified.where(F.col("class") == lateness.TOO_LATE).select("seq", "id", "ts", "temperature")
        files.write_table(firings, f"{out_dir}/main")
        files.write_table(late, f"{out_dir}/late")
    finally:
        classified.unpersist()
    return {"main": f"{out_dir}/main", "late": f"{out_dir}/late"}


def too_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the coldest-record window job and return its side output of too-late rows."""
    prepare(spark)
    paths = min_window_job(read_readings(spark, tables_dir), new_work_dir(spark, "late-side"))
    return spark.read.schema("seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE").parquet(paths["late"])


def _relay(spark: SparkSession, payload: DataFrame, topic: str, servers: str | None) -> DataFrame:
    folder = None if servers else new_work_dir(spark, "topics")
    msgs = payload.select(
        *topic_sink.records(F.col("value"), {"source_partition": F.col("partition"), "source_offset": F.col("offset")})
    )
    topic_sink.publish(msgs, topic, servers=servers, folder=folder)
    if servers:
        return payload
    back = topic_sink.read_folder_topic(spark, folder, topic)
    return back.select(
        topic_sink.header("source_partition").cast("int").alias("partition"),
        topic_sink.header("source_offset").cast("long").alias("offset"),
        F.col("value").cast("string").alias("value"),
    )


def topic_relay_text(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """Render each good topic record as record text and publish it unkeyed to 'sensor-text'."""
    return _relay(spark, topic_jobs.topic_relay_text(spark, tables_dir), "sensor-text", servers)


def topic_filter_csv_relay(spark: SparkSession, tables_dir: str, sensor: str = "sensor_6", servers: str | None = None) -> DataFrame:
    """Publish one sensor's (id, temp) as CSV messages to 'sensor-csv'."""
    return _relay(spark, topic_jobs.topic_filter_csv_relay(spark, tables_dir, sensor), "sensor-csv", servers)


def run_topic_min_windows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the topic's coldest-record windows to ``main`` and the records too late for them to ``late``; both as written."""
    prepare(spark)
    out = new_work_dir(spark, "topic-min-window")
    with scratch_tables():
        tables = zip(("main", "late"), topic_jobs.topic_min_window(spark, tables_dir))
        return tuple(spark.read.schema(t.schema).parquet(files.write_table(t, f"{out}/{name}")) for name, t in tables)


def topic_event_time_min_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest topic reading per sensor and 15 s event-time window, with its late firings."""
    return run_topic_min_windows(spark, tables_dir)[0]


def topic_lateness_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic records past their window's allowed lateness, with their coordinates."""
    return run_topic_min_windows(spark, tables_dir)[1]
