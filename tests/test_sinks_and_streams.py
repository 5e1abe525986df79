"""Sinks (database upsert, hash, index, topic, CSV) and resumable streams.

Every input here is a small table built by the test; the database is an
embedded Derby database in a fresh scratch folder.
"""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from keyflow.plans.connectors import latest_temperature_entries, search_documents
from keyflow.sinks import topic as topic_sink
from keyflow.sinks.stores import TableDocumentIndex, TableHashStore
from keyflow.sources.tables import READINGS_SCHEMA

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def scratch():
    return tempfile.mkdtemp(prefix="keyflow-test-")


def derby_url(spark):
    folder = scratch()
    # Keep the embedded database's log beside it, not in the working folder.
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/db;create=true"


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_hash_store_last_arrival_wins_and_replays_are_idempotent(spark):
    store = TableHashStore(scratch())
    rows = readings(spark, [(1, "a", 5, 1.5), (2, "a", 1, 2.5), (3, "b", 0, None), (4, "b", 0, float("nan")), (5, "c", 0, 1e7)])
    for _ in range(2):
        store.write(latest_temperature_entries(rows), "sensor_temp")
    got = {r["field"]: r["value"] for r in store.read(spark, "sensor_temp").collect()}
    assert got == {"a": "2.5", "b": "NaN", "c": "1.0E7"}


def test_document_index_overwrites_by_id(spark):
    index = TableDocumentIndex(scratch())
    docs = search_documents(readings(spark, [(1, "a", 5, 1.5), (2, "a", 5, 1.5), (3, "b", 0, None)]))
    index.index(docs, "sensor")
    index.index(docs, "sensor")
    back = index.read(spark, "sensor")
    assert back.count() == 3 and back.select("doc_id").distinct().count() == 3
    assert {r["seq"]: r["temp"] for r in back.collect()} == {1: "1.5", 2: "1.5", 3: None}


def test_topic_publish_round_trip(spark):
    folder = scratch()
    payload = spark.createDataFrame([(0, 5, "x,1.0"), (3, 9, "y,2.0")], "partition INT, offset BIGINT, value STRING")
    msgs = payload.select(*topic_sink.records(F.col("value"), {"source_partition": F.col("partition"), "source_offset": F.col("offset")}))
    topic_sink.publish(msgs, "out", folder=folder)
    back = topic_sink.read_folder_topic(spark, folder, "out").select(
        F.col("key"), topic_sink.header("source_offset").alias("o"), F.col("value").cast("string").alias("v")
    )
    assert sorted((r["key"], r["o"], r["v"]) for r in back.collect()) == [(None, "5", "x,1.0"), (None, "9", "y,2.0")]


def _write_readings(folder, name, rows):
    table = pa.table(
        {
            "seq": pa.array([r[0] for r in rows], pa.int64()),
            "id": pa.array([r[1] for r in rows], pa.string()),
            "ts": pa.array([r[2] for r in rows], pa.int64()),
            "temperature": pa.array([r[3] for r in rows], pa.float64()),
        }
    )
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_running_word_count_stream_resumes(spark):
    from keyflow.plans import landed_streams

    landing = os.path.join(scratch(), "landing")
    os.makedirs(landing)
    # Two made-up note files; the second lands after the first run has stopped.
    with open(os.path.join(landing, "a.txt"), "w") as fh:
        fh.write("to be  or\nnot to be\n")
    out = scratch()
    landed_streams.run_word_count(spark, landing, out)
    with open(os.path.join(landing, "b.txt"), "w") as fh:
        fh.write("to be\n\n")
    os.utime(os.path.join(landing, "b.txt"), (2_000_000_000, 2_000_000_000))
    counts = landed_streams.run_word_count(spark, landing, out)
    got = sorted((r["file_name"], r["line_no"], r["pos"], r["word"], r["running_count"]) for r in counts.collect())
    assert got == [
        ("a.txt", 1, 1, "to", 1), ("a.txt", 1, 2, "be", 1), ("a.txt", 1, 3, "", 1), ("a.txt", 1, 4, "or", 1),
        ("a.txt", 2, 1, "not", 1), ("a.txt", 2, 2, "to", 2), ("a.txt", 2, 3, "be", 2),
        ("b.txt", 1, 1, "to", 3), ("b.txt", 1, 2, "be", 3), ("b.txt", 2, 1, "", 2),
    ]
