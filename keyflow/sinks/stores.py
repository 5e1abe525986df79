"""Upsert sinks for key-value hashes and search indexes.

Both sinks receive a DataFrame that already holds at most one row per key (the
job decides which arrival wins), so writing is idempotent: replaying a batch
writes the same values again.

Two transports each:

* ``Redis...`` / ``Elasticsearch...`` write from executors with one pipelined or
  bulk request per partition. Their client libraries are optional imports.
* ``Table...`` keep the hash or index as a Parquet table in a shared folder and
  add each write to it (entries of the write replace earlier entries with the
  same key). They need nothing but Spark, so jobs and tests can
  run without external services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers under ``root``; with ``complete`` only those whose write finished."""
    fs, path = _fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and (not complete or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append(int(name[2:]))
    return sorted(found)


class VersionedTable:
    """A keyed Parquet table: each merge adds a folder with its rows only, and a read takes
    the newest row of every key."""

    def __init__(self, root: str, key: str | list[str]):
        self.root = root.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        folders = [f"{self.root}/v={v}" for v in _versions(spark, self.root)]
        if not folders:
            return None
        reader = spark.read.option("basePath", self.root)
        rows = (reader.schema(f"{schema}, v BIGINT") if schema else reader).parquet(*folders)
        columns = [c for c in rows.columns if c != "v"]
        newest = F.max_by(F.struct(*columns), "v").alias("row")
        return rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.key]).agg(newest).select("row.*")

    def merge(self, rows: DataFrame) -> None:
        """Replace rows with the same key and add new keys (rows hold one row per key)."""
        # Every merge writes a folder that did not exist; an unfinished one is skipped.
        taken = _versions(rows.sparkSession, self.root, complete=False)
        rows.write.mode("errorifexists").parquet(f"{self.root}/v={taken[-1] + 1 if taken else 0}")


class TableHashStore:
    """Hashes of ``field -> value`` strings kept as versioned tables under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, entries: DataFrame, name: str) -> None:
        VersionedTable(f"{self.root}/{name}", "field").merge(entries.select("field", "value"))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        found = VersionedTable(f"{self.root}/{name}", "field").read(spark, "field STRING, value STRING")
        if found is None:
            return spark.createDataFrame([], "field STRING, value STRING")
        return found


class RedisHashStore:
    """``HSET name field value`` from executors, one pipeline per partition."""

    def __init__(self, host: str = "localhost", port: int = 6379, batch: int = 1000):
        self.host, self.port, self.batch = host, port, batch

    def write(self, entries: DataFrame, name: str) -> None:
        host, port, batch = self.host, self.port, self.batch

        def send(rows):
            import redis

            client = redis.Redis(host=host, port=port)
            try:
                pipe = client.pipeline(transaction=False)
                n = 0
                for row in rows:
                    pipe.hset(name, row["field"], row["value"])
                    n += 1
                    if n % batch == 0:
                        pipe.execute()
                pipe.execute()
            finally:
                client.close()

        entries.select("field", "value").foreachPartition(send)


class TableDocumentIndex:
    """Search documents kept as versioned tables keyed by ``doc_id`` under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def index(self, docs: DataFrame, index: str) -> None:
        VersionedTable(f"{self.root}/{index}", "doc_id").merge(docs)

    def read(self, spark: SparkSession, index: str) -> DataFrame | None:
        return VersionedTable(f"{self.root}/{index}", "doc_id").read(spark)


class ElasticsearchIndex:
    """Bulk index documents from executors; ``doc_id`` becomes the document ``_id``."""

    def __init__(self, hosts: list[str], batch: int = 1000):
        self.hosts, self.batch = hosts, batch

    def index(self, docs: DataFrame, index: str) -> None:
        hosts, batch = self.hosts, self.batch

        def send(rows):
            from elasticsearch import Elasticsearch, helpers

            client = Elasticsearch(hosts)
            try:
                actions = (
                    {"_index": index, "_id": r["doc_id"], "_source": {k: v for k, v in r.asDict().items() if k != "doc_id"}}
                    for r in rows
                )
                helpers.bulk(client, actions, chunk_size=batch)
            finally:
                client.close()

        docs.foreachPartition(send)


def latest_entries(rows: DataFrame, key: str, value: str, order) -> DataFrame:
    """One (field, value) per key: the value of the row with the highest ``order``."""
    return rows.groupBy(key).agg(F.max_by(value, order).alias("value")).withColumnRenamed(key, "field")
