"""Readings archived as headerless CSV files, by the UTC hour of their event time.

Every run writes its hours to a new folder and an hour is read from the newest finished run
that holds it. So a rerun replaces an hour's files without deleting any, and readers never see half an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ARCHIVE_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, run BIGINT, hour_s BIGINT"
# Quotes are doubled, so a backslash is an ordinary character. A null is an empty field. With a
# fixed line separator, line breaks inside fields stay as they are.
CSV_OPTIONS = {
    "header": False, "lineSep": "\n", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Fields may hold line breaks, so a file is read by one task and must not grow without bound.
ROWS_PER_FILE = 2_000_000


def _entries(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names in ``folder`` that start with ``prefix``; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return [name for name in names if name.startswith(prefix)]


def archive_hours(readings: DataFrame, root: str) -> None:
    """Write all ``readings`` to the archive at ``root``; their hours replace earlier ones."""
    taken = [int(run.removeprefix("run=")) for run in _entries(readings.sparkSession, root, "run=")]
    hour = F.col("ts") - F.pmod("ts", F.lit(3600))
    rows = readings.select("seq", "id", "ts", "temperature", hour.alias("hour_s"))
    writer = rows.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", True).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.partitionBy("hour_s").csv(f"{root}/run={max(taken, default=-1) + 1}")


def open_archive(spark: SparkSession, root: str, view: str) -> DataFrame:
    """Register the archive at ``root`` as the view ``view``: ``hour, seq, id, ts, temperature``."""
    newest = {}
    for run in _entries(spark, root, "run="):
        if _entries(spark, f"{root}/{run}", "_SUCCESS"):
            number = int(run.removeprefix("run="))
            for hour in _entries(spark, f"{root}/{run}", "hour_s="):
                newest[hour] = max(number, newest.get(hour, 0))
    reader = spark.read.schema(ARCHIVE_SCHEMA).options(**CSV_OPTIONS).option("multiLine", True).option("basePath", root)
    folders = [f"{root}/run={run}/{hour}" for hour, run in sorted(newest.items())]
    rows = reader.csv(folders) if folders else spark.createDataFrame([], ARCHIVE_SCHEMA)
    # Ids are never null; an empty one reads back as null.
    typed = rows.select(F.timestamp_seconds("hour_s").alias("hour"), "seq", F.coalesce("id", F.lit("")).alias("id"), "ts", "temperature")
    typed.createOrReplaceTempView(view)
    return spark.table(view)
