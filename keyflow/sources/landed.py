"""Landed text files, read line by line however large they are.

Spark cuts large files into blocks and reads them in parallel, so a line only knows its
block. :func:`numbered_lines` counts the lines of each block and adds up the counts, which
gives every line its number in the file. The file source records every processed file in its
checkpoint, so a restarted job reads only files it has not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.session import stored


def landed_rows(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, streaming: bool = True
) -> DataFrame:
    """``(file_name, arrived_at, block, value)`` for every line of the files under ``landing_dir``.

    ``file_name`` is the path relative to ``landing_dir``, ``arrived_at`` the file's modification
    time and ``block`` where in the file the line's block starts. Only a newline ends a line; the
    text after a file's final newline is not a line. Lines are kept verbatim, empty ones included.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if streaming:
        # A file counts as new until the checkpoint lists it, whatever its modification time.
        reader = reader.schema("value STRING").option("maxFileAge", "36500d")
        # Every micro-batch looks up its files again, by default with a task for each file.
        setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        spark.conf.set(setting, str(min(int(spark.conf.get(setting)), spark.sparkContext.defaultParallelism)))
    # Paths come percent-encoded, but a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = landing_dir.rstrip("/").split("/")[-1]
    return reader.load(landing_dir).select(
        F.regexp_extract(path, f"/{_escape(root)}/(.*)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )


def numbered_lines(rows: DataFrame) -> DataFrame:
    """``(file_name, line_no, value, arrived_at, position)`` of a table or micro-batch of :func:`landed_rows`.

    ``line_no`` counts from 1 in each file, ``position`` from 0 over all lines by (arrived_at,
    file_name, line_no). ``rows`` must come straight from the files, as their order tells the
    order of lines inside a block.
    """
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "landed-lines")
    # One row per file or, for large files, per block.
    blocks = rows.groupBy("file_name", "arrived_at", "block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    in_file = Window.partitionBy("file_name").orderBy("block")
    in_all = Window.orderBy("arrived_at", "file_name", "block")
    starts = blocks.select(
        "file_name", "block",
        (F.sum("_lines").over(in_file) - F.col("_lines") - F.col("_first")).alias("_to_line"),
        (F.sum("_lines").over(in_all) - F.col("_lines") - F.col("_first")).alias("_to_position"),
    )
    return rows.join(starts, ["file_name", "block"]).select(
        "file_name", (F.col("_row") + F.col("_to_line") + 1).alias("line_no"), "value", "arrived_at",
        (F.col("_row") + F.col("_to_position")).alias("position"),
    )


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in ".$|()[]{}^?*+\\" else ch)
    return "".join(out)
