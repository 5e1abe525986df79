"""Streaming jobs over landed files: ingest, line-stream alerts and running word counts.

Input is a folder that files land in (``landing_dir``). The file source's
checkpoint records which files each micro-batch committed, so a stopped job,
restarted with the same ``out_dir``, reads only files it has not processed yet;
outputs are written per batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.text import tokens
from keyflow.session import prepare, scratch_tables, stored
from keyflow.sources.landed import landed_rows, numbered_lines
from keyflow.sources.parsing import parse_lines
from keyflow.streaming import jobs
from keyflow.streaming.arrival import ArrivalJumps, RunningCounts
from keyflow.streaming.stepwise import outputs_of, run_steps

READINGS_COLUMNS = ["file_name", "line_no", "id", "ts", "temperature"]

# Files per micro-batch: bounds how much a stop can undo, however much has landed.
FILES_PER_BATCH = 1000


def run_ingest(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> str:
    """Parse newly landed files; good lines to the readings table, bad ones to quarantine.

    Both go to ``out_dir/tables/batch=<id>/status=good|bad`` in one write per
    batch, overwriting that batch's folder if the batch is replayed.
    """
    prepare(spark)
    tables = f"{out_dir}/tables"

    def write(batch: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
        with scratch_tables():
            # Only a replay of this same batch finds the folder; it replaces what that attempt wrote.
            (
                parse_lines(numbered_lines(batch))
                .select(*READINGS_COLUMNS, "value", "reason", status.alias("status"))
                .write.mode("overwrite")
                .partitionBy("status")
                .parquet(f"{tables}/batch={batch_id}")
            )

    jobs.for_each_batch(landed_rows(spark, landing_dir, max_files_per_trigger), write, f"{out_dir}/checkpoint")
    return tables


def ingested_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Good rows of every committed batch."""
    return spark.read.parquet(tables).where(F.col("status") == "good").select(*READINGS_COLUMNS)


def quarantined_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Bad lines of every committed batch, with their reason."""
    return spark.read.parquet(tables).where(F.col("status") == "bad").select("file_name", "line_no", "value", "reason")


def run_line_jump_alerts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    threshold: float = 10.0,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse landed lines as a stream and raise jump alerts in arrival order.

    Arrival order is (arrived_at, file_name, line_no); the previous temperature
    per sensor is kept across batches and restarts. Returns all alerts so far.
    """
    prepare(spark)
    carry = "file_name STRING, line_no BIGINT"
    job = ArrivalJumps("position", f"position BIGINT, {carry}", carry, threshold)

    def good(batch: DataFrame) -> DataFrame:
        return parse_lines(numbered_lines(batch)).where(F.col("reason").isNull())

    run_steps(job, [landed_rows(spark, landing_dir, max_files_per_trigger)], out_dir, good)
    return outputs_of(spark, job, out_dir)["alerts"]


def run_word_count(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Running count of every word over landed text files, in order of arrival, line and position; all rows so far."""
    prepare(spark)
    record = "file_name STRING, line_no BIGINT, pos INT, word STRING"
    job = RunningCounts(record, ["word"], ["position", "pos"], "running_count")
    lines = landed_rows(spark, landing_dir, max_files_per_trigger)

    def words(batch: DataFrame) -> DataFrame:
        # Stored, so that the lines are numbered once for all steps of the count.
        return tokens(stored(numbered_lines(batch).select("file_name", "line_no", "value", "position"), "numbered-lines"))

    run_steps(job, [lines], out_dir, words)
    return outputs_of(spark, job, out_dir)["counts"]
