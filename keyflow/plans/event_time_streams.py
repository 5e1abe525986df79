"""Event-time streams per sensor that give the same rows wherever batches end.

Each ``run_*`` function works off its input into ``out_dir`` and, called again with the same
folder, goes on after the last committed batch. The functions of ``(spark, tables_dir)`` run over
a stored table to its end and return the main output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.streams import _readings_steps, _topic_steps
from keyflow.session import new_work_dir, prepare
from keyflow.sinks import topic as topic_sink
from keyflow.sources.landed import numbered_lines
from keyflow.sources.parsing import parse_lines
from keyflow.sources.tables import sensor_topic
from keyflow.streaming.event_time import ColdestWindows, Sessions, Trends, WindowReport
from keyflow.streaming.stepwise import StepJob, outputs_of, run_steps

LINE_ORDER = ("arrival", "file_name", "line_no")


def run_over_readings(spark: SparkSession, job: StepJob, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Replay the readings in arrival order through ``job``; returns its outputs once the input has ended."""
    prepare(spark)
    run_steps(job, _readings_steps(spark, tables_dir, out_dir), out_dir)
    return outputs_of(spark, job, out_dir)


def event_time_min_window_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15-second window, with 60 seconds of allowed lateness: all firings."""
    return run_over_readings(spark, ColdestWindows(), tables_dir, new_work_dir(spark, "coldest-windows"))["main"]


def line_min_windows(spark: SparkSession, lines: Iterable[DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """The same windows over streams of raw lines, parsed on the way.

    The lines are those of :func:`keyflow.sources.landed.landed_rows`, or numbered ones (``file_name,
    line_no, value, arrived_at``). Lines that do not parse are skipped.
    """
    record = "arrival BIGINT, file_name STRING, line_no BIGINT, ts BIGINT"
    job = ColdestWindows(order=LINE_ORDER, fields=("file_name", "line_no", "ts"), record=record)

    def parsed(batch: DataFrame) -> DataFrame:
        part = batch if "line_no" in batch.columns else numbered_lines(batch)
        return parse_lines(part).where(F.col("reason").isNull()).withColumn("arrival", F.unix_micros("arrived_at"))

    run_steps(job, lines, out_dir, parsed)
    return outputs_of(spark, job, out_dir)


def session_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per sensor closed by a one-minute gap, each given once the watermark has passed its end."""
    return run_over_readings(spark, Sessions(), tables_dir, new_work_dir(spark, "sessions"))["main"]


def reading_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its sensor's running count, hottest record so far and mean of the last four."""
    found = run_over_readings(spark, Trends(), tables_dir, new_work_dir(spark, "trends"))["main"]
    return found.withColumnRenamed("avg_last", "avg_last_4")


def run_window_report(
    spark: SparkSession, tables_dir: str, out_dir: str, records: DataFrame | None = None, partitions: list[int] | None = None
) -> dict[str, DataFrame]:
    """Windows of the topic, or of the stream ``records`` of a topic with these ``partitions``."""
    prepare(spark)
    if partitions is None:
        partitions = [row[0] for row in sensor_topic(spark, tables_dir).select("partition").distinct().collect()]
    job = WindowReport(partitions)
    run_steps(job, _topic_steps(spark, tables_dir, out_dir, records), out_dir)
    return outputs_of(spark, job, out_dir)


def topic_window_report(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """Count and mean temperature per sensor and 10-second window of the topic, published to 'sensor-windows'."""
    out = new_work_dir(spark, "window-report")
    report = run_window_report(spark, tables_dir, out)["main"]
    message = F.to_json(F.struct("window_end", "cnt", "avg_temp"))
    topic_sink.publish(report.select(*topic_sink.records(message, key=F.col("id"))), "sensor-windows", servers=servers, folder=f"{out}/topics")
    return report
