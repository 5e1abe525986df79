"""Event-time streams whose watermark advances with every record.

Spark's own watermark moves once per micro-batch, so which rows count as late, and which
windows fire when, depends on where batches end. The jobs here mark every record with the
watermark in force just before it, from the highest event time of all earlier records, and
carry that time from batch to batch. Results are therefore the same for any batch cuts and
restarts, and equal those of the whole table.

A job is a :class:`StepJob`: DataFrame operations that take a micro-batch and the state that
the last one left (open windows, open sessions) and return outputs and the new state. Both
are stored per batch. A replayed batch starts from the same state and replaces what its first
attempt wrote. State holds what is still open only, and large sensors are split like in any
other query; nothing is gathered per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.lateness import with_watermark_before
from keyflow.session import prepare, remove_made, scratch_tables, stored
from keyflow.streaming import jobs

CLOCK = "highest BIGINT"


class StepJob:
    """One step per micro-batch. ``outputs`` and ``state`` name tables and their schemas."""

    outputs: dict[str, str]
    state: dict[str, str]

    def step(self, batch: DataFrame, state: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        """Outputs and new state of a micro-batch."""
        raise NotImplementedError

    def end(self, state: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """What the end of the input adds to the outputs, given the last state."""
        return {}


def with_clock(
    batch: DataFrame, clock: DataFrame, event_ms: Column, order: Iterable[str], delay_ms: int
) -> tuple[DataFrame, int | None, DataFrame]:
    """The batch, stored, with the watermark ``_wm`` before each record; the watermark after the last one; the new clock."""
    row = clock.first()
    before = row["highest"] if row else None
    marked = with_watermark_before(batch, delay_ms, "_wm", event_ms, list(order))
    if before is not None:
        marked = marked.withColumn("_wm", F.greatest("_wm", F.lit(before - delay_ms)))
    marked = stored(marked, "marked-batch")
    newest = marked.agg(F.max(event_ms)).first()[0]
    highest = max((t for t in (before, newest) if t is not None), default=None)
    after = None if highest is None else highest - delay_ms
    return marked, after, clock.sparkSession.createDataFrame([] if highest is None else [(highest,)], CLOCK)


def _table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)


def committed_batch(spark: SparkSession, out_dir: str) -> int:
    """The last committed micro-batch, or -1."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/checkpoint/commits")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name) for name in names if name.isdigit()), default=-1)


def state_after(spark: SparkSession, job: StepJob, out_dir: str, batch_id: int) -> dict[str, DataFrame]:
    return {name: _table(spark, f"{out_dir}/state/{name}/batch={batch_id}", schema) for name, schema in job.state.items()}


def run_steps(
    job: StepJob, streams: Iterable[DataFrame], out_dir: str, prepared: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Work off ``streams`` one after the other, each to its end; run again with ``out_dir`` to go on after a stop.

    ``prepared`` turns each micro-batch into the rows that the job takes, where a stream cannot.
    """
    kept: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch_tables():
            rows = prepared(batch) if prepared else batch
            outputs, state = job.step(rows, state_after(spark, job, out_dir, batch_id - 1))
            # Only a replay of this same batch finds the folders; it replaces what that attempt wrote.
            for name, table in outputs.items():
                table.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
            for name, table in state.items():
                table.write.mode("overwrite").parquet(f"{out_dir}/state/{name}/batch={batch_id}")
        kept.append(batch_id)
        # A replay needs the state before the current batch, and no older one.
        for old in [b for b in kept if b < batch_id - 1]:
            kept.remove(old)
            for name in job.state:
                remove_made(f"{out_dir}/state/{name}/batch={old}")

    started = False
    for stream in streams:
        if not started:
            prepare(stream.sparkSession)
            for name, schema in (job.state | {f"../{name}": schema for name, schema in job.outputs.items()}).items():
                stream.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(f"{out_dir}/state/{name}/batch=-1")
            started = True
        jobs.for_each_batch(stream, write, f"{out_dir}/checkpoint")


def outputs_of(spark: SparkSession, job: StepJob, out_dir: str, ended: bool = True) -> dict[str, DataFrame]:
    """The outputs so far; with ``ended`` also what the end of the input adds, leaving the state as it is."""
    found = {name: _table(spark, f"{out_dir}/{name}", schema).drop("batch") for name, schema in job.outputs.items()}
    if ended:
        for name, table in job.end(state_after(spark, job, out_dir, committed_batch(spark, out_dir))).items():
            found[name] = found[name].unionByName(table)
    return found
