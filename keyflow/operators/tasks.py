"""Per-task processing: maps with setup and teardown around each task's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_with_task_resource(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object, int], pd.DataFrame],
    schema: str,
    setup: Callable[[int], object],
    teardown: Callable[[object], None],
) -> DataFrame:
    """Apply ``fn(batch, resource, task_index)`` to Arrow batches of each task.

    ``setup(task_index)`` runs once before a task's first batch and
    ``teardown(resource)`` once after its last, also when the task fails; use
    them for connections, clients or models that are expensive to create.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        resource = setup(task)
        try:
            for batch in batches:
                yield fn(batch, resource, task)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def with_processing_time(df: DataFrame, name: str = "pt") -> DataFrame:
    """Add the time of processing as a column (one value per query or micro-batch)."""
    return df.withColumn(name, F.current_timestamp())
