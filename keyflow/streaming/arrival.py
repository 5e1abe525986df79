"""Running counts and jump alerts in order of arrival, as step jobs (see :mod:`keyflow.streaming.stepwise`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from keyflow.operators.ordered import Running, running_aggregates
from keyflow.streaming.in_order import JumpAlerts
from keyflow.streaming.stepwise import StepJob


class RunningCounts(StepJob):
    """Number the rows of each key 1, 2, 3, ... in ``order``, going on from batch to batch.

    ``record`` is the DDL of the columns to report. Only the keys' counts are kept; a key that
    holds most of a batch is split like in any other ordered scan. Null is a key like any other.
    """

    def __init__(self, record: str, keys: Sequence[str], order: Sequence[str], name: str = "n"):
        types = dict(part.strip().split(" ") for part in record.split(","))
        self.columns, self.keys, self.order, self.name = list(types), list(keys), list(order), name
        self.outputs = {"counts": f"{record}, {name} BIGINT"}
        self.state = {"totals": ", ".join(f"{key} {types[key]}" for key in keys) + ", seen BIGINT"}

    def step(self, batch, state):
        # A key's count so far is a row without a place, which stands before all rows of the batch. No
        # table of all keys has to reach every task for it.
        rows = batch.withColumns({"seen": F.lit(1).cast("long"), "_arrived": F.lit(True)})
        rows = rows.unionByName(state["totals"], allowMissingColumns=True)
        order = [self.order[0], "_arrived", *self.order[1:]]
        counted = running_aggregates(rows, self.keys, order, [Running("_count", "sum", F.col("seen"))])
        found = counted.where("_arrived").select(*self.columns, F.col("_count").alias(self.name))
        seen = batch.select(*self.keys, F.lit(1).cast("long").alias("seen")).unionByName(state["totals"])
        return {"counts": found}, {"totals": seen.groupBy(*self.keys).agg(F.sum("seen").alias("seen"))}


class ArrivalJumps(JumpAlerts):
    """Jump alerts in order of arrival: no row waits for others.

    ``order`` is one number that orders the rows of a batch; batches follow one another.
    """

    def __init__(self, order: str, types: str, carry: str, threshold: float = 10.0):
        super().__init__([order], types, carry, F.lit(0), 0, threshold)
        self.state = {"sensors": self.state["sensors"]}

    def step(self, batch, state):
        alerts, _, sensors = self.apply(batch.select(*state["sensors"].columns), state["sensors"])
        # Without a number, a sensor's last row stands before all rows of the next batch.
        return {"alerts": alerts}, {"sensors": sensors.withColumn(self.order[0], F.lit(None).cast("long"))}

    def end(self, state):
        return {}
