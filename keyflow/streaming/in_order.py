"""Alert streams that see a sensor's rows in event-time order, however they are delivered.

Rows wait in stored state until the clock, less a delay, has passed them. Then the alert
operators for stored tables run over them and over a row or two per sensor that stand for
what came before, so results do not depend on where micro-batches end. A row later than the
delay allows is not dropped: it is taken with the next ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.alerts import jump_alerts, rise_alerts
from keyflow.session import stored
from keyflow.streaming.stepwise import CLOCK, StepJob


class InOrderAlerts(StepJob):
    """Waits for rows to be complete up to a point of event time.

    ``order`` starts with the event time; ``clock`` and ``delay`` count in its unit.
    """

    def __init__(self, order: Sequence[str], types: str, clock: Column, delay: int, alerts: str, sensors: str):
        self.order, self.clock, self.delay = list(order), clock, delay
        self.outputs = {"alerts": alerts}
        self.state = {"clock": CLOCK, "waiting": f"id STRING, {types}, temperature DOUBLE", "sensors": sensors}

    def apply(self, rows: DataFrame, sensors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Alerts of ``rows``, alerts that further rows may still cancel, and the new ``sensors``."""
        raise NotImplementedError

    def step(self, batch, state):
        columns = state["waiting"].columns
        rows = stored(batch.select(*columns, self.clock.cast("long").alias("_clock")), "ordered-batch")
        known = rows.select(F.col("_clock").alias("highest")).unionByName(state["clock"])
        highest = known.agg(F.max("highest")).first()[0]
        passed = F.coalesce(F.col(self.order[0]) < F.lit(None if highest is None else highest - self.delay).cast("long"), F.lit(False))
        waiting = rows.select(*columns).unionByName(state["waiting"])
        alerts, _, sensors = self.apply(waiting.where(passed), state["sensors"])
        clock = batch.sparkSession.createDataFrame([] if highest is None else [(highest,)], CLOCK)
        return {"alerts": alerts}, {"clock": clock, "waiting": waiting.where(~passed), "sensors": sensors}

    def end(self, state):
        alerts, open_, _ = self.apply(state["waiting"], state["sensors"])
        return {"alerts": alerts.unionByName(open_)}


class JumpAlerts(InOrderAlerts):
    """Alerts where a temperature differs from the sensor's previous one by ``threshold`` or more."""

    def __init__(self, order: Sequence[str], types: str, carry: str, clock: Column, delay: int, threshold: float = 10.0):
        alerts = f"{carry}, id STRING, previous_temperature DOUBLE, temperature DOUBLE"
        super().__init__(order, types, clock, delay, alerts, f"id STRING, {types}, temperature DOUBLE")
        self.carry, self.threshold = [part.strip().split(" ")[0] for part in carry.split(",")], threshold

    def apply(self, rows, sensors):
        # Each sensor's last row stands before its new ones and has had its own alert.
        both = rows.where("temperature IS NOT NULL").withColumn("known", F.lit(False)).unionByName(sensors.withColumn("known", F.lit(True)))
        both = stored(both, "jump-rows")
        found = jump_alerts(both, self.threshold, order=tuple(self.order), carry=(*self.carry, "known"))
        last = both.groupBy("id").agg(F.max_by(F.struct(*[c for c in sensors.columns if c != "id"]), F.struct(*self.order)).alias("last"))
        alerts = found.where("NOT known").drop("known")
        return alerts, alerts.limit(0), last.select("id", "last.*")


class RiseAlerts(InOrderAlerts):
    """Alerts where a finite temperature rises and no fall follows within ``interval`` seconds.

    A sensor's state is its last temperature and the start of the timer still running, if any.
    """

    def __init__(self, delay: int, interval: int = 10):
        alerts, sensors = "id STRING, started_at BIGINT, fired_at BIGINT", "id STRING, ts BIGINT, temperature DOUBLE, started_at BIGINT"
        super().__init__(["ts", "seq"], "ts BIGINT, seq BIGINT", F.col("ts"), delay, alerts, sensors)
        self.interval = interval

    def apply(self, rows, sensors):
        # Two rows bring the rule to a sensor's state: a rise to its last temperature where the running timer
        # started, or a fall to it, which leaves none running.
        running = F.col("started_at").isNotNull()
        first = F.struct(F.lit(-2).cast("long").alias("seq"), F.when(running, float("-inf")).otherwise(float("inf")).alias("temperature"))
        second = F.struct(F.lit(-1).cast("long").alias("seq"), F.col("temperature"))
        before = sensors.select("id", F.coalesce("started_at", "ts").alias("ts"), F.explode(F.array(first, second)).alias("row"))
        both = stored(rows.unionByName(before.select("id", "ts", "row.*")), "rise-rows")
        usable = both.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
        last = usable.groupBy("id").agg(F.max("ts").alias("ts"), F.max_by("temperature", F.struct("ts", "seq")).alias("temperature"))
        # A timer due after the sensor's last row is still running.
        found = rise_alerts(both, self.interval).join(last.select("id", "ts"), "id")
        found = stored(found.withColumn("open", F.col("fired_at") > F.col("ts")), "rise-steps")
        alerts, open_ = [found.where(is_open).select("id", "started_at", "fired_at") for is_open in ("NOT open", "open")]
        return alerts, open_, last.join(open_.select("id", "started_at"), "id", "left")
