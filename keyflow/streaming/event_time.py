"""Windows, sessions and trends per sensor as step jobs (see :mod:`keyflow.streaming.stepwise`)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.lateness import LATE, ON_TIME, TOO_LATE, lateness_class
from keyflow.operators.ordered import Running, running_aggregates, with_order_buckets, with_recent_rows
from keyflow.operators.running import has_value
from keyflow.session import ship_package, stored
from keyflow.streaming.stepwise import CLOCK, StepJob, with_clock


class ColdestWindows(StepJob):
    """Coldest record per sensor and event-time window, with allowed lateness.

    A window fires once when the watermark reaches its last millisecond, and again for every
    late record, itself included. Later records go to the output ``late``. Records without a
    number as temperature only advance the watermark. ``order`` is the arrival order (its first
    column a number), which also breaks ties; ``record`` is the DDL of the record's columns
    besides ``id`` and ``temperature``, and ``fields`` are those of the coldest one to report.
    """

    def __init__(
        self, event_ms: Column | None = None, order: Sequence[str] = ("seq",), fields: Sequence[str] = ("seq", "ts"),
        record: str = "seq BIGINT, ts BIGINT", size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000,
    ):
        self.event_ms = event_ms if event_ms is not None else F.col("ts") * 1000
        self.order, self.fields, self.size_ms = list(order), list(fields), size * 1000
        self.delay_ms, self.lateness_ms = delay_ms, lateness_ms
        types = dict(part.strip().split(" ") for part in record.split(","))
        self.columns = [*self.order, *[c for c in types if c not in self.order]]
        coldest = ", ".join(f"{c}: {types[c]}" for c in self.columns)
        self.outputs = {
            "main": "id STRING, window_start TIMESTAMP, emit_no INT, "
            + ", ".join(f"min_{f} {types[f]}" for f in self.fields) + ", min_temperature DOUBLE",
            "late": f"id STRING, {record}, temperature DOUBLE",
        }
        self.state = {
            "clock": CLOCK,
            "windows": f"id STRING, start_ms BIGINT, n_fired INT, coldest STRUCT<temperature: DOUBLE, {coldest}>",
        }

    def _firing(self, emit_no: Column) -> list[Column]:
        return [
            F.col("id"), F.timestamp_millis("start_ms").alias("window_start"), emit_no.cast("int").alias("emit_no"),
            *[F.col(f"coldest.{f}").alias(f"min_{f}") for f in self.fields],
            F.col("coldest.temperature").alias("min_temperature"),
        ]

    def step(self, batch, state):
        marked, after, clock = with_clock(
            batch.select("id", *self.columns, "temperature"), state["clock"], self.event_ms, self.order, self.delay_ms
        )
        start = self.event_ms - F.pmod(self.event_ms, F.lit(self.size_ms))
        marked = marked.withColumn("start_ms", start)
        marked = marked.withColumn("class", lateness_class(F.col("_wm"), F.col("start_ms") + self.size_ms - 1, self.lateness_ms))
        late = marked.where(F.col("class") == TOO_LATE).select("id", *self.columns, "temperature")

        # What a window holds so far stands before its new records on time, and these before late ones.
        rank = F.when(F.col("class") == ON_TIME, 1).otherwise(2)
        new = marked.where(has_value() & (F.col("class") != TOO_LATE)).select(
            "id", "start_ms", F.lit(0).alias("n_fired"), F.struct("temperature", *self.columns).alias("coldest"), rank.alias("rank")
        )
        rows = new.unionByName(state["windows"].withColumn("rank", F.lit(0)))
        window = Window.partitionBy("id", "start_ms")
        in_turn = window.orderBy("rank", *[f"coldest.{c}" for c in self.order]).rowsBetween(Window.unboundedPreceding, 0)
        found = rows.select(
            "id", "start_ms", "rank", F.min("coldest").over(in_turn).alias("coldest"), F.max("n_fired").over(window).alias("fired"),
            F.count_if(F.col("rank") < 2).over(window).alias("n_first"), F.count("*").over(in_turn).alias("at"),
            F.count("*").over(window).alias("n"),
        )
        closed = F.col("start_ms") + self.size_ms - 1 <= F.lit(after).cast("long")
        first = (F.col("fired") == 0) & (F.col("n_first") > 0) & F.coalesce(closed, F.lit(False))
        found = stored(found.withColumn("first", first), "window-steps")
        so_far = F.col("fired") + F.col("first").cast("int") + F.greatest(F.col("at") - F.col("n_first"), F.lit(0))
        firings = found.where("rank = 2 OR (first AND at = n_first)").select(*self._firing(so_far))
        open_ = F.col("start_ms") + self.size_ms - 1 + self.lateness_ms > F.coalesce(F.lit(after).cast("long"), F.lit(-(1 << 62)))
        held = found.where((F.col("at") == F.col("n")) & open_).select("id", "start_ms", so_far.cast("int").alias("n_fired"), "coldest")
        return {"main": firings, "late": late}, {"clock": clock, "windows": held}

    def end(self, state):
        return {"main": state["windows"].where("n_fired = 0").select(*self._firing(F.lit(1)))}


def merge_sessions(gap: int, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Work off events sorted by sensor and arrival; gives each sensor's sessions and the events that were late.

    Only the open sessions of one sensor are held at a time. Sessions left open by earlier batches come
    as events of their own length, before the sensor's new ones.
    """
    sensor, open_, rows = None, [], []
    columns = ["id", "seq", "first_ts", "last_ts", "_wm", "cnt", "n_valid", "total"]

    def found() -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["id", "late_seq", "first_ts", "last_ts", "cnt", "n_valid", "total"])
        return out.astype({"late_seq": "Int64"})

    for batch in batches:
        for id_, seq, first, last, wm, *counts in zip(*[batch[c].tolist() for c in columns]):
            if id_ != sensor:
                rows += [(sensor, None, *s) for s in open_]
                sensor, open_ = id_, []
            if len(open_) == 1 and open_[0][0] - gap <= last and first <= open_[0][1] + gap and (open_[0][1] + gap) * 1000 > wm:
                # By far the most events go on with the one session of their sensor.
                s = open_[0]
                open_ = [[min(s[0], first), max(s[1], last), s[2] + counts[0], s[3] + counts[1], s[4] + counts[2]]]
                continue
            rows += [(id_, None, *s) for s in open_ if (s[1] + gap) * 1000 <= wm]
            open_ = [s for s in open_ if (s[1] + gap) * 1000 > wm]
            near = [s for s in open_ if s[0] - gap <= last and first <= s[1] + gap]
            if not near and (last + gap) * 1000 <= wm:
                rows.append((id_, seq, 0, 0, 0, 0, 0))
                continue
            all_ = [*near, [first, last, *counts]]
            merged = [min(s[0] for s in all_), max(s[1] for s in all_), *[sum(s[i] for s in all_) for i in (2, 3, 4)]]
            open_ = [s for s in open_ if s not in near] + [merged]
        if len(rows) > 10_000:
            yield found()
            rows = []
    rows += [(sensor, None, *s) for s in open_]
    # An empty frame would lose its column types, so none is yielded.
    if rows:
        yield found()


class Sessions(StepJob):
    """Event-time sessions per sensor, each given once, when the watermark reaches its end.

    A reading joins every open session that it comes within ``gap`` seconds of, which merges them,
    and opens one if there is none. If even that one would have ended already, the reading is late.
    """

    FOLDED = "id STRING, late_seq BIGINT, first_ts BIGINT, last_ts BIGINT, cnt BIGINT, n_valid BIGINT, total BIGINT"

    def __init__(self, gap: int = 60, delay_ms: int = 2000):
        self.gap, self.delay_ms = gap, delay_ms
        self.outputs = {
            "main": "id STRING, session_start TIMESTAMP, session_end TIMESTAMP, cnt BIGINT, int_sum BIGINT",
            "late": "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE",
        }
        self.state = {"clock": CLOCK, "sessions": "id STRING, first_ts BIGINT, last_ts BIGINT, cnt BIGINT, n_valid BIGINT, total BIGINT"}

    def _report(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "id", F.timestamp_seconds("first_ts").alias("session_start"),
            F.timestamp_seconds(F.col("last_ts") + self.gap).alias("session_end"), "cnt",
            F.when(F.col("n_valid") > 0, F.col("total")).alias("int_sum"),
        )

    def step(self, batch, state):
        marked, after, clock = with_clock(batch.select("seq", "id", "ts", "temperature"), state["clock"], F.col("ts") * 1000, ["seq"], self.delay_ms)
        # While the watermark stands still no session closes, so a sensor's readings of one event time that are not
        # late share a session: they are merged before any of them reaches Python. Late ones are taken one by one.
        marked = marked.withColumn("_wm", F.coalesce("_wm", F.lit(-(1 << 62))))
        alone = F.when((F.col("ts") + self.gap) * 1000 <= F.col("_wm"), F.col("seq"))
        valid = has_value()
        events = marked.groupBy("id", "_wm", "ts", alone.alias("alone")).agg(
            F.min("seq").alias("seq"), F.count("*").alias("cnt"), F.count_if(valid).alias("n_valid"),
            F.coalesce(F.sum(F.when(valid, F.col("temperature").cast("long"))), F.lit(0)).alias("total"),
        )
        ship_package()

        gap = self.gap

        def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return merge_sessions(gap, batches)

        held = state["sessions"].select(
            "id", F.lit(0).alias("turn"), F.lit(0).cast("long").alias("seq"), "first_ts", "last_ts",
            F.lit(-(1 << 62)).alias("_wm"), "cnt", "n_valid", "total",
        )
        new = events.select(
            "id", F.lit(1).alias("turn"), "seq", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "_wm", "cnt", "n_valid", "total"
        )
        in_turn = new.unionByName(held).repartition("id").sortWithinPartitions("id", "turn", "seq")
        folded = in_turn.mapInPandas(merge, self.FOLDED)
        folded = stored(folded, "session-steps")
        late = marked.join(folded.where("late_seq IS NOT NULL").select(F.col("late_seq").alias("seq")), "seq", "left_semi")
        sessions = folded.where("late_seq IS NULL").drop("late_seq")
        closed = F.coalesce((F.col("last_ts") + self.gap) * 1000 <= F.lit(after).cast("long"), F.lit(False))
        outputs = {"main": self._report(sessions.where(closed)), "late": late.select("seq", "id", "ts", "temperature")}
        return outputs, {"clock": clock, "sessions": sessions.where(~closed)}

    def end(self, state):
        return {"main": self._report(state["sessions"])}


class Trends(StepJob):
    """Every reading with its sensor's running count, hottest record so far and mean of the last readings.

    Readings without a number as temperature are skipped.
    """

    def __init__(self, length: int = 4):
        self.length = length
        self.outputs = {
            "main": "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, n BIGINT, max_seq BIGINT, max_ts BIGINT, "
            "max_temperature DOUBLE, avg_last DOUBLE"
        }
        # The first of equal temperatures wins, so the order number is kept negated.
        self.state = {"sensors": "id STRING, n BIGINT, hottest STRUCT<temperature: DOUBLE, earlier: BIGINT, ts: BIGINT>, recent ARRAY<DOUBLE>"}

    def step(self, batch, state):
        # The two scans below run in the same order and share one bucketing of large sensors.
        rows = with_order_buckets(stored(batch.where(has_value()).select("seq", "id", "ts", "temperature"), "trend-batch"), "seq", ["id"])
        hottest = Running("hottest", "max", F.struct("temperature", (-F.col("seq")).alias("earlier"), "ts"))
        running = running_aggregates(rows, ["id"], ["seq"], [hottest])
        listed = with_recent_rows(running, ["id"], ["seq"], self.length, ["temperature"], name="recent", rn="n")
        before = state["sensors"].select(
            F.col("id").alias("of"), F.col("n").alias("n_before"), F.col("hottest").alias("hottest_before"), F.col("recent").alias("recent_before")
        )
        joined = listed.join(before, F.col("id") == F.col("of"), "left")
        values = F.concat(F.coalesce("recent_before", F.array().cast("array<double>")), F.col("recent.temperature"))
        found = joined.select(
            "seq", "id", "ts", "temperature", (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("n"),
            F.greatest("hottest", "hottest_before").alias("hottest"),
            F.slice(values, F.greatest(F.size(values) - self.length + 1, F.lit(1)), F.lit(self.length)).alias("recent"),
        )
        found = stored(found, "trend-steps")
        newest = found.groupBy("id").agg(F.max_by(F.struct("n", "hottest", "recent"), "n").alias("last")).select("id", "last.*")
        quiet = state["sensors"].join(newest, "id", "left_anti")
        mean = F.aggregate("recent", F.lit(0.0), lambda total, t: total + t) / F.size("recent")
        trends = found.select(
            "seq", "id", "ts", "temperature", "n", (-F.col("hottest.earlier")).alias("max_seq"), F.col("hottest.ts").alias("max_ts"),
            F.col("hottest.temperature").alias("max_temperature"), mean.alias("avg_last"),
        )
        return {"main": trends}, {"sensors": newest.unionByName(quiet)}


class WindowReport(StepJob):
    """Count and mean temperature per sensor and event-time window of a topic, by SQL over a view of its records.

    Batches take partitions to different points, so good records wait until every partition in
    ``partitions`` has been read beyond their broker time. Only then are they taken, in arrival
    order (broker time, partition, offset). Records behind their window's end go to ``late``.
    """

    VIEW = "topic_readings"
    #: Over the view of records in time and the windows still open.
    SQL = """
        SELECT id, end_ms, sum(cnt) AS cnt, sum(total) AS total
        FROM (
            SELECT id, ts_ms - pmod(ts_ms, {size}) + {size} AS end_ms, 1 AS cnt, temperature AS total
            FROM topic_readings WHERE in_time
            UNION ALL
            SELECT id, end_ms, cnt, total FROM open_windows
        )
        GROUP BY id, end_ms
    """

    def __init__(self, partitions: Sequence[int], size: int = 10, delay_ms: int = 2000):
        self.partitions, self.size_ms, self.delay_ms = list(partitions), size * 1000, delay_ms
        record = "partition INT, offset BIGINT, broker_time TIMESTAMP, id STRING, ts_ms BIGINT, temperature DOUBLE"
        self.outputs = {"main": "id STRING, window_end TIMESTAMP, cnt BIGINT, avg_temp DOUBLE", "late": record}
        self.state = {
            "clock": CLOCK, "waiting": record, "read": "partition INT, upto TIMESTAMP",
            "windows": "id STRING, end_ms BIGINT, cnt BIGINT, total DOUBLE",
        }

    def _report(self, windows: DataFrame) -> DataFrame:
        return windows.select("id", F.timestamp_millis("end_ms").alias("window_end"), "cnt", (F.col("total") / F.col("cnt")).alias("avg_temp"))

    def _close(self, ready: DataFrame, state: dict[str, DataFrame]):
        """The late records, all windows with those of ``ready``, the watermark after it and the clock."""
        arrival = F.unix_micros("broker_time")
        marked, after, clock = with_clock(
            ready.withColumn("arrival", arrival), state["clock"], F.col("ts_ms"), ["arrival", "partition", "offset"], self.delay_ms
        )
        end = F.col("ts_ms") - F.pmod("ts_ms", F.lit(self.size_ms)) + self.size_ms
        marked = marked.withColumn("in_time", F.coalesce(F.col("_wm") < end - 1, F.lit(True)))
        marked.createOrReplaceTempView(self.VIEW)
        state["windows"].createOrReplaceTempView("open_windows")
        windows = stored(ready.sparkSession.sql(self.SQL.format(size=self.size_ms)), "report-windows")
        return marked.where("NOT in_time").select(*ready.columns), windows, after, clock

    def step(self, batch, state):
        from keyflow.sources.parsing import decode_topic

        decoded = decode_topic(batch).withColumnRenamed("timestamp", "broker_time")
        columns = state["waiting"].columns
        rows = stored(decoded.select(*columns, F.col("reason").isNull().alias("good")), "topic-batch")
        seen = rows.select("partition", F.col("broker_time").alias("upto")).unionByName(state["read"])
        read = stored(seen.groupBy("partition").agg(F.max("upto").alias("upto")), "topic-read")
        # One row per partition of the topic.
        reached = {row["partition"]: row["upto"] for row in read.collect()}
        complete = all(p in reached for p in self.partitions)
        passed = F.col("broker_time") < F.lit(min(reached.values())) if complete and reached else F.lit(False)
        rows = rows.where("good").select(*columns).unionByName(state["waiting"])
        late, windows, after, clock = self._close(rows.where(passed), state)
        closed = F.coalesce(F.col("end_ms") - 1 <= F.lit(after).cast("long"), F.lit(False))
        outputs = {"main": self._report(windows.where(closed)), "late": late}
        return outputs, {"clock": clock, "waiting": rows.where(~passed), "read": read, "windows": windows.where(~closed)}

    def end(self, state):
        late, windows, _, _ = self._close(state["waiting"], state)
        return {"main": self._report(windows), "late": late}
