"""Reports that bring several tables or jobs together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import trim_blanks
from keyflow.operators import alerts, lateness, periods
from keyflow.operators.asof import latest_before
from keyflow.plans.lines import parsed_lines
from keyflow.session import new_work_dir, prepare, stored
from keyflow.sinks import files
from keyflow.sinks.archive import archive_hours, open_archive
from keyflow.sinks.stores import VersionedTable
from keyflow.sources.parsing import decode_topic, dedupe_records, good_topic_readings
from keyflow.sources.tables import readings, sensor_temp, sensor_topic, table_path

#: Seconds beyond this do not fit 64 bits as milliseconds.
_MOST_SECONDS = ((1 << 63) - 1) // 1000


def unified_readings(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Landed lines and topic records as one history in milliseconds, and what does not parse, both as written.

    History: ``id, ts_ms, temperature, line_count, record_count``, one row per distinct reading.
    Quarantine: ``source, place, value, reason``, where ``place`` is the line or record.
    """
    lines = parsed_lines(spark, tables_dir)
    fits = F.col("ts").between(-_MOST_SECONDS, _MOST_SECONDS)
    line = lines.select(
        F.lit("line").alias("source"), F.concat_ws(":", "file_name", "line_no").alias("place"), "value", "id",
        F.when(fits, F.col("ts")).alias("seconds"), "temperature",
        F.coalesce("reason", F.when(~fits, "bad_timestamp")).alias("reason"),
    ).withColumn("ts_ms", F.col("seconds") * 1000).drop("seconds")
    record = decode_topic(dedupe_records(sensor_topic(spark, tables_dir))).select(
        F.lit("record").alias("source"), F.concat_ws(":", "topic", "partition", "offset").alias("place"),
        F.col("value").cast("string").alias("value"), "id", "temperature", "reason", "ts_ms",
    )
    both = line.unionByName(record).withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("bad"))
    # Good input needs neither its text nor its place any more.
    both = both.withColumns({c: F.when(F.col("status") == "bad", F.col(c)) for c in ("value", "place")})
    files.write_table(both, f"{out_dir}/input", partition_by=["status"])
    good, bad = [files.read_part(both, f"{out_dir}/input", "status", part) for part in ("good", "bad")]
    history = good.groupBy("id", "ts_ms", "temperature").agg(
        F.count_if(F.col("source") == "line").alias("line_count"), F.count_if(F.col("source") == "record").alias("record_count")
    )
    files.write_table(history, f"{out_dir}/history")
    return spark.read.schema(history.schema).parquet(f"{out_dir}/history"), bad.select("source", "place", "value", "reason")


def unified_reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading with the number of landed lines and of topic records that hold it."""
    prepare(spark)
    return unified_readings(spark, tables_dir, new_work_dir(spark, "history"))[0]


def sensor_health(rows: DataFrame) -> DataFrame:
    """Per sensor: readings, unusable, resent and too late ones, jump and rise alerts, first and last event time.

    The counts come from several jobs. They are added up in one aggregate, so a sensor without an
    alert keeps its row. Of equal readings all but the first are resent.
    """
    unusable = F.col("temperature").isNull() | F.isnan("temperature")
    distinct = rows.groupBy("id", "ts", "temperature").agg(F.count("*").alias("n"))
    zero = F.lit(0).cast("long")

    def part(table: DataFrame, **counts: Column) -> DataFrame:
        names = ["cnt", "unusable", "resends", "too_late", "jumps", "rises"]
        return table.select("id", *[counts.get(name, zero).cast("long").alias(name) for name in names], counts.get("ts", F.lit(None)).cast("long").alias("ts"))

    one = F.lit(1)
    parts = part(distinct, cnt=F.col("n"), unusable=F.when(unusable, F.col("n")).otherwise(0), resends=F.col("n") - 1, ts=F.col("ts"))
    parts = parts.unionByName(part(lateness.too_late_rows(rows.select("seq", "id", "ts")), too_late=one))
    parts = parts.unionByName(part(alerts.jump_alerts(rows), jumps=one)).unionByName(part(alerts.rise_alerts(rows), rises=one))
    sums = [F.sum(name).alias(name) for name in parts.columns if name not in ("id", "ts")]
    return parts.groupBy("id").agg(*sums, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def sensor_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each sensor sent, how much of it was unusable, resent or too late, and how often it raised alerts."""
    prepare(spark)
    return sensor_health(readings(spark, tables_dir))


def copy_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """The rows of ``target`` that an upsert of ``source`` by ``id`` changes: ``id, change, old_temp, new_temp``.

    Of several source rows with one id the highest temperature counts (NaN above numbers, null
    below). Null and NaN are equal to themselves.
    """
    new = source.groupBy("id").agg(F.max("temp").alias("new_temp"))
    old = target.select("id", F.col("temp").alias("old_temp"), F.lit(True).alias("known"))
    both = new.join(old, "id", "left").where("known IS NULL OR NOT (old_temp <=> new_temp)")
    change = F.when(F.col("known"), "update").otherwise("insert")
    return both.select("id", change.alias("change"), "old_temp", "new_temp")


def sensor_temp_copy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy ``sensor_temp`` into the table of an earlier copy and list the rows that changed.

    The list is written first, and the target takes exactly the rows on it.
    """
    prepare(spark)
    out = new_work_dir(spark, "temp-copy")
    target = VersionedTable(f"{out}/target", "id")
    target.merge(spark.read.parquet(table_path(tables_dir, "sensor_temp_copy")).select("id", "temp"))
    changes = copy_changes(sensor_temp(spark, tables_dir), target.read(spark, "id STRING, temp DOUBLE"))
    files.write_table(changes, f"{out}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{out}/changes")
    target.merge(changes.select("id", F.col("new_temp").alias("temp")))
    return changes


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump and rise alerts of a sensor at most a minute apart, reported as one incident."""
    prepare(spark)
    rows = readings(spark, tables_dir)
    return periods.incidents(alerts.jump_alerts(rows, carry=("seq", "ts")), alerts.rise_alerts(rows))


def inventory(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per sensor of any source, with its rows in each; every source has a column ``id``.

    Ids that differ only in letter case or in spaces and tabs around them name one sensor;
    ``spellings`` lists them as found.
    """
    ids = None
    for name, rows in sources.items():
        part = rows.select("id", *[F.lit(int(name == other)).cast("long").alias(other) for other in sources])
        ids = part if ids is None else ids.unionByName(part)
    sums = [F.sum(name).alias(name) for name in sources]
    by_id = ids.groupBy("id").agg(*sums)
    return by_id.groupBy(F.lower(trim_blanks("id")).alias("sensor")).agg(F.sort_array(F.collect_list("id")).alias("spellings"), *sums)


def sensor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensors of the readings, landed files, topic and database table side by side."""
    prepare(spark)
    return inventory({
        "readings": readings(spark, tables_dir),
        "file_lines": parsed_lines(spark, tables_dir).where(F.col("reason").isNull()),
        "topic_records": good_topic_readings(sensor_topic(spark, tables_dir)),
        "stored_rows": sensor_temp(spark, tables_dir),
    })


def readings_in_force(records: DataFrame, rows: DataFrame) -> DataFrame:
    """Every decoded topic record with its sensor's latest usable reading at or before it, of any age."""
    usable = rows.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    # A reading's second counts from its first millisecond on; division rounds towards zero.
    second = F.expr("ts_ms div 1000 - if(ts_ms % 1000 < 0, 1, 0)")
    asks = records.select("topic", "partition", "offset", "id", "ts_ms", "temperature", second.alias("second"))
    found = latest_before(asks, usable, "id", "second", ["ts", "seq"], ["seq", "ts", "temperature"])
    match = [F.col(f"match.{c}").alias(f"ref_{c}") for c in ("seq", "ts", "temperature")]
    return found.select(*asks.columns[:-1], *match, (F.col("temperature") - F.col("match.temperature")).alias("diff"))


def topic_asof_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every topic record with the stored reading in force at its time."""
    prepare(spark)
    records = good_topic_readings(sensor_topic(spark, tables_dir)).select("topic", "partition", "offset", "id", "ts_ms", "temperature")
    # Stored, as the search reads them several times and redeliveries take a shuffle to find.
    return readings_in_force(stored(records, "topic-readings"), readings(spark, tables_dir))


def correct_windows(rows: DataFrame, out_dir: str) -> tuple[DataFrame, VersionedTable]:
    """Publish the coldest record of every window, then correct the table by the records that came too late.

    Returns the corrections and the corrected table ``id, window_start, seq, ts, temperature``.
    """
    both = stored(lateness.window_corrections(rows), "windows")
    table = VersionedTable(f"{out_dir}/published", ["id", "window_start"])
    table.merge(both.where(F.col("published").isNotNull()).select("id", "window_start", "published.seq", "published.ts", "published.temperature"))
    changed = both.where(~F.col("published.seq").eqNullSafe(F.col("right.seq"))).select(
        "id", "window_start", F.col("published.seq").alias("published_seq"), F.col("published.temperature").alias("published_temperature"),
        "right.seq", "right.ts", "right.temperature",
    )
    table.merge(changed.select("id", "window_start", "seq", "ts", "temperature"))
    return changed, table


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows whose published coldest reading was wrong, with the right one."""
    prepare(spark)
    return correct_windows(readings(spark, tables_dir), new_work_dir(spark, "window-corrections"))[0]


def hourly_csv_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all readings as CSV files by hour and read the archive back."""
    prepare(spark)
    root = new_work_dir(spark, "csv-archive")
    archive_hours(readings(spark, tables_dir), root)
    return open_archive(spark, root, "reading_archive")
