"""Validation and parsing of reading text: landed file lines and topic values.

A reading is ``id<d>timestamp<d>temperature``. Parsing splits on every
delimiter, trims spaces and tabs from each field and checks, in order:

* ``blank``            the line is empty or only spaces and tabs
* ``too_few_fields``   fewer than three fields
* ``empty_id``         field 1 is empty
* ``bad_timestamp``    field 2 is not an optionally signed decimal integer that fits 64 bits
* ``bad_temperature``  field 3 is not a finite decimal number (sign, point, exponent allowed)

Further fields are ignored. Everything is a column expression, so parsing runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import split_every

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
EMPTY_ID = "empty_id"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"


def drop_trailing_cr(value: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)


def parse_reading_text(df: DataFrame, text: Column, delimiter: Column | str) -> DataFrame:
    """Add ``_kf_id``, ``_kf_ts`` (long), ``_kf_temp`` (double) and ``_kf_reason`` (null when good).

    Built as successive projections so the split fields are computed once per
    row: Spark keeps a projection whose expensive outputs are used several times
    instead of inlining them into every use.
    """
    fields = split_every(text, delimiter)
    staged = df.withColumn("_kf_fields", fields).withColumn("_kf_blank", text.rlike(r"^[ \t]*\z"))
    staged = staged.select(
        "*",
        F.size("_kf_fields").alias("_kf_n"),
        *[F.trim(F.get("_kf_fields", i), F.lit(" \t")).alias(f"_kf_f{i + 1}") for i in range(3)],
    ).drop("_kf_fields")
    f2, f3 = F.col("_kf_f2"), F.col("_kf_f3")
    staged = staged.select(
        "*",
        F.when(f2.rlike(INTEGER_PATTERN), f2.try_cast("long")).alias("_kf_ts"),
        F.when(f3.rlike(DECIMAL_PATTERN), f3.try_cast("double")).alias("_kf_temp"),
    )
    temp = F.col("_kf_temp")
    finite = F.coalesce(F.abs(temp) < F.lit(float("inf")), F.lit(False))
    reason = (
        F.when(F.col("_kf_blank"), F.lit(BLANK))
        .when(F.col("_kf_n") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_kf_f1") == F.lit(""), F.lit(EMPTY_ID))
        .when(F.col("_kf_ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(~finite, F.lit(BAD_TEMPERATURE))
    )
    return staged.withColumn("_kf_reason", reason).withColumnRenamed("_kf_f1", "_kf_id").drop(
        "_kf_blank", "_kf_n", "_kf_f2", "_kf_f3"
    )


def _finish(parsed: DataFrame, reason: Column, ts_name: str) -> DataFrame:
    good = reason.isNull()
    return parsed.select(
        *[c for c in parsed.columns if not c.startswith("_kf_")],
        F.when(good, F.col("_kf_id")).alias("id"),
        F.when(good, F.col("_kf_ts")).alias(ts_name),
        F.when(good, F.col("_kf_temp")).alias("temperature"),
        reason.alias("reason"),
    )


def line_delimiter(file_name: Column) -> Column:
    """',' for files ending in .csv, one space otherwise (.txt files)."""
    return F.when(file_name.endswith(".csv"), F.lit(",")).otherwise(F.lit(" "))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse landed lines ``(file_name, line_no, value, ...)`` into readings plus a reason.

    Adds ``id``, ``ts``, ``temperature``, ``rt`` (UTC event time) and ``reason``
    (null for good lines). Nothing is dropped or deduplicated.
    """
    text = drop_trailing_cr(F.col("value"))
    parsed = parse_reading_text(lines, text, line_delimiter(F.col("file_name")))
    return _finish(parsed, F.col("_kf_reason"), "ts").withColumn("rt", F.timestamp_seconds("ts"))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per topic record (topic, partition, offset).

    A redelivery is the same record again, identical in every column, so
    ``distinct`` removes it; it groups on the columns alone and runs as a hash
    aggregate with map-side combining (keeping the first copy of binary and
    string columns would force a sort-based aggregate).
    """
    return records.distinct()


def decode_topic(records: DataFrame) -> DataFrame:
    """Decode topic values ``id,timestamp_ms,temperature`` into readings plus a reason.

    Adds ``id``, ``ts_ms``, ``temperature``, ``rt`` (millisecond UTC event time)
    and ``reason``: ``null_value``, ``invalid_utf8`` or a parse reason for bad
    records, null for good ones.
    """
    text = F.col("value").cast("string")
    parsed = parse_reading_text(records, text, ",")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.expr("is_valid_utf8(CAST(value AS STRING))"), F.lit("invalid_utf8"))
        .otherwise(F.col("_kf_reason"))
    )
    return _finish(parsed, reason, "ts_ms").withColumn("rt", F.timestamp_millis("ts_ms"))


def good_topic_readings(topic: DataFrame) -> DataFrame:
    """Deduplicated, decoded, good topic records."""
    return decode_topic(dedupe_records(topic)).where(F.col("reason").isNull())
