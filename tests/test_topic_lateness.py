"""The topic's coldest readings per window and its late records share their work; all records are made up for the test."""

from pyspark.sql import functions as F

from keyflow.plans import connectors, topic
from keyflow.session import new_work_dir

RECORDS = [  # text, key, partition, offset, second of arrival
    ("a,1000000,5", "a", 0, 1, 1), ("a,2000000,7", None, 1, 1, 2), ("a,1001000,1", "a", 0, 2, 3), ("a,1000000,5", "a", 0, 1, 1),
    ("hot", "a", 0, 3, 4), (None, None, 1, 2, 5), ("a,1999000,3", "a", 0, 4, 6), ("a,1999000,3", "a", 0, 4, 6),
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_decoded_and_classified_once(spark):
    """Redelivered records count once; neither output removes them or works out the watermark again."""
    work = new_work_dir(spark, "lateness")
    rows = spark.createDataFrame(RECORDS, "text STRING, key STRING, partition INT, offset BIGINT, second INT")
    rows.select(
        F.col("key").cast("binary").alias("key"), F.col("text").cast("binary").alias("value"), F.lit("sensor-readings").alias("topic"),
        "partition", "offset", F.timestamp_seconds("second").alias("timestamp"), F.lit(1).alias("timestampType"),
    ).write.parquet(f"{work}/sensor_topic.parquet")
    firings, late = topic.topic_min_window(spark, work)
    assert plan_of(late).count("Exchange") == 0
    assert plan_of(firings).count("Exchange") == 1
    main, side = connectors.run_topic_min_windows(spark, work)
    found = main.select("id", F.unix_seconds("window_start"), "emit_no", "min_partition", "min_offset", "min_temperature")
    assert sorted(map(tuple, found.collect())) == [("a", 990, 1, 0, 1, 5.0), ("a", 1995, 1, 0, 4, 3.0)]
    assert [tuple(r) for r in side.select("partition", "offset", "id", "ts_ms", "temperature").collect()] == [(0, 2, "a", 1001000, 1.0)]
