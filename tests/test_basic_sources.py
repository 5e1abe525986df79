"""CSV tables, text files and partitioning invariants, on rows built here."""

import os
import tempfile

from pyspark.sql import functions as F

from keyflow.operators.partitioning import by_key
from keyflow.sources.basic import csv_table, text_file


def test_csv_table_view(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-test-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("attic,1790000013,18.25\nyard_9,1790000016,9.5\n")
    df = csv_table(spark, folder, "id STRING, timestamp BIGINT, temp DOUBLE", view="sensor_csv")
    assert df.count() == 2
    assert spark.sql("SELECT temp FROM sensor_csv WHERE id = 'yard_9'").first()[0] == 9.5


def test_text_file_lines_numbered(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-test-")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("hello world\n\nhello  spark\n")
    got = [(r["line_no"], r["value"]) for r in text_file(spark, folder).orderBy("line_no").collect()]
    assert got == [(1, "hello world"), (2, ""), (3, "hello  spark")]


def test_partitioning_keeps_rows_and_places_keys(spark):
    df = spark.range(200).select((F.col("id") % 7).cast("string").alias("k"), "id")
    keyed = by_key(df, "k", partitions=4).select("k", F.spark_partition_id().alias("p"))
    assert keyed.count() == 200
    assert keyed.groupBy("k").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
