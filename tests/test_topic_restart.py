"""Topic and file streams stopped and restarted while records arrive; all rows are made up for the test."""

import os

from pyspark.sql import functions as F
from keyflow.session import new_work_dir
from keyflow.sources.landed import landed_rows
from keyflow.streaming import jobs

SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def records(spark, partition, first, last, hour):
    rows = spark.range(first, last).select(
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.lit("s,1790000000000,"), F.col("id").cast("string")).cast("binary").alias("value"),
        F.lit("sensor-readings").alias("topic"), F.lit(partition).alias("partition"), F.col("id").alias("offset"),
        F.make_timestamp(*[F.lit(x) for x in (2026, 11, 2, hour, 0)], F.lit(0)).alias("timestamp"), F.lit(1).alias("timestampType"),
    )
    return rows.unionAll(rows.where("offset % 10 = 0"))


def test_old_files_and_names_with_spaces(spark):
    work = new_work_dir(spark, "landing")
    folder = f"{work}/files".replace("file:", "", 1)
    os.makedirs(folder)

    def land(name, stamp):
        with open(os.path.join(folder, name), "w") as file:
            file.write("one\ntwo\n")
        os.utime(os.path.join(folder, name), (stamp, stamp))

    def ingest():
        jobs.append_to_table(landed_rows(spark, folder), f"{work}/lines", f"{work}/checkpoint")
        return {r[0] for r in spark.read.parquet(f"{work}/lines").select("file_name").collect()}

    land("new.txt", 1_790_000_000)
    assert ingest() == {"new.txt"}
    land("ten days+older 1.txt", 1_790_000_000 - 864_000)
    assert ingest() == {"new.txt", "ten days+older 1.txt"}
