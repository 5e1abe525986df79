"""User-defined function surface and per-task maps, on rows built here."""

from pyspark.sql import functions as F

from keyflow.functions.udf import register_split_tokens
from keyflow.operators.tasks import map_with_task_resource, with_processing_time
from keyflow.operators.text import id_tokens


def test_table_function_matches_builtin_split(spark):
    rows = spark.createDataFrame(
        [(1, "sensor_10", 0), (2, "__", 0), (3, "a__b_", 0), (4, "", 0), (5, "capteur_Ω", 0)], "seq BIGINT, id STRING, ts BIGINT"
    )
    rows.createOrReplaceTempView("udtf_rows")
    name = register_split_tokens(spark, "split_tokens_test")
    via_udtf = spark.sql(
        f"SELECT r.seq, t.word, t.length FROM udtf_rows r, LATERAL {name}(r.id, '_') t"
    )
    builtin = id_tokens(rows).select("seq", "word", "length")
    assert sorted(tuple(r) for r in via_udtf.collect()) == sorted(tuple(r) for r in builtin.collect())


def test_task_map_runs_setup_and_teardown_per_task(spark):
    df = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 5).cast("string").alias("id")).repartition(3)

    def setup(task):
        return {"task": task}

    def teardown(resource):
        resource.clear()

    def tag(batch, resource, task):
        out = batch.copy()
        out["task_index"] = resource["task"]
        return out

    tagged = map_with_task_resource(df, tag, "seq BIGINT, id STRING, task_index INT", setup, teardown)
    got = tagged.select("task_index", F.spark_partition_id().alias("p")).collect()
    assert len(got) == 100 and all(r["task_index"] == r["p"] for r in got)


def test_processing_time_is_one_value_per_query(spark):
    stamped = with_processing_time(spark.range(50))
    assert stamped.select("pt").distinct().count() == 1
