"""How often records are split while they are decoded; all records are made up for the test."""

from pyspark.sql import functions as F

from keyflow.sources.parsing import decode_topic


def test_good_records_are_found_without_trimming_every_field(spark):
    """The filter for good records holds the decoding several times over, so that has to be cheap."""
    texts = [
        (1, " a ,\t1 , 2.5 , more"), (2, "a,1,2,"), (3, None), (4, ""), (5, " \t"), (6, "a,1"), (7, " ,1,2"), (8, "a,1.5,2"),
        (9, "a,99999999999999999999,2"), (10, "a,1,1e999"), (11, "a,1,NaN"), (12, "a,1,-1e999"), (13, "a,1,"), (14, "a,-1,-.5e1"),
    ]
    rows = spark.createDataFrame(texts, "n INT, text STRING").select("n", F.col("text").cast("binary").alias("value"))
    decoded = decode_topic(rows)
    good = decoded.where("reason IS NULL").select("n", "id", "ts_ms", "temperature")
    assert "lambda" not in good._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, good.collect())) == [(1, "a", 1, 2.5), (2, "a", 1, 2.0), (14, "a", -1, -5.0)]
    reasons = {r["n"]: r["reason"] for r in decoded.where("reason IS NOT NULL").collect()}
    assert reasons == {
        3: "null_value", 4: "blank", 5: "blank", 6: "too_few_fields", 7: "empty_id", 8: "bad_timestamp", 9: "bad_timestamp",
        **dict.fromkeys([10, 11, 12, 13], "bad_temperature"),
    }
