"""User-defined functions callable from DataFrames and from SQL.

* ``register_id_hash`` registers the 32-bit string hash times a factor as a SQL
  function whose body is a Spark expression, so it runs JVM-side.
* ``sensor_avg`` is a user-defined aggregate over a (sum, count) accumulator.
  Python aggregates cannot merge partial results, so the accumulate step is a
  built-in partial aggregate over (key, salt), which combines map-side, and the
  Python aggregate only merges at most ``salts`` accumulators per key. A sensor
  with a third of all rows therefore never reaches one Python call whole.
* ``split_tokens`` is a Python table function emitting (word, length) per token,
  for callers who want the table-function form; the built-in ``posexplode`` form
  in :mod:`keyflow.operators.text` is the fast path.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.text import java_hash_times_sql

ACCUMULATOR_SALTS = 64


def register_id_hash(spark: SparkSession, name: str = "id_hash", factor: int = 23) -> str:
    """Register ``name(s STRING) -> INT``: hashCode(s) * factor with 32-bit wraparound."""
    body = java_hash_times_sql("s", str(int(factor)))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {body}")
    return name


@F.pandas_udf(T.DoubleType())
def merge_mean(sums: pd.Series, counts: pd.Series) -> float:
    """Merge (sum, count) accumulators and return the mean; null when there were no values.

    A NaN result would reach Spark as null through Arrow, so callers apply the
    NaN rule (any NaN input gives NaN) JVM-side, from the accumulated NaN count.
    """
    n = counts.sum()
    if n == 0:
        return None
    return float(sums.sum()) / float(n)


def mean_or_nan(nans, merged):
    """NaN when any accumulated value was NaN, else the merged mean."""
    return F.when(nans > 0, F.lit(float("nan"))).otherwise(merged)


def accumulate(df: DataFrame, key: str, value: str, salts: int = ACCUMULATOR_SALTS, salt_by: str = "seq") -> DataFrame:
    """Partial (sum, count, NaN count) accumulators per (key, salt); built-in and map-side combined."""
    v = F.col(value)
    finite = v.isNotNull() & ~F.isnan(v)
    salt = F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts))
    return df.groupBy(key, salt.alias("_salt")).agg(
        F.sum(F.when(finite, v)).alias("acc_sum"),
        F.count(v).alias("acc_count"),
        F.sum(F.when(F.isnan(v), 1).otherwise(0)).alias("acc_nans"),
    )


def sensor_avg(df: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Mean of ``value`` per ``key`` through the (sum, count) aggregate: table form."""
    acc = accumulate(df, key, value).withColumn("key_nans", F.sum("acc_nans").over(Window.partitionBy(key)))
    merged = acc.groupBy(key, "key_nans").agg(merge_mean(F.coalesce("acc_sum", F.lit(0.0)), "acc_count").alias("_m"))
    return merged.select(key, mean_or_nan(F.col("key_nans"), F.col("_m")).alias("avg_temp"))


def register_sensor_avg(spark: SparkSession, name: str = "merge_mean") -> str:
    """Register the merging aggregate for SQL: ``name(acc_sum, acc_count)``."""
    spark.udf.register(name, merge_mean)
    return name


# SQL form of the aggregate: accumulate per (id, salt), then merge per id.
SENSOR_AVG_SQL = """
SELECT id, CASE WHEN key_nans > 0 THEN double('NaN') ELSE merged END AS avg_temp
FROM (
  SELECT id, key_nans, {merge}(coalesce(acc_sum, 0D), acc_count) AS merged
  FROM (
    SELECT *, sum(acc_nans) OVER (PARTITION BY id) AS key_nans
    FROM (
      SELECT id,
             pmod(xxhash64(seq), {salts}) AS salt,
             sum(CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) THEN temperature END) AS acc_sum,
             count(temperature) AS acc_count,
             sum(CASE WHEN isnan(temperature) THEN 1 ELSE 0 END) AS acc_nans
      FROM {view}
      GROUP BY id, pmod(xxhash64(seq), {salts})
    )
  )
  GROUP BY id, key_nans
)
"""


def sensor_avg_sql(spark: SparkSession, view: str, merge: str = "merge_mean") -> DataFrame:
    return spark.sql(SENSOR_AVG_SQL.format(view=view, merge=merge, salts=ACCUMULATOR_SALTS))


class SplitTokens:
    """Table function: split a string on a separator, emit (word, length) per token.

    Trailing empty tokens are dropped, leading and inner ones kept.
    """

    def eval(self, text: str, sep: str = "_"):
        if text is None:
            return
        parts = text.split(sep)
        if text != "":
            while parts and parts[-1] == "":
                parts.pop()
        for part in parts:
            yield part, len(part)


def register_split_tokens(spark: SparkSession, name: str = "split_tokens") -> str:
    """Register :class:`SplitTokens` as a SQL table function."""
    from pyspark.sql.functions import udtf

    spark.udtf.register(name, udtf(SplitTokens, returnType="word: string, length: int"))
    return name
