"""The corpus pipeline: documents in, sharded training documents out.

Each stage takes the documents that the one before has kept and is written to the shared
folder before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.common import documents
from keyflow.llm.decontamination import drop_contaminated
from keyflow.llm.mixing import mix_documents
from keyflow.llm.quality_rules import keep_good_documents
from keyflow.llm.sharding import place
from keyflow.llm.simhash import keep_one_per_group
from keyflow.session import distilled


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or come from a bad host."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return place(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``.

    What a stage has stored, its input included, is removed once its output is written.
    """

    def after(stages: list) -> DataFrame:
        if not stages:
            return documents(spark, tables_dir)
        *earlier, (name, stage) = stages
        return distilled(lambda: stage(spark, after(earlier), tables_dir), name.replace(" ", "-"))

    return after(STAGES)
