"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming its most preferred free slot, until the table is full.
A document's key is hashed to a slot, and the table, broadcast because its size is fixed,
names the shard. Shards get equal shares to within a slot, and adding or removing one
moves few documents between the others.

Defined cases: rows are placed by id and text, so null or repeated ids spread out and
copies of a row share a shard; an empty table gives an empty result; input columns named
``slot`` or ``shard`` are replaced.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm.common import documents


def fill_table(shards: list[str], size: int) -> list[int]:
    """For each of ``size`` slots (a prime) the index of the shard that claims it."""
    if size < len(shards) or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be a prime not below the number of shards")
    hashes = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest()) for name in shards]
    place, step = [h % size for h in hashes], [(h >> 64) % (size - 1) + 1 for h in hashes]
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def lookup_table(spark: SparkSession, n_shards: int, size: int) -> DataFrame:
    """The filled table as rows ``(slot, shard)``."""
    table = fill_table([f"shard-{i}" for i in range(n_shards)], size)
    listed = F.split(F.lit(",".join(map(str, table))), ",")
    return spark.range(1).select(F.posexplode(listed).alias("slot", "name")).select("slot", F.col("name").cast("int").alias("shard"))


def place(docs: DataFrame, n_shards: int = 256, size: int = 65537) -> DataFrame:
    """``docs`` with the ``slot`` and ``shard`` of every row."""
    table = F.broadcast(lookup_table(docs.sparkSession, n_shards, size))
    slot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size)).cast("int")
    return docs.drop("slot", "shard").withColumn("slot", slot).join(table, "slot").select(
        *[f"`{c}`" for c in docs.columns if c not in ("slot", "shard")], "slot", "shard"
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed documents as one folder per shard; large shards are split over several files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark, tables_dir: str) -> DataFrame:
    """Every document with its shard."""
    return place(documents(spark, tables_dir))
