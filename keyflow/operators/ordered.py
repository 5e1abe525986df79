"""Per-key scans in arrival order that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a sensor holding a third of all readings would run in a single task.
The functions here cut such keys, and only those, into ranges ("buckets"):

1. ``with_order_buckets`` counts the rows per key. Keys of more rows than a bucket
   holds are cut along the order column, by counts per slice; all others stay whole.
2. Each (key, bucket) of a cut key is reduced to its total, and a window over these
   totals gives every bucket the aggregate of all earlier ones (its "carry").
3. A window over (key, bucket) adds the running value inside the bucket to the carry.

The rows are shuffled once, for that last window, into as many tasks as their number asks for.
Only cut keys have totals, so their table does not grow with the number of keys; where no key
is cut, the optimizer removes it.

``with_recent_rows`` builds on the exact per-key row number from the same scan
to give bounded look-back frames (previous row, last n rows) across bucket
boundaries by copying only the last ``n - 1`` rows of each block forward.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import stored

BUCKET = "_kf_bucket"
# The bucket of rows whose key is not cut.
WHOLE = -1

# Rows a key may have before it is cut, which is also the target size of a bucket, and
# the most buckets a scan will use. A key's carry window sees at most MAX_BUCKETS rows.
ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 18
# Rows of a task on average, once there are more of them than the cluster's cores take at a time.
ROWS_PER_TASK = 1 << 18
# Rows per look-back block: a block's window partition holds at most this many
# rows plus the copied tail of the previous block.
BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is sum, max or min over ``expr``.

    ``inclusive`` frames end at the current row; exclusive ones end just before
    it (the aggregate of all earlier rows of the key).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def _same_keys(keys: Sequence[str], prefix: str) -> Column:
    """Join condition between ``keys`` and their prefixed copies; null is a key like any other."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys])


def with_order_buckets(
    df: DataFrame,
    order_col: str,
    keys: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Add ``BUCKET``: ``WHOLE``, or for large keys a non-decreasing function of the order column.

    The values of a large key are cut into slices of equal width, the rows of each slice
    are counted, and neighbouring slices are joined into buckets of about
    ``rows_per_bucket`` rows. A slice that alone holds more (a burst of events) is cut
    again, so only rows that share one value stay together. Nulls come first. Without
    ``keys`` the table is one key.
    """
    value = F.col(order_col).cast("double")
    summary = [F.count(F.lit(1)).alias("_kf_rows"), F.min(value).alias("_kf_lo"), F.max(value).alias("_kf_hi")]
    is_large = F.col("_kf_rows") > rows_per_bucket
    sizes = df.groupBy(*[F.col(k).alias(f"_kf_of_{k}") for k in keys]).agg(*summary).withColumn("_kf_large", is_large)
    if keys:
        # A row for every large key, and one for all the others.
        named = [F.when(F.col("_kf_large"), F.col(f"_kf_of_{k}")).alias(f"_kf_of_{k}") for k in keys]
        ends = [F.sum("_kf_rows").alias("_kf_rows"), F.min("_kf_lo").alias("_kf_lo"), F.max("_kf_hi").alias("_kf_hi")]
        sizes = stored(sizes.groupBy("_kf_large", *named).agg(*ends), "key-sizes")
    of_large = [F.when(F.col("_kf_large"), F.col(c)) for c in ("_kf_rows", "_kf_lo", "_kf_hi")]
    rows, n, lowest, highest = sizes.agg(F.sum("_kf_rows"), F.sum(of_large[0]), F.min(of_large[1]), F.max(of_large[2])).first()
    if not n:
        return df.select("*", F.lit(WHOLE).cast("long").alias(BUCKET, metadata={"whole": True, "rows": rows or 0}))
    large = sizes.where("_kf_large").drop("_kf_large")
    size = max(rows_per_bucket, -(-n // max_buckets))

    # The tables joined here hold a few rows per bucket; Spark picks the join by their stored size.
    placed, slices, found = df, [], large
    while not slices or not large.isEmpty():
        part = [*keys, *slices]
        share = (value - F.col("_kf_lo")) / (F.col("_kf_hi") - F.col("_kf_lo"))
        at = F.floor(F.when(F.col("_kf_hi") > F.col("_kf_lo"), share).otherwise(0.0) * F.ceil(4 * F.col("_kf_rows") / size))
        if part:
            joined = placed.join(large, _same_keys(part, "_kf_of_"), "left")
        else:
            joined = placed.withColumns({"_kf_rows": F.lit(n), "_kf_lo": F.lit(lowest), "_kf_hi": F.lit(highest)})
        slices.append(f"_kf_slice{len(slices)}")
        inside = F.when(F.col("_kf_rows").isNotNull(), F.coalesce(at, F.lit(-1)))
        placed = joined.withColumn(slices[-1], inside).select(*placed.columns, slices[-1])
        part = [F.col(c).alias(f"_kf_of_{c}") for c in [*keys, *slices]]
        found = stored(placed.where(F.col(slices[0]).isNotNull()).groupBy(*part).agg(*summary), "order-slices")
        large = found.where((F.col("_kf_rows") > size) & (F.col("_kf_lo") < F.col("_kf_hi")))

    earlier = Window.partitionBy(*[f"_kf_of_{k}" for k in keys]).orderBy(*[f"_kf_of_{c}" for c in slices])
    rows_before = F.sum("_kf_rows").over(earlier) - F.col("_kf_rows")
    buckets = found.withColumn("_kf_at", F.floor(rows_before / size)).drop("_kf_rows", "_kf_lo", "_kf_hi")
    out = placed.join(buckets, _same_keys([*keys, *slices], "_kf_of_"), "left")
    return out.select(*df.columns, F.coalesce("_kf_at", F.lit(WHOLE)).cast("long").alias(BUCKET, metadata={"rows": rows}))


def all_whole(df: DataFrame) -> bool:
    """Whether :func:`with_order_buckets` found no key to cut."""
    return bool(df.schema[BUCKET].metadata.get("whole"))


def _dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal out the rows by key and bucket, to more tasks the more rows there are.

    The session's number of shuffle partitions is fixed, so with it alone tasks would grow with
    the table. Tables that suit it are left to Spark, and rows that are dealt out stay where they are.
    """
    known = df.schema[BUCKET].metadata
    tasks = -(-known.get("rows", 0) // ROWS_PER_TASK)
    part = [*keys] if all_whole(df) else [*keys, BUCKET]
    if not part or tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(tasks, *part).withMetadata(BUCKET, {**known, "rows": 0})


def _partial(kind: str, expr: Column) -> Column:
    """The aggregate function of a running kind (sum, max or min)."""
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](expr)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[Running],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    sum_in_order: bool = False,
) -> DataFrame:
    """Add running aggregates per key in ``order`` (the first column numeric).

    Exact: the result equals ``agg.over(Window.partitionBy(keys).orderBy(order)
    .rowsBetween(unboundedPreceding, 0 or -1))`` whenever ``order`` is unique
    within a key, but no task ever holds more than about one bucket of a large key.

    Sums of doubles depend on the order of addition. With ``sum_in_order`` the totals
    of buckets add their rows in ``order`` too, so a row's exclusive sum has the very
    bits of the previous row's inclusive one; large keys are sorted twice for it.
    """
    keys = list(keys)
    # A bucket column already present (from an earlier scan with the same keys and order)
    # is reused, which saves a statistics pass over the upstream plan.
    reuse = BUCKET in df.columns
    data = df if reuse else with_order_buckets(df, order[0], keys, rows_per_bucket, max_buckets)
    part = keys + [BUCKET]
    inside = Window.partitionBy(*part).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)

    totals_of = {}
    for i, spec in enumerate(specs):
        totals_of.setdefault((spec.kind, str(spec.expr)), (f"_kf_t{i}", spec))
    cut = data.where(F.col(BUCKET) != WHOLE)
    if sum_in_order:
        running = [_partial(spec.kind, spec.expr).over(upto).alias(col) for col, spec in totals_of.values()]
        is_last = F.lead(F.col(BUCKET)).over(inside).isNull()
        totals = cut.select(*part, *running, is_last.alias("_kf_last")).where("_kf_last")
    else:
        totals = cut.groupBy(*part).agg(*[_partial(spec.kind, spec.expr).alias(col) for col, spec in totals_of.values()])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *[F.col(c).alias(f"_kf_of_{c}") for c in part],
        *[_partial(spec.kind, F.col(col)).over(before).alias(f"{col}_carry") for col, spec in totals_of.values()],
    )
    if keys and not all_whole(data):
        # A row per bucket. Stored, its size is known before the rows are planned, so they are
        # not shuffled for this join but only for the window below.
        carries = stored(carries, "carries")
    elif not keys:
        # At most max_buckets rows: small by construction.
        carries = F.broadcast(carries)
    out = _dealt(data.join(carries, _same_keys(part, "_kf_of_"), "left"), keys)
    for spec in specs:
        col, _ = totals_of[(spec.kind, str(spec.expr))]
        frame = upto if spec.inclusive else inside.rowsBetween(Window.unboundedPreceding, -1)
        local = _partial(spec.kind, spec.expr).over(frame)
        out = out.withColumn(spec.name, _combine(spec.kind, F.col(f"{col}_carry"), local))
    drop = [f"{col}_carry" for col, _ in totals_of.values()] + [f"_kf_of_{c}" for c in part]
    return out.drop(*drop, *([] if reuse else [BUCKET]))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "_kf_rn",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Exact 1-based position of each row within its key, in ``order``."""
    return running_aggregates(df, keys, order, [Running(name, "sum", F.lit(1).cast("long"))], rows_per_bucket)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    name: str = "_kf_prev",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``name``: the key's previous row in ``order`` as a struct (null for the first row).

    The previous row is the maximum of ``struct(order..., fields...)`` over all
    earlier rows of the key, so it comes from the same bucketed scan as a running
    aggregate: one shuffle, no row numbers and no copied rows.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields])
    return running_aggregates(df, keys, order, [Running(name, "max", packed, inclusive=False)], rows_per_bucket)


def with_recent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    fields: Sequence[str],
    name: str = "_kf_recent",
    rn: str = "_kf_rn",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``name``: the key's last ``n`` rows up to this one as structs of ``fields``.

    Oldest first, current row last; shorter at the start of a key. Rows are cut
    into blocks of ``block_rows`` consecutive positions per key, and the last
    ``n - 1`` rows of each block are copied into the next block, so a window over
    (key, block) sees every row it needs and no partition grows with the key.
    The per-key position is kept in column ``rn``.
    """
    keys = list(keys)
    numbered = with_row_number(df, keys, order, rn, rows_per_bucket)
    block = F.floor((F.col(rn) - 1) / block_rows).cast("long")
    tail = ((F.col(rn) - 1) % block_rows) >= (block_rows - (n - 1)) if n > 1 else F.lit(False)
    spread = numbered.withColumn("_kf_home", block).withColumn(
        "_kf_block", F.explode(F.when(tail, F.array(block, block + 1)).otherwise(F.array(block)))
    )
    frame = Window.partitionBy(*keys, "_kf_block").orderBy(rn).rowsBetween(-(n - 1), 0)
    return (
        spread.withColumn(name, F.collect_list(F.struct(*fields)).over(frame))
        .where(F.col("_kf_block") == F.col("_kf_home"))
        .drop("_kf_block", "_kf_home")
    )
