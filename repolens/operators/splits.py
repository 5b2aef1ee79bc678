"""Train/test splits with exact sizes, and independent weighted draws.

An exact split needs each row's position in a global order. A window with no
partition would pull every row into one task, so positions are computed the
way a distributed sort does it: range-partition on the full sort key (which
is unique, so even a value shared by a third of the rows spreads over many
partitions), sort within partitions, number rows locally, then add each
partition's offset from a small table of partition sizes. The numbered rows
are checkpointed to the shared folder first, so the sizes and the numbers come
from the same materialized data even if executors are lost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.predicates import seeded_hash, seeded_uniform
from repolens.workspace import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)


def with_global_position(
    df: DataFrame, order_by: Sequence[Column], num_partitions: int | None = None, name: str = "_pos"
) -> tuple[DataFrame, int]:
    """Add the 0-based position of each row in ``order_by`` order; return it with the row count.

    ``order_by`` must be a total order (end it with a unique key).
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = _partition_count(df, num_partitions)
    numbered = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the running sum runs in one small task.
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"), "_n")
    total = offsets.agg(F.sum("_n")).first()[0] or 0
    positioned = (
        numbered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
    return positioned, int(total)


def ordered_split(
    df: DataFrame, order_by: Sequence[Column], test_size: float = 0.33, num_partitions: int | None = None
) -> DataFrame:
    """Sort, then the first ``floor(n * (1 - test_size))`` rows are train, the rest test.

    The cut uses double arithmetic, as a float computation would (1,000 rows at
    0.33 give 669 train rows). Adds a ``split`` column.
    """
    positioned, n = with_global_position(df, order_by, num_partitions)
    cut = int(math.floor(n * (1 - test_size)))
    return positioned.withColumn(
        "split", F.when(F.col("_pos") < cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_pos")


def random_split_exact(
    df: DataFrame, keys: Sequence[str], test_size: float = 0.33, seed: int = 42, num_partitions: int | None = None
) -> DataFrame:
    """A seeded shuffle with exact sizes: ``ceil(n * test_size)`` test rows.

    The order is a seeded hash of the key columns (ties by the keys), so the
    choice is uniform, repeatable and independent of partitioning.
    """
    drawn = df.withColumn("_draw", seeded_hash(seed, *keys))
    positioned, n = with_global_position(drawn, [F.col("_draw")] + [F.col(k) for k in keys], num_partitions)
    cut = int(math.ceil(n * test_size))
    return positioned.withColumn(
        "split", F.when(F.col("_pos") < cut, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_pos", "_draw")


def random_split_weighted(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = (0.6, 0.2, 0.2),
    names: Sequence[str] = ("train", "test", "validation"),
    seed: int = 42,
    column: str = "part",
) -> DataFrame:
    """Assign each row independently to a part with the given probabilities.

    The draw is a seeded hash of the key columns, so it is the same on every run
    and for any partitioning; sizes are binomial, not exact.
    """
    if len(weights) != len(names):
        raise ValueError("weights and names must have the same length")
    total = float(sum(weights))
    u = seeded_uniform(seed, *keys)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(column, expr)
