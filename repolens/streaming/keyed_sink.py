"""A Parquet table with one row per key that streaming queries update in place.

The table is partitioned by a hash of the key, and a batch overwrites only the
partitions whose keys it changed. Their merged rows are first written to a
folder named after the batch. If the job stops during the overwrite, the replay
of the batch finds that folder and repeats the overwrite from it, so no row is
lost and none is merged twice. Someone who reads during an overwrite can see
some partitions before and others after the batch.

    <table>/rows/key_parts=<number of partitions>/key_part=<n>/   the current rows
    <table>/merged/<batch>/   the partitions that the latest batch replaces
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.workspace import path_exists

_PARTS, _PART = "key_parts", "key_part"


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def _partition_count(spark: SparkSession, table: str) -> int:
    """The number of partitions the table was begun with; for a new one, of the session's shuffles."""
    begun = [int(n.split("=")[1]) for n in _names(spark, f"{table}/rows") if n.startswith(f"{_PARTS}=")]
    return begun[0] if begun else int(spark.conf.get("spark.sql.shuffle.partitions"))


def _merged(changes: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """The changed rows and the other rows of the partitions that they fall into."""
    spark = changes.sparkSession
    rows = changes.withColumn("_new", F.lit(1))
    if path_exists(spark, f"{table}/rows"):
        touched = [r[0] for r in changes.select(_PART).distinct().collect()]
        held = spark.read.schema(changes.schema).parquet(f"{table}/rows").where(F.col(_PART).isin(touched))
        rows = rows.unionByName(held.withColumn("_new", F.lit(0)))
    values = [c for c in changes.columns if c not in (*keys, _PART)]
    latest = rows.repartition(_PART).groupBy(_PART, *keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
    return latest.select(_PART, *keys, "_row.*").select(changes.columns)


def batch_writer(table: str, keys: Sequence[str], keep: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that puts each batch's rows in the place of those with equal keys.

    A batch older than the latest one changes nothing. The folder of merged rows
    of a batch is removed when the same run has written the next.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id < max(map(int, _names(spark, f"{table}/merged")), default=-1):
            return
        parts = F.lit(_partition_count(spark, table))
        changes = keep(batch) if keep is not None else batch
        changes = changes.withColumn(_PARTS, parts).withColumn(_PART, F.pmod(F.xxhash64(*keys), parts).cast("int"))
        folder = f"{table}/merged/{batch_id}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            changes.persist()
            _merged(changes, table, keys).write.mode("overwrite").parquet(folder)
            changes.unpersist()
        merged = spark.read.schema(changes.schema).parquet(folder).write.partitionBy(_PARTS, _PART)
        merged.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{table}/rows")
        while made:
            fs, earlier = _file_system(spark, made.pop())
            fs.delete(earlier, True)
        made.append(folder)

    return write


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table written by :func:`batch_writer`, one per key."""
    if not path_exists(spark, f"{table}/rows"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/rows").drop(_PARTS, _PART)
