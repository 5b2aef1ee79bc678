"""Reading text tables and keeping intermediate results for the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.sources.tables import table_path
from repolens.workspace import materialize, new_run_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one text table of a folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` under the session's shared folder and return a scan of it.

    The table is computed once, and what follows survives the loss of any
    executor because the files are in shared storage. The shuffle files that
    led to it are no longer needed then, so Spark removes them at once. Where
    rows are large, ``batch_bytes`` bounds how much a Python worker is sent at a time.
    """
    conf = df.sparkSession.conf
    settings = {_DROP_SHUFFLES: "true"} | ({_BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        return materialize(df, f"{new_run_dir(df.sparkSession, 'llm')}/{name}")
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def fold(doc_id: str | Column, parts: int = 5) -> Column:
    """Which of ``parts`` folds a document falls in, by the CRC-32 of its id as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % parts, F.lit(0))
