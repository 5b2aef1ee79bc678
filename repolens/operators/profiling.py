"""Data profiling: row and NULL counts, frequent keys, duplicates, histograms.

Every profile is an aggregate with a map-side partial step; per-table results
are tiny and are stacked with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, table_rows)``: exact row counts, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(name).alias("table_name"), "table_rows")
        for name, df in tables.items()
    ]
    return _stack(parts)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, row_count, non_null)`` for every column.

    One pass per table: ``count(col)`` for each column beside ``count(*)``,
    then an unpivot of the single result row.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)]
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(cols)]
        )
        parts.append(
            counts.select(F.col("_rows"), F.explode(pairs).alias("_p")).select(
                F.lit(name).alias("table_name"),
                F.col("_p.column_name").alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col("_p.non_null").alias("non_null"),
            )
        )
    return _stack(parts)


def top_key_counts(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent values of ``key`` with their counts, ties by value.

    Counting is a partial aggregate; the top-n is a bounded per-partition
    heap merged once, so only ``n`` rows per partition move.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col(key).isNotNull())
    top = counted.orderBy(F.desc("n"), F.asc(key)).limit(n)
    # At most n rows: numbering them needs no partitioning.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(key))))
    return ranked.select("rank", F.col(key).cast("string").alias("key_value"), "n")


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key combination occurs more than once, with ``n`` = rows of that key.

    The group sizes are an aggregate joined back on the keys, so a key held by
    a large share of the rows is counted in partial aggregates, not in one task.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return df.join(sizes, list(keys), "inner").select(*df.columns, "n")


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max: ``(bin, lo, hi, n)``, empty bins included.

    A value v is in bin b when lo <= v < hi, and the last bin also holds the
    maximum. When min equals max there is one bin holding every value. The
    range is one small aggregate read on the driver (three numbers); the binning
    itself is a single partial aggregate over the values.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    mn, mx, cnt = values.agg(F.min("v"), F.max("v"), F.count(F.lit(1))).first()
    schema = "bin int, lo double, hi double, n bigint"
    if cnt == 0:
        return spark.createDataFrame([], schema)
    if mn == mx:
        return spark.createDataFrame([(1, float(mn), float(mx), int(cnt))], schema)
    width = (mx - mn) / bins
    edges = [(b, mn + (b - 1) * width, mn + b * width) for b in range(1, bins + 1)]

    def lo(b: F.Column) -> F.Column:
        return F.lit(mn) + (b - 1) * F.lit(width)

    def hi(b: F.Column) -> F.Column:
        return F.lit(mn) + b * F.lit(width)

    guess = F.least(F.floor((F.col("v") - F.lit(mn)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    # Correct the float guess against the exact bin edges.
    binned = values.withColumn("_b", guess).select(
        F.when((F.col("_b") > 1) & (F.col("v") < lo(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col("v") >= hi(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b"))
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame(edges, "bin int, lo double, hi double")
    return frame.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def value_distribution(df: DataFrame, value: str, by: str | None = None, all_label: str = "all") -> DataFrame:
    """Rows per value, overall (``by`` = ``all_label``) and per group of ``by``."""
    overall = df.groupBy(value).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(all_label).alias("split"), value, "n"
    )
    if by is None:
        return overall
    grouped = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("n")).select(
        F.col(by).alias("split"), value, "n"
    )
    return grouped.unionByName(overall)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes first in ``order_by`` (ties by all other columns).

    ``min_by`` over a struct is a hash aggregate with a map-side partial step,
    so a key repeated across a third of the table is reduced on every
    partition before the shuffle instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(list(keys))
    tail = [c for c in rest if c not in order_by]
    order = F.struct(*[F.col(c) for c in [*order_by, *tail]])
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("_row"))
    return kept.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a preview or a size-capped working set."""
    return df.orderBy(*order_by).limit(n)


def clean_repos(repos: DataFrame) -> DataFrame:
    """Repository rows from a text dump with typed fork parent and times.

    The dump spells a missing value ``\\N`` (or leaves it empty), a missing
    parent also ``0`` and a missing time ``0000-00-00 00:00:00``; all become
    NULL. Columns that already have their types pass through unchanged.
    """
    types = dict(repos.dtypes)
    cols = []
    for c in repos.columns:
        if c == "forked_from" and types[c] == "string":
            cols.append(F.expr("nullif(try_cast(trim(forked_from) AS BIGINT), 0)").alias(c))
        elif c in ("created_at", "updated_at") and types[c] == "string":
            cols.append(F.expr(f"try_cast({c} AS TIMESTAMP_NTZ)").alias(c))
        else:
            cols.append(F.col(c))
    return repos.select(*cols)
