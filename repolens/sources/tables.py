"""The eight base tables of the code-hosting snapshot, read with declared schemas.

Declaring the schema skips inference and pins the types every operator relies
on (64-bit ids, 0/1 flags as int, times without zone). Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_S = T.StringType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", _ID), ("login", _S), ("company", _S), ("created_at", _TS), ("type", _S),
        ("fake", _I), ("deleted", _I), ("long", T.DoubleType()), ("lat", T.DoubleType()),
        ("country_code", _S), ("state", _S), ("city", _S), ("location", _S),
    ),
    "projects": _schema(
        ("id", _ID), ("url", _S), ("owner_id", _ID), ("name", _S), ("description", _S),
        ("language", _S), ("created_at", _TS), ("forked_from", _ID), ("deleted", _I),
        ("updated_at", _TS),
    ),
    "commits": _schema(
        ("id", _ID), ("sha", _S), ("author_id", _ID), ("committer_id", _ID),
        ("project_id", _ID), ("created_at", _TS),
    ),
    "watchers": _schema(("repo_id", _ID), ("user_id", _ID), ("created_at", _TS)),
    "followers": _schema(("follower_id", _ID), ("user_id", _ID), ("created_at", _TS)),
    "organization_members": _schema(("org_id", _ID), ("user_id", _ID), ("created_at", _TS)),
    "project_languages": _schema(
        ("project_id", _ID), ("language", _S), ("bytes", _ID), ("created_at", _TS),
    ),
    "readme_files": _schema(("path", _S), ("status", _I), ("content", _S)),
    "readme_variants": _schema(("path", _S), ("status", _I), ("content", _S)),
}

# Reports over "every table" cover these; ``readme_variants`` adds files to ``readme_files``.
BASE_TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "readme_variants")


def table_path(location: str, name: str) -> str:
    """Path of one table under a folder: ``<location>/<name>.parquet``."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one base table from ``location`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(BASE_TABLES)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


@dataclass(frozen=True)
class Tables:
    """Lazily read base tables of one snapshot folder.

    Attribute access returns a fresh lazy scan, so unused tables cost nothing.
    """

    spark: SparkSession
    location: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)


def load_tables(spark: SparkSession, location: str) -> Tables:
    """All base tables of a snapshot folder, read on demand."""
    return Tables(spark, location)
