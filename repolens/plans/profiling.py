"""Profiling and cleaning jobs over the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import profiling as Pr
from repolens.sources.tables import BASE_TABLES, load_tables
from repolens.workspace import new_run_dir


def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = load_tables(spark, tables_dir)
    return {name: t.get(name) for name in BASE_TABLES}


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows per base table."""
    return Pr.table_row_counts(_all_tables(spark, tables_dir))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS table_rows FROM {name}" for name in BASE_TABLES
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and non-NULL values for every column of every base table."""
    return Pr.column_profile(_all_tables(spark, tables_dir))


def column_profile_sql(columns: dict[str, list[str]]) -> str:
    """The profile as SQL, given each table's columns."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(\"{c}\") AS non_null FROM {t}"
        for t, cols in columns.items()
        for c in cols
    )


def _column_lists() -> dict[str, list[str]]:
    from repolens.sources.tables import SCHEMAS

    return {name: SCHEMAS[name].fieldNames() for name in BASE_TABLES}


COLUMN_PROFILE_SQL = column_profile_sql(_column_lists())

FIRST_COLUMNS = {name: cols[0] for name, cols in _column_lists().items()}


def top_key_counts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Each base table's most frequent first-column values, to spot repeated keys."""
    tables = _all_tables(spark, tables_dir)
    parts = [
        Pr.top_key_counts(df, FIRST_COLUMNS[name], n).select(F.lit(name).alias("table_name"), "rank", "key_value", "n")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rank", F.col("rank").cast("int"))


TOP_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{name}' AS table_name,
         (row_number() OVER (ORDER BY count(*) DESC, "{key}"))::INT AS rank,
         CAST("{key}" AS VARCHAR) AS key_value, count(*) AS n
       FROM {name} WHERE "{key}" IS NOT NULL GROUP BY "{key}") WHERE rank <= 20"""
    for name, key in FIRST_COLUMNS.items()
)


def duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rows whose (user, repository) pair occurs more than once."""
    return Pr.duplicate_rows(load_tables(spark, tables_dir).watchers, ["user_id", "repo_id"])


DUPLICATE_PAIRS_SQL = """
SELECT w.repo_id, w.user_id, w.created_at, d.n FROM watchers w
JOIN (SELECT user_id, repo_id, count(*) AS n FROM watchers GROUP BY user_id, repo_id HAVING count(*) > 1) d
  ON w.user_id = d.user_id AND w.repo_id = d.repo_id
"""


def nameless_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose name is NULL ('nan' and empty strings are names)."""
    return load_tables(spark, tables_dir).projects.filter(F.col("name").isNull())


NAMELESS_REPOS_SQL = "SELECT * FROM projects WHERE name IS NULL"


def stars_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users who starred each repository."""
    w = load_tables(spark, tables_dir).watchers
    return w.select("repo_id", "user_id").distinct().groupBy("repo_id").agg(F.count(F.lit(1)).alias("stars"))


STARS_PER_REPO_SQL = "SELECT repo_id, count(DISTINCT user_id) AS stars FROM watchers GROUP BY repo_id"


def approx_stars_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stargazers per repository, estimated with HyperLogLog sketches.

    One partial aggregate of sketches per repository: no shuffle of the (repo,
    user) pairs, whatever the popularity of a repository. A sketch lists its
    values while they are few, so it stays small and exact for most repositories.
    """
    w = load_tables(spark, tables_dir).watchers
    return w.groupBy("repo_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id")).alias("stars_estimate"))


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users in the export layout, with missing company, location and creation date as NULL."""
    u = load_tables(spark, tables_dir).users

    def missing_text(c: str) -> F.Column:
        return F.when(F.col(c).isNull() | F.col(c).isin("", "\\N"), F.lit(None).cast("string")).otherwise(F.col(c))

    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return u.select(
        "id", "login", missing_text("company").alias("company"),
        F.when(F.col("created_at") == zero, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("created_at"))
        .alias("created_at"),
        "type", "country_code", "state", "city", missing_text("location").alias("location"),
    )


CLEAN_USERS_SQL = r"""
SELECT id, login,
  CASE WHEN company IS NULL OR company IN ('', '\N') THEN NULL ELSE company END AS company,
  CASE WHEN created_at = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE created_at END AS created_at,
  type, country_code, state, city,
  CASE WHEN location IS NULL OR location IN ('', '\N') THEN NULL ELSE location END AS location
FROM users
"""


def scrub_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions with every tab replaced by one space."""
    p = load_tables(spark, tables_dir).projects
    return p.select("id", F.translate(F.col("description"), "\t", " ").alias("description"))


SCRUB_DESCRIPTION_SQL = "SELECT id, replace(description, chr(9), ' ') AS description FROM projects"


def commit_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the commits table with each commit id once and return it read back.

    Rows sharing an id are identical, so distinct rows are exact and need hash
    aggregates only, without a sort of the largest table.
    """
    out = out_dir or new_run_dir(spark, "commit_dedupe")
    commits = load_tables(spark, tables_dir).commits
    commits.distinct().write.mode("overwrite").parquet(f"{out}/commits")
    return spark.read.parquet(f"{out}/commits")


COMMIT_DEDUPE_SQL = "SELECT DISTINCT * FROM commits"
