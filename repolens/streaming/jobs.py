"""Incremental commit, star and activity tables with Structured Streaming.

Each job reads its table as a file stream, removes repeated rows with
streaming de-duplication (the seen keys live in the state store, so a repeat
is caught however far apart the two copies arrive), aggregates in update mode
and publishes changed keys to a keyed table (:mod:`repolens.streaming.keyed_sink`).
Progress and state are checkpointed, so a stopped job resumes where it left
off without losing or double-counting rows. Nothing is dropped for lateness:
the counts are over all time, so no watermark may discard old rows.

For large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions.predicates import live_project, minus_months, ts_literal
from repolens.plans import profiling as PP
from repolens.plans import ratings as PR
from repolens.plans.settings import COMMIT_THRESHOLD, SNAPSHOT
from repolens.sources.tables import SCHEMAS, load_tables
from repolens.streaming.keyed_sink import batch_writer, read_current
from repolens.workspace import new_run_dir

#: The first moment for which activity is reported.
FIRST_MOMENT = datetime(2008, 2, 1)


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one table from a folder: ``<table>.parquet`` or ``<table>/*``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    single = f"{folder.rstrip('/')}/{table}.parquet"
    if _is_file(spark, single):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(single if _exists(spark, single) else f"{folder.rstrip('/')}/{table}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def run_to_end(stream: DataFrame, sink_path: str, checkpoint: str, keys: list[str], keep=None) -> None:
    """Process everything available now, publishing updates to the keyed table."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_writer(sink_path, keys, keep))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- the streaming aggregations -------------------------------------------------------------


def commit_counts_stream(commits: DataFrame) -> DataFrame:
    """Distinct commits per (project, committer), as a streaming aggregation."""
    return (
        commits.filter(F.col("committer_id").isNotNull())
        .dropDuplicates(["id"])
        .groupBy("project_id", "committer_id")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def star_counts_stream(watchers: DataFrame) -> DataFrame:
    """Distinct stargazers per repository, as a streaming aggregation."""
    return (
        watchers.dropDuplicates(["repo_id", "user_id"])
        .groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("stars"))
    )


def active_projects_stream(commits: DataFrame, as_of: datetime = SNAPSHOT, months: int = 3) -> DataFrame:
    """Projects with commits strictly inside (as_of - months, as_of): latest time and count."""
    lower, upper = ts_literal(minus_months(as_of, months)), ts_literal(as_of)
    return (
        commits.filter((F.col("created_at") > lower) & (F.col("created_at") < upper))
        .dropDuplicates(["id"])
        .groupBy("project_id")
        .agg(F.max("created_at").alias("last_commit_at"), F.count(F.lit(1)).alias("n_commits"))
    )


def commit_ratings_stream(commits: DataFrame, projects: DataFrame) -> DataFrame:
    """Counts per (user, repository, source project): direct and fork-credited.

    Each new commit on a live project counts for that project and, when its
    committer owns the project and the project is a fork, also for the parent.
    ``projects`` is a fixed table joined to the stream.
    """
    live = projects.filter(live_project()).select(
        F.col("id").alias("project_id"), "owner_id", "forked_from"
    )
    targets = F.array(
        F.struct(F.col("project_id").alias("repo_id"), F.col("project_id").alias("source_project_id")),
        F.when(
            F.col("forked_from").isNotNull() & (F.col("owner_id") == F.col("committer_id")),
            F.struct(F.col("forked_from").alias("repo_id"), F.col("project_id").alias("source_project_id")),
        ),
    )
    return (
        commits.filter(F.col("committer_id").isNotNull())
        .dropDuplicates(["id"])
        .join(live, "project_id")
        .select(F.col("committer_id").alias("user_id"), F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("t"))
        .groupBy("user_id", F.col("t.repo_id").alias("repo_id"), F.col("t.source_project_id").alias("source_project_id"))
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def activity_spans_stream(commits: DataFrame, months: int = 3) -> DataFrame:
    """Each project's commits by the moments at which they count, as a streaming aggregation.

    Moments are the first days of months, and a commit counts at a moment if it
    is less than ``months`` months older. ``enters`` is the first such moment
    and ``leaves`` the first one past the last. A project gets at most two rows
    for each month, however many commits it has.
    """
    month = F.trunc("created_at", "month")
    on_moment = F.col("created_at") == month.cast("timestamp_ntz")
    return (
        commits.filter(F.col("created_at").isNotNull())
        .dropDuplicates(["id"])
        .groupBy(
            "project_id",
            F.add_months(month, 1).alias("enters"),
            F.add_months(month, F.when(on_moment, months).otherwise(months + 1)).alias("leaves"),
        )
        .agg(F.max("created_at").alias("last_commit_at"), F.count(F.lit(1)).alias("n_commits"))
    )


def activity_runs(spans: DataFrame, first_moment: datetime, as_of: datetime) -> DataFrame:
    """Unbroken runs of moments at which a project is active, as known at ``as_of``.

    ``spans`` are rows of :func:`activity_spans_stream`. A run goes on while the
    next span enters no later than all earlier ones leave, so a late commit
    extends or joins runs. A run that has not ended by ``as_of`` has no
    ``expired_at``; asked for a later moment, the same spans show it expired.
    """
    start, end = ts_literal(first_moment).cast("date"), ts_literal(as_of).cast("date")
    before = Window.partitionBy("project_id").orderBy("enters", "leaves")
    seen = spans.filter((F.col("leaves") > start) & (F.col("enters") <= end)).withColumn(
        "enters", F.greatest("enters", start)
    )
    breaks = F.col("enters") > F.max("leaves").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = seen.withColumn("breaks", F.coalesce(breaks, F.lit(False)).cast("int")).withColumn(
        "run", F.sum("breaks").over(before.rowsBetween(Window.unboundedPreceding, 0))
    )
    left = F.max("leaves")
    return runs.groupBy("project_id", "run").agg(
        F.min("enters").cast("timestamp_ntz").alias("active_from"),
        F.when(left <= end, left).cast("timestamp_ntz").alias("expired_at"),
        F.max("last_commit_at").alias("last_commit_at"),
        F.sum("n_commits").alias("n_commits"),
    ).drop("run")


# --- jobs over a tables folder --------------------------------------------------------------


def _dirs(spark: SparkSession, job: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or new_run_dir(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_commit_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the commit count stream over the folder's commits and return the current table."""
    table, ck = _dirs(spark, "streaming_commit_counts", work_dir)
    run_to_end(commit_counts_stream(table_stream(spark, tables_dir, "commits", files_per_batch)), table, ck,
               ["project_id", "committer_id"])
    return read_current(spark, table, "project_id bigint, committer_id bigint, commits bigint")


def streaming_star_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the star count stream over the folder's watchers and return the current table."""
    table, ck = _dirs(spark, "streaming_star_counts", work_dir)
    run_to_end(star_counts_stream(table_stream(spark, tables_dir, "watchers", files_per_batch)), table, ck, ["repo_id"])
    return read_current(spark, table, "repo_id bigint, stars bigint")


def streaming_active_projects(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None,
    as_of: datetime = SNAPSHOT, months: int = 3,
) -> DataFrame:
    """Run the active-project stream and return the current table."""
    table, ck = _dirs(spark, "streaming_active_projects", work_dir)
    stream = active_projects_stream(table_stream(spark, tables_dir, "commits", files_per_batch), as_of, months)
    run_to_end(stream, table, ck, ["project_id"])
    return read_current(spark, table, "project_id bigint, last_commit_at timestamp_ntz, n_commits bigint")


def activity_expiry_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None,
    as_of: datetime = SNAPSHOT, months: int = 3,
) -> DataFrame:
    """Run the activity stream and return when each project became active and when it expired.

    A project expires because ``as_of`` moves on: a later run with no new
    commits reports it without touching the stored table.
    """
    table, ck = _dirs(spark, "activity_expiry_stream", work_dir)
    stream = activity_spans_stream(table_stream(spark, tables_dir, "commits", files_per_batch), months)
    run_to_end(stream, table, ck, ["project_id", "enters", "leaves"])
    spans = read_current(
        spark, table, "project_id bigint, enters date, leaves date, last_commit_at timestamp_ntz, n_commits bigint"
    )
    return activity_runs(spans, FIRST_MOMENT, as_of)


def streaming_commit_ratings(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None,
    threshold: int = COMMIT_THRESHOLD, projects_dir: str | None = None,
) -> DataFrame:
    """Run the commit rating stream against the fixed projects table; return current ratings.

    Rows at or below the threshold are never published; counts only grow, so a
    published row stays above it.
    """
    table, ck = _dirs(spark, "streaming_commit_ratings", work_dir)
    projects = load_tables(spark, projects_dir or tables_dir).projects
    stream = commit_ratings_stream(table_stream(spark, tables_dir, "commits", files_per_batch), projects)
    keys = ["user_id", "repo_id", "source_project_id"]
    run_to_end(stream, table, ck, keys, keep=lambda b: b.filter(F.col("commits") > threshold))
    current = read_current(spark, table, "user_id bigint, repo_id bigint, source_project_id bigint, commits bigint")
    return current.select(
        "user_id", "repo_id", "source_project_id", "commits",
        F.log10(F.col("commits").cast("double")).alias("log10_commits"),
    )


# Batch statements over the whole tables that each stream's final table must equal.
STREAMING_COMMIT_COUNTS_SQL = PR.COMMIT_COUNTS_SQL
STREAMING_STAR_COUNTS_SQL = PP.STARS_PER_REPO_SQL
STREAMING_ACTIVE_PROJECTS_SQL = """
SELECT project_id, max(created_at) AS last_commit_at, count(DISTINCT id) AS n_commits FROM commits
WHERE created_at > TIMESTAMP '2017-04-01 00:00:00' AND created_at < TIMESTAMP '2017-07-01 00:00:00'
GROUP BY project_id
"""
ACTIVITY_EXPIRY_SQL = """
WITH moments AS (
  SELECT unnest(range(TIMESTAMP '2008-02-01', TIMESTAMP '2017-07-02', INTERVAL 1 MONTH)) AS moment
), counted AS (
  SELECT DISTINCT coalesce(project_id, -1) AS project, id, created_at, moment
  FROM commits JOIN moments ON created_at < moment AND created_at > moment - INTERVAL 3 MONTH
), numbered AS (
  SELECT project, moment, datediff('month', DATE '2000-01-01', moment)
         - row_number() OVER (PARTITION BY project ORDER BY moment) AS run
  FROM (SELECT DISTINCT project, moment FROM counted)
)
SELECT nullif(project, -1) AS project_id, min(moment) AS active_from,
       CASE WHEN max(moment) < TIMESTAMP '2017-07-01' THEN max(moment) + INTERVAL 1 MONTH END AS expired_at,
       max(created_at) AS last_commit_at, count(DISTINCT id) AS n_commits
FROM counted JOIN numbered USING (project, moment) GROUP BY project, run
"""
STREAMING_COMMIT_RATINGS_SQL = f"""
SELECT committer_id AS user_id, project_id AS repo_id, project_id AS source_project_id, commits,
       log10(commits) AS log10_commits FROM ({PR.LIVE_COMMIT_COUNTS_SQL}) l WHERE commits > 5
UNION ALL
SELECT l.committer_id, p.forked_from, l.project_id, l.commits, log10(l.commits)
FROM ({PR.LIVE_COMMIT_COUNTS_SQL}) l JOIN projects p ON p.id = l.project_id AND p.owner_id = l.committer_id
WHERE p.forked_from IS NOT NULL AND l.commits > 5
"""
