"""Rating jobs: commit counts and fork credit, implicit and explicit ratings, splits.

Jobs with hand-off files write them under ``out_dir`` (a fresh folder under
the session's shared checkpoint folder when not given). Ratings that feed
several outputs are written once as Parquet and read back, so the upstream
aggregation runs once and later stages start from a short lineage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import profiling as Pr
from repolens.operators import ratings as R
from repolens.operators import splits as Sp
from repolens.operators import subsets as S
from repolens.plans import subsets as PS
from repolens.operators.profiling import first_rows
from repolens.plans.profiling import STARS_PER_REPO_SQL, stars_per_repo
from repolens.plans.settings import COMMIT_THRESHOLD, PINNED_USERS, SEED
from repolens.sources import text as X
from repolens.sources.tables import SCHEMAS, load_tables
from repolens.workspace import materialize, new_run_dir

RATING_FILE_COLUMNS = ("user_id", "repo_id", "log10_commits")
STAR_FILE_COLUMNS = ("user_id", "repo_id", "rating")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


# --- commit counts and fork credit -----------------------------------------------------------


def commit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commits per (project, committer)."""
    return R.commit_counts(load_tables(spark, tables_dir).commits)


COMMIT_COUNTS_SQL = """
SELECT project_id, committer_id, count(DISTINCT id) AS commits
FROM commits WHERE committer_id IS NOT NULL GROUP BY project_id, committer_id
"""


def live_commit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit counts on live projects."""
    t = load_tables(spark, tables_dir)
    return R.live_commit_counts(R.commit_counts(t.commits), t.projects)


LIVE_COMMIT_COUNTS_SQL = f"""
SELECT c.* FROM ({COMMIT_COUNTS_SQL}) c
WHERE c.project_id IN (SELECT id FROM projects WHERE coalesce(deleted <> 1, false))
"""


def fork_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fork owner's commits on the fork, credited to the fork's direct parent."""
    t = load_tables(spark, tables_dir)
    return R.fork_credit(R.live_commit_counts(R.commit_counts(t.commits), t.projects), t.projects)


FORK_CREDIT_SQL = f"""
SELECT p.forked_from AS project_id, l.committer_id, l.commits
FROM ({LIVE_COMMIT_COUNTS_SQL}) l JOIN projects p
  ON p.id = l.project_id AND p.owner_id = l.committer_id
WHERE p.forked_from IS NOT NULL
"""


def final_commit_counts_merged(spark: SparkSession, tables_dir: str, threshold: int = COMMIT_THRESHOLD) -> DataFrame:
    """Direct plus credited commits per (project, committer), summed, above the threshold."""
    t = load_tables(spark, tables_dir)
    live = R.live_commit_counts(R.commit_counts(t.commits), t.projects)
    return R.final_commit_counts(live, R.fork_credit(live, t.projects), threshold, merge=True)


FINAL_COMMIT_COUNTS_MERGED_SQL = f"""
SELECT project_id, committer_id, sum(commits)::BIGINT AS commits FROM (
  SELECT * FROM ({LIVE_COMMIT_COUNTS_SQL}) a UNION ALL SELECT * FROM ({FORK_CREDIT_SQL}) b
) GROUP BY project_id, committer_id HAVING sum(commits) > 5
"""


def deleted_parent_credit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of fork credit rows whose parent is marked deleted."""
    t = load_tables(spark, tables_dir)
    credit = R.fork_credit(R.live_commit_counts(R.commit_counts(t.commits), t.projects), t.projects)
    deleted = t.projects.filter(F.col("deleted") == 1).select("id")
    return S.keep_if_in(credit, "project_id", deleted).agg(F.count(F.lit(1)).alias("n"))


DELETED_PARENT_CREDIT_COUNT_SQL = f"""
SELECT count(*) AS n FROM ({FORK_CREDIT_SQL}) c
WHERE c.project_id IN (SELECT id FROM projects WHERE deleted = 1)
"""


# --- implicit ratings ------------------------------------------------------------------------


def commit_rating_table(spark: SparkSession, tables_dir: str, threshold: int = COMMIT_THRESHOLD) -> DataFrame:
    """Implicit ratings with their source project (lazy; see :func:`commit_ratings`)."""
    t = load_tables(spark, tables_dir)
    return R.commit_rating_rows(t.commits, t.projects, threshold)


def commit_ratings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, threshold: int = COMMIT_THRESHOLD,
    test_size: float = 0.33, seed: int = SEED,
) -> DataFrame:
    """Implicit ratings, with the hand-off file and a seeded train/test split written.

    Writes ``ratings`` (user_id, repo_id, log10_commits with a header) and the
    ``train`` and ``test`` files of :func:`commit_ratings_random_split`.
    """
    out = _out(spark, out_dir, "commit_ratings")
    rows = materialize(commit_rating_table(spark, tables_dir, threshold), f"{out}/table")
    X.write_ratings_csv(rows, f"{out}/ratings", RATING_FILE_COLUMNS)
    _write_random_split(rows, out, test_size, seed)
    return rows.drop("source_project_id")


COMMIT_RATINGS_SQL = f"""
SELECT committer_id AS user_id, project_id AS repo_id, commits, log10(commits) AS log10_commits
FROM (SELECT * FROM ({LIVE_COMMIT_COUNTS_SQL}) a UNION ALL SELECT * FROM ({FORK_CREDIT_SQL}) b) r
WHERE commits > 5
"""


def _split_rows(rows: DataFrame, test_size: float, seed: int) -> DataFrame:
    return Sp.random_split_exact(rows, ["user_id", "repo_id", "source_project_id"], test_size, seed)


def _write_random_split(rows: DataFrame, out: str, test_size: float, seed: int) -> DataFrame:
    split = materialize(_split_rows(rows, test_size, seed), f"{out}/split")
    for side in ("train", "test"):
        X.write_ratings_csv(split.filter(F.col("split") == side), f"{out}/{side}", RATING_FILE_COLUMNS)
    return split


def commit_ratings_random_split(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, test_size: float = 0.33, seed: int = SEED,
) -> DataFrame:
    """Seeded shuffle of the implicit ratings into train and an exactly sized test side."""
    out = _out(spark, out_dir, "commit_ratings_random_split")
    rows = materialize(commit_rating_table(spark, tables_dir), f"{out}/table")
    split = _write_random_split(rows, out, test_size, seed)
    return split.select("user_id", "repo_id", "commits", "log10_commits", "split")


def weighted_random_split(
    spark: SparkSession, tables_dir: str, weights: Iterable[float] = (0.6, 0.2, 0.2), seed: int = SEED
) -> DataFrame:
    """Each implicit rating drawn independently into train, test or validation."""
    rows = commit_rating_table(spark, tables_dir)
    parts = Sp.random_split_weighted(rows, ["user_id", "repo_id", "source_project_id"], tuple(weights), seed=seed)
    return parts.select("user_id", "repo_id", "commits", "log10_commits", "part")


def commit_rating_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of log10 commit ratings, min to max."""
    return Pr.histogram(commit_rating_table(spark, tables_dir), "log10_commits", bins)


COMMIT_RATING_HISTOGRAM_SQL = f"""
WITH v AS (SELECT log10_commits AS v FROM ({COMMIT_RATINGS_SQL}) r),
s AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS cnt, (max(v) - min(v)) / 50 AS w FROM v),
e AS (SELECT b::INT AS bin, mn + (b - 1) * w AS lo, mn + b * w AS hi, mx FROM s, range(1, 51) t(b) WHERE mx > mn)
SELECT e.bin, e.lo, e.hi,
  (SELECT count(*) FROM v WHERE v.v >= e.lo AND (v.v < e.hi OR (e.bin = 50 AND v.v <= e.mx))) AS n
FROM e
UNION ALL SELECT 1, mn, mx, cnt FROM s WHERE mx = mn
"""


def ratings_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the implicit ratings as headed CSV files and read them back, header lines dropped."""
    out = _out(spark, out_dir, "ratings_csv_roundtrip")
    rows = materialize(commit_rating_table(spark, tables_dir), f"{out}/table")
    X.write_ratings_csv(rows.repartition(4), f"{out}/ratings", RATING_FILE_COLUMNS)
    return X.read_ratings_csv(spark, f"{out}/ratings")


RATINGS_CSV_ROUNDTRIP_SQL = f"""
SELECT user_id, repo_id, log10_commits FROM ({COMMIT_RATINGS_SQL}) r
"""


def ratings_bulk_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table: str = "commit_rating_load"
) -> DataFrame:
    """Load the ratings hand-off file into its own SQL table with a DOUBLE rating column.

    The table lives in the session catalog, stored as Parquet under ``out_dir``;
    the header line is skipped and the rating is never rounded.
    """
    out = _out(spark, out_dir, "ratings_bulk_load")
    rows = materialize(commit_rating_table(spark, tables_dir), f"{out}/table")
    X.write_ratings_csv(rows, f"{out}/ratings", RATING_FILE_COLUMNS)
    return bulk_load_ratings(spark, f"{out}/ratings", table, f"{out}/{table}")


def bulk_load_ratings(spark: SparkSession, csv_path: str, table: str, location: str) -> DataFrame:
    """Create ``table (user_id BIGINT, repo_id BIGINT, log10_commits DOUBLE)`` and load the file."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} (user_id BIGINT, repo_id BIGINT, log10_commits DOUBLE) "
        f"USING parquet LOCATION '{location}'"
    )
    X.read_ratings_csv(spark, csv_path).write.insertInto(table)
    return spark.table(table)


RATINGS_BULK_LOAD_SQL = RATINGS_CSV_ROUNDTRIP_SQL


# --- explicit (own/star) ratings -------------------------------------------------------------


def fork_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fork as a weight-4 signal from its owner to the parent repository."""
    return R.fork_signals(load_tables(spark, tables_dir).projects)


FORK_SIGNALS_SQL = """
SELECT owner_id AS user_id, forked_from AS repo_id, created_at, 4 AS forked
FROM projects WHERE forked_from IS NOT NULL AND owner_id IS NOT NULL
"""


def own_star_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings 2 (star), 4 (own) or 6 (both) over all users and non-deleted repositories."""
    t = load_tables(spark, tables_dir)
    return R.all_user_own_star_ratings(t.projects, t.watchers)


def _own_star_sql(repos: str, stars: str) -> str:
    return f"""
WITH repos AS ({repos}),
owns AS (SELECT owner_id AS user_id, id AS repo_id, created_at FROM repos WHERE owner_id IS NOT NULL),
stars AS ({stars})
SELECT coalesce(o.user_id, s.user_id) AS user_id, coalesce(o.repo_id, s.repo_id) AS repo_id,
  (CASE WHEN o.user_id IS NOT NULL THEN 4 ELSE 0 END)::INT AS owned,
  (CASE WHEN s.user_id IS NOT NULL THEN 2 ELSE 0 END)::INT AS starred,
  ((CASE WHEN o.user_id IS NOT NULL THEN 4 ELSE 0 END) + (CASE WHEN s.user_id IS NOT NULL THEN 2 ELSE 0 END))::INT
    AS rating,
  CASE WHEN s.user_id IS NOT NULL THEN s.created_at ELSE o.created_at END AS created_at
FROM owns o FULL OUTER JOIN stars s ON o.user_id = s.user_id AND o.repo_id = s.repo_id
"""


OWN_STAR_RATINGS_SQL = _own_star_sql(
    "SELECT * FROM projects WHERE deleted IS DISTINCT FROM 1",
    "SELECT user_id, repo_id, min(created_at) AS created_at FROM watchers "
    "WHERE repo_id IN (SELECT id FROM repos) GROUP BY user_id, repo_id",
)


def owned_and_starred_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs carrying both signals: owners who starred their own repository."""
    return own_star_ratings(spark, tables_dir).agg(F.count_if(F.col("rating") == 6).alias("n_pairs"))


OWNED_AND_STARRED_COUNT_SQL = f"""
SELECT count(*) AS n_pairs FROM ({OWN_STAR_RATINGS_SQL}) r WHERE rating = 6
"""


def cohort_star_ratings(spark: SparkSession, tables_dir: str, pinned: Iterable[int] = PINNED_USERS) -> DataFrame:
    """Own/star ratings of the engaged cohort plus the pinned users (lazy, unsplit)."""
    t = load_tables(spark, tables_dir)
    members, stars = PS.cohort_members_and_stars(spark, tables_dir, pinned)
    repos = S.cohort_repos(t.projects, members, stars)
    return R.cohort_own_star_ratings(repos, stars).select("user_id", "repo_id", "rating", "created_at")


def star_ratings_split(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, test_size: float = 0.33,
    pinned: Iterable[int] = PINNED_USERS,
) -> DataFrame:
    """Cohort own/star ratings split by time: the first 67% train, the rest test.

    Writes ``train`` and ``test`` files (user_id, repo_id, rating with a header)
    and returns the split table, read back from Parquet.
    """
    out = _out(spark, out_dir, "star_ratings_split")
    rated = cohort_star_ratings(spark, tables_dir, pinned)
    order = [F.col("created_at").asc_nulls_first(), F.col("user_id"), F.col("repo_id")]
    split = materialize(Sp.ordered_split(rated, order, test_size), f"{out}/split")
    for side in ("train", "test"):
        X.write_ratings_csv(split.filter(F.col("split") == side), f"{out}/{side}", STAR_FILE_COLUMNS)
    return split.select("user_id", "repo_id", "rating", "created_at", "split")


_ENGAGED_IDS = """
SELECT u.id FROM users u
WHERE coalesce(u.fake <> 1, false) AND coalesce(u.deleted <> 1, false)
  AND u.id IN (SELECT user_id FROM watchers GROUP BY user_id HAVING count(DISTINCT repo_id) >= 5)
  AND u.id IN (SELECT owner_id FROM projects WHERE owner_id IS NOT NULL GROUP BY owner_id
               HAVING count(*) >= 1 AND count(*) < 50)
UNION SELECT id FROM users WHERE id IN (3, 4, 5)
"""

_COHORT_STARS = f"""
SELECT user_id, repo_id, min(created_at) AS created_at FROM watchers
WHERE user_id IN ({_ENGAGED_IDS}) AND repo_id IN (SELECT id FROM projects WHERE coalesce(deleted <> 1, false))
GROUP BY user_id, repo_id
"""

_COHORT_RATINGS_SQL = _own_star_sql(
    f"""SELECT * FROM projects
    WHERE (owner_id IN ({_ENGAGED_IDS}) OR id IN (SELECT repo_id FROM ({_COHORT_STARS}) cs))
      AND deleted IS DISTINCT FROM 1""",
    _COHORT_STARS,
)

STAR_RATINGS_SPLIT_SQL = f"""
WITH r AS ({_COHORT_RATINGS_SQL}), n AS (SELECT count(*) AS n FROM r)
SELECT user_id, repo_id, rating, created_at,
  CASE WHEN row_number() OVER (ORDER BY created_at NULLS FIRST, user_id, repo_id) - 1
            < floor(n.n * (1 - 0.33::DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM r, n
"""


def rating_distribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per rating value, overall and in each side of the time split."""
    split = star_ratings_split(spark, tables_dir, out_dir)
    return Pr.value_distribution(split, "rating", by="split").select(
        "split", "rating", F.col("n").cast("bigint").alias("n")
    )


RATING_DISTRIBUTION_SQL = f"""
WITH s AS ({STAR_RATINGS_SPLIT_SQL})
SELECT split, rating, count(*) AS n FROM s GROUP BY split, rating
UNION ALL SELECT 'all', rating, count(*) FROM s GROUP BY rating
"""


def item_coverage(spark: SparkSession, tables_dir: str, pinned: Iterable[int] = PINNED_USERS) -> DataFrame:
    """Distinct cohort repositories beside distinct rated repositories."""
    t = load_tables(spark, tables_dir)
    members, stars = PS.cohort_members_and_stars(spark, tables_dir, pinned)
    repos = S.cohort_repos(t.projects, members, stars)
    rated = R.cohort_own_star_ratings(repos, stars)
    tagged = repos.select(F.lit(1).alias("_side"), F.col("id").alias("_v")).unionByName(
        rated.select(F.lit(2).alias("_side"), F.col("repo_id").alias("_v"))
    )
    return tagged.agg(
        F.count_distinct(F.when(F.col("_side") == 1, F.col("_v"))).alias("n_repos"),
        F.count_distinct(F.when(F.col("_side") == 2, F.col("_v"))).alias("n_rated_items"),
    )


ITEM_COVERAGE_SQL = f"""
SELECT (SELECT count(DISTINCT id) FROM projects
        WHERE (owner_id IN ({_ENGAGED_IDS}) OR id IN (SELECT repo_id FROM ({_COHORT_STARS}) cs))
          AND deleted IS DISTINCT FROM 1) AS n_repos,
       (SELECT count(DISTINCT repo_id) FROM ({_COHORT_RATINGS_SQL}) r) AS n_rated_items
"""


def tsv_export_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export repositories as escaped, headed TSV with \\N for NULL and read them back."""
    out = _out(spark, out_dir, "tsv_export_roundtrip")
    cols = ["id", "url", "owner_id", "name", "language", "created_at", "forked_from"]
    repos = load_tables(spark, tables_dir).projects.select(*cols)
    X.write_tsv(repos, f"{out}/repos")
    return X.read_tsv(spark, f"{out}/repos", repos.schema)


TSV_EXPORT_ROUNDTRIP_SQL = """
SELECT id, url, owner_id, name, language, created_at, forked_from FROM projects
"""


def quoted_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export users as fully quoted CSV with a header and read them back unchanged."""
    out = _out(spark, out_dir, "quoted_csv_roundtrip")
    X.write_quoted_csv(load_tables(spark, tables_dir).users, f"{out}/users")
    return X.read_quoted_csv(spark, f"{out}/users", SCHEMAS["users"])


QUOTED_CSV_ROUNDTRIP_SQL = "SELECT * FROM users"


def rating_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first own and star ratings by user and repository."""
    return first_rows(own_star_ratings(spark, tables_dir), ["user_id", "repo_id"], n)


RATING_PREVIEW_SQL = f"SELECT * FROM ({OWN_STAR_RATINGS_SQL}) ORDER BY user_id, repo_id LIMIT 10"


def count_table_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export commit counts and stars per repository as headed TSV and read both back.

    Rows are stacked as (export, repo_id, user_id, n); stars have no user.
    """
    out = _out(spark, out_dir, "count_table_exports")
    counts = commit_rating_table(spark, tables_dir).select("repo_id", "user_id", "commits")
    stars = stars_per_repo(spark, tables_dir).select("repo_id", "stars")
    back = {}
    for name, table in (("commits", counts), ("stars", stars)):
        table = table.select([F.col(c).cast("bigint").alias(c) for c in table.columns])
        X.write_tsv(table, f"{out}/{name}")
        back[name] = X.read_tsv(spark, f"{out}/{name}", table.schema)
    commits = back["commits"].select(F.lit("commits").alias("export"), "repo_id", "user_id", F.col("commits").alias("n"))
    no_user = F.lit(None).cast("bigint").alias("user_id")
    return commits.unionByName(back["stars"].select(F.lit("stars").alias("export"), "repo_id", no_user, F.col("stars").alias("n")))


COUNT_TABLE_EXPORTS_SQL = f"""
SELECT 'commits' AS export, repo_id, user_id, commits AS n FROM ({COMMIT_RATINGS_SQL})
UNION ALL SELECT 'stars', repo_id, NULL, stars FROM ({STARS_PER_REPO_SQL})
"""
