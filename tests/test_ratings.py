"""Rating jobs against their plain-SQL statements, plus the split laws."""

import math

import pytest
from pyspark.sql import functions as F

from repolens.plans import ratings as P
from tests.conftest import assert_same_rows, duck

CASES = [
    (P.commit_counts, P.COMMIT_COUNTS_SQL),
    (P.live_commit_counts, P.LIVE_COMMIT_COUNTS_SQL),
    (P.fork_credit, P.FORK_CREDIT_SQL),
    (P.final_commit_counts_merged, P.FINAL_COMMIT_COUNTS_MERGED_SQL),
    (P.deleted_parent_credit_count, P.DELETED_PARENT_CREDIT_COUNT_SQL),
    (P.commit_ratings, P.COMMIT_RATINGS_SQL),
    (P.commit_rating_histogram, P.COMMIT_RATING_HISTOGRAM_SQL),
    (P.ratings_csv_roundtrip, P.RATINGS_CSV_ROUNDTRIP_SQL),
    (P.ratings_bulk_load, P.RATINGS_BULK_LOAD_SQL),
    (P.fork_signals, P.FORK_SIGNALS_SQL),
    (P.own_star_ratings, P.OWN_STAR_RATINGS_SQL),
    (P.owned_and_starred_count, P.OWNED_AND_STARRED_COUNT_SQL),
    (P.star_ratings_split, P.STAR_RATINGS_SPLIT_SQL),
    (P.rating_distribution, P.RATING_DISTRIBUTION_SQL),
    (P.item_coverage, P.ITEM_COVERAGE_SQL),
    (P.tsv_export_roundtrip, P.TSV_EXPORT_ROUNDTRIP_SQL),
    (P.quoted_csv_roundtrip, P.QUOTED_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def test_random_split_is_exact_and_complete(spark, sf001):
    split = P.commit_ratings_random_split(spark, sf001)
    ratings = P.commit_ratings(spark, sf001)
    n = ratings.count()
    assert split.drop("split").exceptAll(ratings).count() == 0
    assert ratings.exceptAll(split.drop("split")).count() == 0
    assert split.filter(F.col("split") == "test").count() == math.ceil(n * 0.33)


def test_random_split_ignores_partitioning(spark, sf001, tmp_path):
    from repolens.operators.splits import random_split_exact

    rows = P.commit_rating_table(spark, sf001)
    keys = ["user_id", "repo_id", "source_project_id"]
    a = random_split_exact(rows.repartition(3), keys, seed=7, num_partitions=5)
    b = random_split_exact(rows.repartition(11), keys, seed=7, num_partitions=2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_weighted_split_bounds(spark, sf001):
    parts = P.weighted_random_split(spark, sf001)
    n = parts.count()
    counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    for name, w in (("train", 0.6), ("test", 0.2), ("validation", 0.2)):
        assert abs(counts.get(name, 0) - w * n) <= 4 * math.sqrt(n)
    again = P.weighted_random_split(spark, sf001)
    assert parts.exceptAll(again).count() == 0


def test_ordered_cut_uses_double_arithmetic(spark):
    from repolens.operators.splits import ordered_split

    df = spark.range(1000).withColumnRenamed("id", "k")
    split = ordered_split(df, [F.col("k")], 0.33, num_partitions=7)
    train = split.filter(F.col("split") == "train")
    assert train.count() == 669
    assert train.agg(F.max("k")).first()[0] == 668


def test_malformed_rating_line_fails(spark, tmp_path):
    from repolens.sources.text import read_ratings_csv

    path = tmp_path / "r.csv"
    path.write_text("user_id,repo_id,log10_commits\n1,2,0.5\nuser_id,repo_id,log10_commits\n3,x,0.1\n")
    with pytest.raises(Exception):
        read_ratings_csv(spark, str(path)).collect()
    path.write_text("user_id,repo_id,log10_commits\n1,2,0.5\nuser_id,repo_id,log10_commits\n3,4,0.25\n")
    assert sorted(tuple(r) for r in read_ratings_csv(spark, str(path)).collect()) == [(1, 2, 0.5), (3, 4, 0.25)]


def test_times_survive_a_text_export_in_any_zone(spark, tmp_path):
    from repolens.sources import text as X

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in that zone on this day.
        df = spark.sql("SELECT timestamp_ntz'2016-03-13 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2016-03-13 02:30:00.000120' UNION ALL SELECT NULL")
        X.write_tsv(df, str(tmp_path / "times"))
        back = X.read_tsv(spark, str(tmp_path / "times"), df.schema)
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exports_and_previews_match_sql(spark, sf001):
    from repolens.plans import ratings as R
    from repolens.plans import subsets as S
    from tests.conftest import assert_same_rows, duck

    assert_same_rows(R.count_table_exports(spark, sf001), duck(sf001), R.COUNT_TABLE_EXPORTS_SQL)
    assert_same_rows(R.rating_preview(spark, sf001), duck(sf001), R.RATING_PREVIEW_SQL)
    assert_same_rows(S.repos_of_logins(spark, sf001), duck(sf001), S.REPOS_OF_LOGINS_SQL)


def test_star_estimates_are_within_their_bound(spark, sf001):
    from repolens.plans import profiling as P

    exact = {r.repo_id: r.stars for r in P.stars_per_repo(spark, sf001).collect()}
    estimates = {r.repo_id: r.stars_estimate for r in P.approx_stars_per_repo(spark, sf001).collect()}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[k] - n) <= 0.15 * n for k, n in exact.items())
