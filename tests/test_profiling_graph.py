"""Profiling, cleaning and graph jobs against plain SQL, plus graph and sketch laws."""

import pytest
from pyspark.sql import functions as F
from repolens.plans import profiling as P


def test_approx_stars_within_error(spark, sf001):
    est = P.approx_stars_per_repo(spark, sf001)
    exact = P.stars_per_repo(spark, sf001)
    both = est.join(exact, "repo_id", "full")
    assert both.filter(F.col("stars").isNull() | F.col("stars_estimate").isNull()).count() == 0
    err = both.select((F.abs(F.col("stars_estimate") - F.col("stars")) / F.col("stars")).alias("e"))
    assert err.agg(F.max("e")).first()[0] <= 0.15
    assert err.agg(F.avg("e")).first()[0] <= 0.05


def test_dedupe_by_key_keeps_first_row_per_key(spark):
    from repolens.operators import profiling as Pr

    df = spark.createDataFrame(
        [(1, 3, "c"), (1, 1, "b"), (1, 1, "a"), (2, None, "x"), (2, 5, "y"), (3, 7, None)],
        "id int, t int, v string",
    )
    got = sorted(tuple(r) for r in Pr.dedupe_by_key(df, ["id"], ["t"]).collect())
    # NULLs sort first in min_by's struct order, as in ORDER BY ... ASC.
    assert got == [(1, 1, "a"), (2, None, "x"), (3, 7, None)]


def test_clean_repos_decodes_text_dump(spark):
    from repolens.operators import profiling as Pr

    raw = spark.createDataFrame(
        [("1", "\\N", "2015-01-02 03:04:05"), ("2", "7", "\\N"), ("3", "", "2016-02-03 00:00:00")],
        "id string, forked_from string, created_at string",
    )
    rows = {r.id: r for r in Pr.clean_repos(raw).collect()}
    assert rows["1"].forked_from is None and rows["2"].forked_from == 7 and rows["3"].forked_from is None
    assert rows["2"].created_at is None and str(rows["1"].created_at) == "2015-01-02 03:04:05"


def test_first_rows_and_find_rows(spark):
    from repolens.operators import profiling as Pr
    from repolens.operators import subsets as S

    df = spark.createDataFrame([(i, f"u{i}") for i in range(10)], "id int, login string")
    assert [r.id for r in Pr.first_rows(df, ["id"], 3).collect()] == [0, 1, 2]
    assert sorted(r.login for r in S.find_rows(df, "login", ["u4", "u7", "nobody"]).collect()) == ["u4", "u7"]
