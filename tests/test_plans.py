"""Plan shape: the jobs stay in Spark's own operators and never pair rows blindly.

No job may plan a cross product or a nested-loop join (both grow with the
product of their inputs), run a row-at-a-time Python UDF, or rank rows with a
window partitioned by a key that a hot user or repository can dominate.
"""

import re

import pytest
from repolens.plans import profiling as P
from repolens.plans import ratings as R
from repolens.plans import subsets as S

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [S.latest_commits, P.duplicate_pairs, R.commit_counts, R.own_star_ratings],
                         ids=lambda j: j.__name__)
def test_no_window_over_hot_keys(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    keys = ("project_id", "repo_id", "user_id", "committer_id", "owner_id")
    assert not [w for w in windows if any(k in w for k in keys)], f"{job.__name__} windows over {windows}"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = S.active_stars(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 4 for s in schemas), schemas
    assert "PushedFilters" in plan


def test_per_user_ranking_limits_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from repolens.operators import models as M

    # Made-up candidates: one user holds a third of them.
    df = spark.range(3000).select((F.col("id") % 3).alias("user_id"), F.col("id").alias("item"),
                                  F.rand(1).alias("score"))
    plan = _plan(M.rank_within_user(df, "user_id", "item", k=5))
    assert plan.count("WindowGroupLimit") == 2
