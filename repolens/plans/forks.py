"""Fork jobs: every repository with the original one it descends from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import forks as Fk
from repolens.sources.tables import load_tables


def fork_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's origin, its distance from it and the size of the family.

    Recommendations can be held against it: a repository that shares its
    origin with one of the user's own is a fork of known work, not a find.
    """
    return Fk.fork_origins(load_tables(spark, tables_dir).projects)


# Walks parent by parent; a walk longer than there are forks runs in a circle.
FORK_ORIGINS_SQL = """
WITH RECURSIVE forks AS (SELECT id, forked_from FROM projects WHERE forked_from IS NOT NULL),
walk AS (
  SELECT id AS repo_id, id AS place, 0 AS depth FROM projects
  UNION ALL
  SELECT w.repo_id, f.forked_from, w.depth + 1 FROM walk w JOIN forks f ON f.id = w.place
  WHERE w.depth <= (SELECT count(*) FROM forks)
),
ends AS (SELECT repo_id, place AS origin_id, depth FROM walk WHERE place NOT IN (SELECT id FROM forks)),
sizes AS (SELECT origin_id, count(*) AS family_size FROM ends GROUP BY origin_id)
SELECT p.id AS repo_id, e.origin_id, e.depth,
       CASE WHEN e.origin_id IS NOT NULL THEN e.origin_id NOT IN (SELECT id FROM projects) END AS origin_missing,
       s.family_size
FROM projects p LEFT JOIN ends e ON e.repo_id = p.id LEFT JOIN sizes s ON s.origin_id = e.origin_id
"""
