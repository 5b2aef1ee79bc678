"""Streaming jobs: final tables equal the batch results, across restarts and batchings."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from repolens.functions.predicates import minus_months
from repolens.plans import subsets as PS
from repolens.sources.tables import SCHEMAS, read_table
from repolens.streaming import jobs as J
from repolens.streaming.keyed_sink import batch_writer, read_current
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_results_equal_batch(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    con = duck(d)
    assert_same_rows(J.streaming_commit_counts(spark, d, str(tmp_path / "cc")), con, J.STREAMING_COMMIT_COUNTS_SQL)
    assert_same_rows(J.streaming_star_counts(spark, d, str(tmp_path / "sc")), con, J.STREAMING_STAR_COUNTS_SQL)
    assert_same_rows(J.streaming_active_projects(spark, d, str(tmp_path / "ap")), con, J.STREAMING_ACTIVE_PROJECTS_SQL)
    assert_same_rows(J.streaming_commit_ratings(spark, d, str(tmp_path / "cr")), con, J.STREAMING_COMMIT_RATINGS_SQL)
    assert_same_rows(J.activity_expiry_stream(spark, d, str(tmp_path / "ae")), con, J.ACTIVITY_EXPIRY_SQL)


@pytest.mark.parametrize("job, table, sql, options", [
    (J.streaming_commit_counts, "commits", J.STREAMING_COMMIT_COUNTS_SQL, {}),
    (J.streaming_star_counts, "watchers", J.STREAMING_STAR_COUNTS_SQL, {}),
    (J.streaming_active_projects, "commits", J.STREAMING_ACTIVE_PROJECTS_SQL, {}),
    (J.streaming_commit_ratings, "commits", J.STREAMING_COMMIT_RATINGS_SQL, {"projects_dir": True}),
    (J.activity_expiry_stream, "commits", J.ACTIVITY_EXPIRY_SQL, {}),
])
def test_restart_with_repeats_in_later_batches(spark, sf001, tmp_path, job, table, sql, options):
    rows, folder, work = read_table(spark, sf001, table), tmp_path / "in", str(tmp_path / "work")
    options = {name: sf001 for name in options}
    half = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 0
    rows.filter(half).repartition(2).write.parquet(str(folder / table))
    job(spark, str(folder), work, files_per_batch=1, **options)
    # After the restart every row arrives, those of the first run for the second time.
    rows.repartition(2).write.mode("append").parquet(str(folder / table))
    # The table keeps its number of partitions, whatever the new session's setting.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert_same_rows(job(spark, str(folder), work, files_per_batch=1, **options), duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_keyed_table_keeps_one_row_per_key_and_ignores_replays(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k bigint, v string"
    batches = [[(1, "a"), (2, "a"), (None, "a")], [(2, "b"), (3, "b")], [], [(None, "d"), (1, "d")]]
    for run in (batches[:2], batches):
        write = batch_writer(table, ["k"])
        for number, rows in enumerate(run):
            write(spark.createDataFrame(rows, schema), number)
    write(spark.createDataFrame([(1, "late")], schema), 1)
    assert {tuple(r) for r in read_current(spark, table, schema).collect()} == {(1, "d"), (2, "b"), (3, "b"), (None, "d")}
    assert read_current(spark, table, schema).count() == 4
    assert read_current(spark, str(tmp_path / "none"), schema).count() == 0


def test_replay_restores_partitions_lost_in_an_interrupted_overwrite(spark, tmp_path):
    table, schema = tmp_path / "t", "k bigint, v string"
    write = batch_writer(str(table), ["k"])
    write(spark.createDataFrame([(i, "a") for i in range(50)], schema), 0)
    changes = spark.createDataFrame([(i, "b") for i in range(0, 50, 9)], schema)
    write(changes, 1)
    # An overwrite removes a partition before it moves the new one into place; stop it there.
    replaced = spark.read.parquet(str(table / "merged" / "1")).select("key_part").distinct().collect()
    lost = [next((table / "rows").glob(f"*/key_part={r[0]}")) for r in replaced[:3]]
    for folder in lost:
        shutil.rmtree(folder)
    batch_writer(str(table), ["k"])(changes, 1)
    want = {(i, "b" if i % 9 == 0 else "a") for i in range(50)}
    assert len(lost) == 3 and {tuple(r) for r in read_current(spark, str(table), schema).collect()} == want


def test_projects_expire_as_time_moves_on_without_new_commits(spark, tmp_path):
    day = datetime.fromisoformat
    times = {  # project 1 is active twice, 2 starts exactly on a moment, 3 before the first moment
        1: ["2015-01-10", "2015-02-20", "2016-01-05"], 2: ["2015-03-01"], 3: ["2007-11-15", "2008-01-31T23:59:59"],
    }
    commits = [(p, day(t)) for p, ts in times.items() for t in ts]
    folder, work = tmp_path / "in", str(tmp_path / "work")

    def arrive(rows, first_id):
        data = [(first_id + i, None, None, None, p, t) for i, (p, t) in enumerate(rows)]
        spark.createDataFrame(data, SCHEMAS["commits"]).write.mode("append").parquet(str(folder / "commits"))

    def active(as_of):
        runs = J.activity_expiry_stream(spark, str(folder), work, as_of=as_of)
        return {r.project_id for r in runs.where("expired_at IS NULL").collect()}

    def expected(as_of):
        return {p for p, t in commits if minus_months(as_of, 3) < t < as_of}

    moments = [day(m) for m in ("2008-02-01", "2008-04-01", "2008-05-01", "2015-05-01", "2015-06-01", "2016-04-01", "2016-05-01")]
    arrive(commits, 1)
    assert [active(m) for m in moments] == [expected(m) for m in moments]
    late = [(1, day("2015-05-31")), (1, day("2015-08-02")), (1, day("2015-10-30"))]
    commits += late
    arrive(late, 100)
    assert [active(m) for m in moments] == [expected(m) for m in moments]
    joined = J.activity_expiry_stream(spark, str(folder), work).where("project_id = 1").collect()
    assert [(r.active_from, r.expired_at, r.n_commits) for r in joined] == [(day("2015-02-01"), day("2016-05-01"), 6)]


def test_active_stream_matches_recent_subset(spark, sf001, tmp_path):
    ids = {r[0] for r in J.streaming_active_projects(spark, sf001, str(tmp_path / "a")).select("project_id").collect()}
    window = PS.recent_commits(spark, sf001).filter(F.col("created_at") < F.lit("2017-07-01").cast("timestamp_ntz"))
    assert ids == {r[0] for r in window.select("project_id").distinct().collect()}
