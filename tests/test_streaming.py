"""Streaming jobs on small streams built by the test, with restarts."""

from datetime import datetime

from fundscope.plans import exploration
from fundscope.session import scratch_path, table_path
from fundscope.sources.campaigns import PROJECT_COLUMNS, current_projects
from fundscope.streaming import latest
from tests.conftest import data_dir

SCHEMA = ("project_id long, binary_state string, year int, month int, day int, location_country string, "
          "category_name string, goal_USD double, blurb string, blurb_length int, backers_count long, "
          "days_to_deadline int, staff_pick boolean, spotlight boolean, usd_pledged double, "
          "scraped_at timestamp_ntz")


def row(pid, state, year, day, backers):
    # Made-up campaign rows for the test.
    return (pid, state, year, 1, 1, "AA", "art/x", 100.0, "text", 1, backers, 30, False, False,
            float(backers), datetime(2020, 1, day))


BATCHES = [
    [row(1, "failed", 2015, 2, 0), row(2, "successful", 2016, 3, 5)],
    [row(1, "successful", 2015, 5, 9), row(3, "failed", 2017, 4, 0)],
    [row(1, "failed", 2015, 3, 1), row(2, "successful", 2016, 3, 5)],   # late row, exact repeat
    [row(3, "successful", 2018, 9, 7), row(4, " Successful ", 2018, 1, 2)],
]


def _write_batches(spark, landing, batches):
    for b in batches:
        spark.createDataFrame(b, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _expected_current(spark):
    rows = [r for b in BATCHES for r in b]
    return sorted(tuple(r) for r in current_projects(spark.createDataFrame(rows, SCHEMA)).collect())


def test_latest_projects_with_restart(spark):
    run = scratch_path(spark, "test-stream-latest")
    schema = spark.createDataFrame([], SCHEMA).schema
    _write_batches(spark, f"{run}/landing", BATCHES[:2])
    latest.run_latest_projects(latest.campaign_stream(spark, f"{run}/landing", schema),
                               f"{run}/ck", f"{run}/out")
    _write_batches(spark, f"{run}/landing", BATCHES[2:])
    latest.run_latest_projects(latest.campaign_stream(spark, f"{run}/landing", schema),
                               f"{run}/ck", f"{run}/out")
    got = sorted(tuple(r) for r in latest.read_latest_projects(spark, f"{run}/out").select(*PROJECT_COLUMNS).collect())
    assert got == _expected_current(spark)


def test_success_by_year_with_restart(spark):
    run = scratch_path(spark, "test-stream-years")
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (BATCHES[:1], BATCHES[1:3], BATCHES[3:]):
        _write_batches(spark, f"{run}/landing", part)
        latest.run_latest_projects(latest.campaign_stream(spark, f"{run}/landing", schema),
                                   f"{run}/ck", f"{run}/out", latest.YEAR_COLUMNS)
    got = {r["year"]: (r["n"], r["success_rate"]) for r in latest.read_success_by_year(spark, f"{run}/out").collect()}
    # Project 1 counts by its 2020-01-05 success, project 3 moved to 2018.
    assert got == {2015: (1, 1.0), 2016: (1, 1.0), 2018: (2, 1.0)}


def test_jobs_follow_the_campaign_table(spark):
    run = scratch_path(spark, "test-stream-table")
    for part in (BATCHES[:2], BATCHES[2:]):
        _write_batches(spark, f"{run}/campaigns.parquet", part)
        got = sorted(map(tuple, latest.stream_current_projects(spark, run).collect()))
    assert got == _expected_current(spark)
    log = f"{table_path(spark, 'stream_current_projects', run)}/changes"
    batches = spark.read.parquet(log).select("batch").distinct().count()
    latest.stream_current_projects(spark, run)
    assert batches == spark.read.parquet(log).select("batch").distinct().count() == 2


def test_rewritten_single_file_is_read_again(spark, tmp_path):
    for n in (1, 2, len(BATCHES)):
        rows = spark.createDataFrame([r for b in BATCHES[:n] for r in b], SCHEMA)
        rows.toPandas().to_parquet(tmp_path / "campaigns.parquet", coerce_timestamps="us")
        for streamed, batch in ((latest.stream_current_projects, exploration.current_projects),
                                (latest.streaming_success_by_year, exploration.success_by_year)):
            got, want = streamed(spark, str(tmp_path)).collect(), batch(spark, str(tmp_path)).collect()
            assert sorted(map(str, got)) == sorted(map(str, want))


def test_streamed_tables_equal_batch_jobs(spark):
    folder = data_dir("sf0.001")
    for streamed, batch in ((latest.stream_current_projects, exploration.current_projects),
                            (latest.streaming_success_by_year, exploration.success_by_year)):
        got, want = streamed(spark, folder), batch(spark, folder)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
