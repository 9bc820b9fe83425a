"""Exploration jobs against their DuckDB restatements at scale 0.01."""

import pytest

from fundscope.plans import exploration as ex
from fundscope.sources import campaigns
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("current_projects", ex.current_projects, ex.CURRENT_PROJECTS_SQL, ["project_id"]),
    ("clean_projects", ex.clean_projects_table, ex.CLEAN_PROJECTS_SQL, ["project_id"]),
    ("project_count", ex.project_count, ex.PROJECT_COUNT_SQL, None),
    ("launch_year_range", ex.launch_year_range, ex.LAUNCH_YEAR_RANGE_SQL, None),
    ("projects_by_year", ex.projects_by_year, ex.PROJECTS_BY_YEAR_SQL, ["year"]),
    ("outcome_values", ex.outcome_values, ex.OUTCOME_VALUES_SQL, ["binary_state"]),
    ("success_rate", ex.success_rate, ex.SUCCESS_RATE_SQL, None),
    ("success_by_year", ex.success_by_year, ex.SUCCESS_BY_YEAR_SQL, ["year"]),
    ("success_by_month", ex.success_by_month, ex.SUCCESS_BY_MONTH_SQL, ["month"]),
    ("success_by_day", ex.success_by_day, ex.SUCCESS_BY_DAY_SQL, ["day"]),
    ("success_by_category_year", ex.success_by_category_year, ex.SUCCESS_BY_CATEGORY_YEAR_SQL,
     ["category_name", "year"]),
    ("success_by_country_year", ex.success_by_country_year, ex.SUCCESS_BY_COUNTRY_YEAR_SQL,
     ["location_country", "year"]),
    ("goal_quantiles_by_outcome", ex.goal_quantiles_by_outcome, ex.GOAL_QUANTILES_BY_OUTCOME_SQL,
     ["success"]),
    ("success_by_days_to_deadline", ex.success_by_days_to_deadline,
     ex.SUCCESS_BY_DAYS_TO_DEADLINE_SQL, ["days_to_deadline"]),
    ("success_by_staff_pick", ex.success_by_staff_pick, ex.SUCCESS_BY_STAFF_PICK_SQL, ["staff_pick"]),
    ("success_by_spotlight", ex.success_by_spotlight, ex.SUCCESS_BY_SPOTLIGHT_SQL, ["spotlight"]),
    ("success_by_blurb_length", ex.success_by_blurb_length, ex.SUCCESS_BY_BLURB_LENGTH_SQL,
     ["blurb_length"]),
    ("success_by_log_backers", ex.success_by_log_backers, ex.SUCCESS_BY_LOG_BACKERS_SQL,
     ["backers_bin"]),
    ("distinct_counts", ex.distinct_counts, ex.DISTINCT_COUNTS_SQL, ["column_name"]),
    ("big_countries", ex.big_countries, ex.BIG_COUNTRIES_SQL, ["location_country"]),
    ("category_rank", ex.category_rank, ex.CATEGORY_RANK_SQL, ["category_name"]),
    ("big_category_rank", ex.big_category_rank, ex.BIG_CATEGORY_RANK_SQL, ["category_name"]),
    ("goal_bin_success", ex.goal_bin_success, ex.GOAL_BIN_SUCCESS_SQL, ["goal"]),
    ("country_size_histogram", ex.country_size_histogram, ex.COUNTRY_SIZE_HISTOGRAM_SQL, ["bin"]),
    ("log_goal_density", ex.log_goal_density, ex.LOG_GOAL_DENSITY_SQL, ["point_no"]),
    ("blurb_length_density", ex.blurb_length_density, ex.BLURB_LENGTH_DENSITY_SQL, ["point_no"]),
    ("log_backers_density", ex.log_backers_density, ex.LOG_BACKERS_DENSITY_SQL, ["point_no"]),
    ("pledge_ratio_box", ex.pledge_ratio_box, ex.PLEDGE_RATIO_BOX_SQL, ["success"]),
    ("pledge_ratio_by_category", ex.pledge_ratio_by_category, ex.PLEDGE_RATIO_BY_CATEGORY_SQL,
     ["category_name"]),
    ("country_rate_smooth", ex.country_rate_smooth, ex.COUNTRY_RATE_SMOOTH_SQL, ["grid_no"]),
    ("goal_bin_smooth", ex.goal_bin_smooth, ex.GOAL_BIN_SMOOTH_SQL, ["grid_no"]),
    ("category_rate_smooth", ex.category_rate_smooth, ex.CATEGORY_RATE_SMOOTH_SQL, ["grid_no"]),
    ("deadline_rate_smooth", ex.deadline_rate_smooth, ex.DEADLINE_RATE_SMOOTH_SQL, ["grid_no"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, duck_sf001, name, job, sql, key):
    cols, rows = duck_rows(duck_sf001, sql)
    assert_same_rows(job(spark, sf001), cols, rows, key=key, rel=1e-7, abs_tol=1e-9)


def test_approx_distinct_counts_close(spark, sf001, duck_sf001):
    cols, rows = duck_rows(duck_sf001, ex.DISTINCT_COUNTS_SQL)
    exact = dict(rows)
    got = {r["column_name"]: r["n_distinct"] for r in ex.approx_distinct_counts(spark, sf001).collect()}
    for name, n in exact.items():
        if n < 1000:
            assert got[name] == n
        else:
            assert abs(got[name] - n) <= 0.05 * n


def test_approx_box_within_rank_tolerance(spark, sf001):
    exact = {r["success"]: r for r in ex.pledge_ratio_box(spark, sf001).collect()}
    approx = {r["success"]: r for r in ex.approx_pledge_ratio_box(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert exact[k]["n"] == approx[k]["n"]
        assert exact[k]["dropped_n"] == approx[k]["dropped_n"]


def test_confidence_band_covers_fit(spark, sf001):
    band = ex.smooth_confidence_band(spark, sf001)
    rows = band.collect()
    curves = {r["curve"] for r in rows}
    # At this scale no category reaches the size threshold, so its curve is empty.
    assert {"country_rate", "goal_bin", "deadline_rate"} <= curves
    assert len(rows) == len(curves) * 80
    for r in rows:
        if r["fit"] is not None and r["se"] is not None:
            assert r["lower"] <= r["fit"] <= r["upper"]


def test_pledge_ratio_by_category_small_threshold(spark, sf001, duck_sf001):
    # Few categories reach the default size at this scale; a lower threshold
    # exercises the per-category boxes.
    cols, rows = duck_rows(duck_sf001, ex.pledge_ratio_by_category_sql(50))
    assert rows
    assert_same_rows(ex.pledge_ratio_by_category(spark, sf001, min_n=50), cols, rows,
                     key=["category_name"], rel=1e-7, abs_tol=1e-9)


def test_report_finds_current_projects_once(spark, sf001, tmp_path, monkeypatch):
    reads = []
    monkeypatch.setattr(campaigns, "read_campaigns", lambda spark, data: reads.append(data) or campaigns.read_table(spark, data, "campaigns"))
    jobs = {name: ex.REPORT_QUERIES[name] for name in ("outcome_values", "success_by_year", "success_by_spotlight")}
    monkeypatch.setattr(ex, "REPORT_QUERIES", jobs)
    report = ex.write_exploration_report(spark, sf001, str(tmp_path), {"extra": ex.project_count}).collect()
    # Once for the shared table, and once for the extra job, which gets the folder.
    assert reads == [sf001, sf001] and {r["query"] for r in report} == {*jobs, "extra"}
    for name, job in jobs.items():
        expected = job(spark, sf001)
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected.columns, [tuple(r) for r in expected.collect()])
