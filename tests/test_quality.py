"""Raw-row checks against their DuckDB restatements."""

from fundscope.plans import quality
from tests.conftest import assert_same_rows, duck_rows


def test_data_quality_report(spark, sf001, duck_sf001):
    cols, rows = duck_rows(duck_sf001, quality.DATA_QUALITY_REPORT_SQL)
    got = quality.data_quality_report(spark, sf001)
    assert_same_rows(got, cols, rows, key=["check"])
    assert {r[0] for r in rows} == set(quality.CHECKS)


def test_rescrape_history(spark, sf001, duck_sf001):
    cols, rows = duck_rows(duck_sf001, quality.RESCRAPE_HISTORY_SQL)
    assert rows, "scale 0.01 has re-scraped projects"
    assert_same_rows(quality.rescrape_history(spark, sf001), cols, rows, key=["project_id"])
