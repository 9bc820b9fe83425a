"""Split and effect-encoding jobs against their DuckDB restatements."""

import pytest

from fundscope.plans import modelling as m
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("holdout_split", m.holdout_split, m.HOLDOUT_SPLIT_SQL, ["project_id"]),
    ("split_leak_check", m.split_leak_check, m.SPLIT_LEAK_CHECK_SQL, ["project_id", "column_name"]),
    ("size_ladder", m.size_ladder, m.SIZE_LADDER_SQL, ["project_id", "fraction"]),
    ("base_rate", m.base_rate, m.BASE_RATE_SQL, None),
    ("penalty_curve", m.penalty_curve, m.PENALTY_CURVE_SQL, ["lambda"]),
    ("best_penalty", m.best_penalty, m.BEST_PENALTY_SQL, None),
    ("effect_tables", m.effect_tables, m.EFFECT_TABLES_SQL, ["feature", "level"]),
    ("effect_shrinkage", m.effect_shrinkage, m.EFFECT_SHRINKAGE_SQL, ["feature", "level"]),
    ("encode_projects", m.encode_projects, m.ENCODE_PROJECTS_SQL, ["project_id"]),
    ("additive_rmse", m.additive_rmse, m.ADDITIVE_RMSE_SQL, ["split"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, duck_sf001, name, job, sql, key):
    cols, rows = duck_rows(duck_sf001, sql)
    assert_same_rows(job(spark, sf001), cols, rows, key=key, rel=1e-9, abs_tol=1e-12)


def test_split_laws(spark, sf001):
    assigned = m.split_projects(spark, sf001)
    counts = {(r["split"], r["binary_state"]): r["count"]
              for r in assigned.groupBy("split", "binary_state").count().collect()}
    for outcome in (True, False):
        n = sum(v for (s, o), v in counts.items() if o == outcome)
        assert counts[("validation", outcome)] <= -(-n // 10)
    assert assigned.count() == assigned.select("project_id").distinct().count()
    assert m.split_leak_check(spark, sf001).count() == 0


def test_tune_and_encode_uses_best_penalty(spark, sf001, duck_sf001):
    _, best = duck_rows(duck_sf001, m.BEST_PENALTY_SQL)
    tuned = m.tune_and_encode(spark, sf001)
    lams = {r["lambda"] for r in tuned.select("lambda").distinct().collect()}
    assert lams == {best[0][0]}
