"""Forecast jobs against effects computed step by step with pandas."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.operators.encoding import STAGES
from fundscope.plans import forecasts, modelling, models
from fundscope.sources.campaigns import load_clean
from tests.conftest import data_dir

LAM = 160


def frame(df):
    """Clean projects with their levels as text, as the encoder compares them."""
    levels = [F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for _, c in STAGES]
    rest = [c for c in df.columns if c not in {c for _, c in STAGES}]
    return df.select(*rest, *levels, F.col("year").alias("launched")).toPandas()


def forecast(train, rows):
    """mu plus the eight staged effects of ``train``, and the number of unseen levels."""
    y = train["binary_state"].fillna(False).to_numpy(dtype=float)
    left, pred, unseen = y - y.mean(), np.full(len(rows), y.mean()), np.zeros(len(rows), dtype=int)
    for _, column in STAGES:
        groups = train[column].to_numpy()
        effect = {g: left[groups == g].sum() / ((groups == g).sum() + LAM) for g in set(groups)}
        left = left - np.array([effect[g] for g in groups])
        pred = pred + np.array([effect.get(g, 0.0) for g in rows[column]])
        unseen += np.array([g not in effect for g in rows[column]], dtype=int)
    return pred, unseen


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_backtest_learns_from_earlier_years_only(spark, folder):
    projects = frame(load_clean(spark, folder))
    got = {r["year"]: r for r in forecasts.yearly_backtest(spark, folder).collect()}
    years = sorted(projects["launched"].dropna().unique())
    assert sorted(got) == years[1:]
    for year in years[1:]:
        train, rows = projects[projects["launched"] < year], projects[projects["launched"] == year]
        pred, _ = forecast(train, rows)
        y = rows["binary_state"].to_numpy(dtype=float)
        assert (got[year]["n_train"], got[year]["n"]) == (len(train), len(rows))
        assert got[year]["success_rate"] == pytest.approx(y.mean())
        assert got[year]["rmse"] == pytest.approx(np.sqrt(((y - pred) ** 2).mean()))
        assert got[year]["accuracy"] == pytest.approx(((pred > 0.5) == (y == 1)).mean())


def test_word_effects(spark, folder):
    projects = frame(load_clean(spark, folder, ["blurb"]))
    pred, _ = forecast(projects, projects)
    y = projects["binary_state"].to_numpy(dtype=float)
    users = {}
    for i, blurb in enumerate(projects["blurb"]):
        for word in {w.lower() for w in re.findall(r"[^\W_]+(?:'[^\W_]+)*", blurb or "")}:
            users.setdefault(word, []).append(i)
    got = {r["word"]: r for r in forecasts.blurb_word_effects(spark, folder).collect()}
    assert set(got) == set(users)
    for word, rows in users.items():
        assert got[word]["n"] == len(rows) and got[word]["success_rate"] == pytest.approx(y[rows].mean())
        assert got[word]["effect"] == pytest.approx((y - pred)[rows].sum() / (len(rows) + LAM), abs=1e-9)


def test_validation_bins_hold_every_validation_project(spark, folder):
    rows = sorted(models.validation_calibration(spark, folder).collect())
    validation = models.prepare(spark, folder).split("validation").agg(F.count("y"), F.sum("y")).first()
    assert [r["bin"] for r in rows] == list(range(10))
    assert (sum(r["n"] for r in rows), sum(r["successes"] for r in rows)) == tuple(validation)
    assert all(r["bin"] / 10 <= r["mean_predicted"] <= (r["bin"] + 1) / 10 if r["n"] else r["mean_predicted"] is None for r in rows)


def staged(train, rows, target):
    """Mean of the target over ``train`` and the eight effects for every one of ``rows``, in pandas."""
    train = train[np.isfinite(train[target])]
    left, effects = train[target] - train[target].mean(), []
    for _, column in STAGES:
        groups = left.groupby(train[column])
        effect = groups.sum() / (groups.count() + LAM)
        left = left - train[column].map(effect)
        effects.append(rows[column].map(effect).fillna(0.0))
    return train[target].mean(), np.stack(effects, 1)


def test_two_stages_match_pandas(spark, folder):
    assigned = modelling.split_projects(spark, folder)
    rows = frame(assigned)
    rows["staff_pick"] = rows["staff_pick"].astype(float)
    rows["log_backers"], rows["log_pledged"] = np.log1p(rows["backers_count"]), np.log1p(rows["usd_pledged"])
    train = rows["split"] == "train"
    found = forecasts.two_stage_forecast(spark, folder).toPandas().set_index("project_id").loc[rows["project_id"]]
    _, inputs = staged(rows[train], rows, "y")
    for target in forecasts.LATER_KNOWN:
        mean, effects = staged(rows[train], rows, target)
        assert np.allclose(found[f"{target}_pred"], mean + effects.sum(1))
        inputs = np.column_stack([inputs, mean + effects.sum(1)])
    inputs = np.column_stack([np.ones(len(rows)), inputs])
    best = np.linalg.lstsq(inputs[train], rows["y"][train], rcond=None)[0]
    assert np.allclose(found["success_pred"], inputs @ best, atol=1e-6)
    assert found["success_pred"][train.to_numpy()].mean() == pytest.approx(rows["y"][train].mean())


def test_holdout_outcomes_never_change_a_forecast(spark, folder):
    assigned = modelling.split_projects(spark, folder)
    held = F.col("split") != "train"
    turned = assigned.withColumns({"y": F.when(held, 1 - F.col("y")).otherwise(F.col("y")), "staff_pick": F.col("staff_pick") != held,
                                   "backers_count": F.when(held, 9).otherwise(F.col("backers_count")),
                                   "usd_pledged": F.when(held, float("nan")).otherwise(F.col("usd_pledged"))})
    columns = ["project_id", *[f"{t}_pred" for t in forecasts.LATER_KNOWN], "success_pred"]
    one, other = (forecasts.two_stage_forecasts(a).select(*columns).toPandas().set_index("project_id").sort_index() for a in (assigned, turned))
    assert np.allclose(one, other)
