"""Classifiers checked against brute-force computations and DuckDB."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundscope.operators.encoding import EFFECTS
from fundscope.plans import models as M
from tests.conftest import assert_same_rows, data_dir, duck_rows


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return M.prepare(spark, sf001)


def _arrays(df):
    pdf = df.select("project_id", *EFFECTS, "y").toPandas()
    return pdf, pdf[EFFECTS].to_numpy(), pdf["y"].to_numpy()


def test_ensemble_needs_more_than_half(spark):
    # Made-up predictions: the members' votes for each project, and other models that have no vote.
    votes = {1: (1.0, 1.0, 1.0, 0.0), 2: (1.0, 1.0, 0.0, 0.0), 3: (0.0, 0.0, 0.0, 1.0)}
    rows = [(*fit, "test", i, 1.0, p) for i, ps in votes.items() for fit, p in zip(M.MEMBERS, ps)]
    rows += [("forest", 0.1, 500, "test", i, 1.0, 1.0) for i in votes] + [(*M.MEMBERS[0], "validation", 4, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "model string, train_share double, setting int, split string, "
                                        "project_id long, y double, prediction double")
    assert {r["project_id"]: r["prediction"] for r in M.ensemble_vote(table).collect()} == {1: 1.0, 2: 0.0, 3: 0.0}


def test_every_model_predicts_its_split(spark, prepared):
    fits = [fit for fit in M.COMPARED if fit[2] != 500 or fit[1] == 0.3]
    predicted = M.predictions(prepared, fits, validated=[M.CHOSEN]).toPandas()
    truth = prepared.encoded.select("project_id", "split", "y").toPandas().set_index("project_id")
    assert (truth.loc[predicted["project_id"], ["split", "y"]].to_numpy() == predicted[["split", "y"]].to_numpy()).all()
    found = predicted.groupby(["model", "train_share", "setting", "split"], dropna=False)["project_id"].agg(["size", "nunique"])
    sizes = truth["split"].value_counts()
    assert len(found) == len(fits) + 1
    assert all(size == distinct == sizes[key[-1]] for key, (size, distinct) in zip(found.index, found.to_numpy()))
    right = (predicted["y"] == predicted["prediction"]).groupby([predicted["model"], predicted["train_share"]]).mean()
    assert (right.xs(0.3, level="train_share") > 0.6).all() and (right.xs(1.0, level="train_share") > 0.6).all()


@pytest.mark.parametrize("job,settings", [(lambda *a: M.tuned_model_search(*a, replicates=2, trees=5), [2, 5, 8]),
                                          (lambda *a: M.net_resampled_size(*a, replicates=2), [1, 3, 5])], ids=["forest", "net"])
def test_setting_is_chosen_by_left_out_rows(spark, job, settings):
    rows = job(spark, data_dir("sf0.001")).collect()
    chosen = [r for r in rows if r["selected"]]
    assert sorted(r[0] for r in rows) == settings and len(chosen) == 1
    assert chosen[0]["mean_oob_accuracy"] == max(r["mean_oob_accuracy"] for r in rows)
    assert [r["test_accuracy"] is not None for r in rows] == [r["selected"] for r in rows]


KNN_CASES = [
    ("knn_neighbors", M.knn_neighbors, M.KNN_NEIGHBORS_SQL, ["test_id", "train_id"]),
    ("knn_vote_metrics", M.knn_vote_metrics, M.KNN_VOTE_METRICS_SQL, None),
    ("knn_k_grid", M.knn_k_grid, M.KNN_K_GRID_SQL, ["k"]),
]


@pytest.mark.parametrize("name,job,sql,key", KNN_CASES, ids=[c[0] for c in KNN_CASES])
def test_knn_matches_duckdb(spark, sf001, duck_sf001, name, job, sql, key):
    cols, rows = duck_rows(duck_sf001, sql)
    assert_same_rows(job(spark, sf001), cols, rows, key=key, rel=1e-9, abs_tol=1e-12)


def test_models_beat_majority_rate(spark, sf001, prepared):
    test = prepared.split("test")
    majority = max(test.agg(F.avg("y")).first()[0], 1 - test.agg(F.avg("y")).first()[0])
    for job in (M.linear_model_metrics, M.logistic_model_metrics, M.qda_model_metrics):
        assert job(spark, sf001).first()["accuracy"] > majority


def test_bootstrap_weights_are_poisson_like(spark):
    df = spark.range(20000).withColumnRenamed("id", "project_id")
    w = df.select(M.bootstrap_weight("project_id", 0, 1).alias("w")).toPandas()["w"]
    assert abs(w.mean() - 1.0) < 0.03 and abs((w == 0).mean() - np.exp(-1)) < 0.02


def test_calibration_bins_edges(spark):
    rows = [(1.0, 1.0), (0.0, 0.0), (1.0, 0.95), (0.0, 0.1), (1.0, 0.0999)]
    got = {r["bin"]: r for r in M.calibration_bins(
        spark.createDataFrame(rows, "y double, probability double")).collect()}
    assert sorted(got) == [0, 1, 9]
    assert got[9]["n"] == 2 and got[0]["n"] == 2 and got[1]["n"] == 1
    assert got[0]["observed_rate"] == pytest.approx(0.5)


def test_calibration_table_covers_test_split(spark, sf001, prepared):
    table = M.calibration_table(spark, sf001)
    n_test = prepared.split("test").count()
    totals = {r["model"]: r["n"] for r in table.groupBy("model").agg(F.sum("n").alias("n")).collect()}
    assert set(totals) == {"logistic", "forest 500 trees"}
    assert all(v == n_test for v in totals.values())


def test_forest_feature_importance_ranked(spark, sf001):
    rows = M.forest_feature_importance(spark, sf001).collect()
    assert sorted(r["feature"] for r in rows) == sorted(EFFECTS)
    assert [r["rank"] for r in rows] == list(range(1, len(EFFECTS) + 1))
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert all(a["importance"] >= b["importance"] for a, b in zip(rows, rows[1:]))


def test_knn_wide_k_grid_matches_brute_force(spark, sf001, prepared):
    train_pdf, x, y = _arrays(prepared.subset("0.01"))
    test_pdf, xt, yt = _arrays(prepared.split("test"))
    got = {r["k"]: r["accuracy"] for r in M.knn_wide_k_grid(spark, sf001).collect()}
    assert sorted(got) == list(range(30, 101, 10))
    # Distances as the search computes them: squares summed in feature order.
    d = np.zeros((len(xt), len(x)))
    for j in range(x.shape[1]):
        d += (xt[:, j:j + 1] - x[None, :, j]) ** 2
    d = np.sqrt(d)
    ordered = np.sort(d, axis=1)
    for k in range(30, 101, 10):
        kth = ordered[:, min(k, len(x)) - 1][:, None]
        near = d <= kth
        pred = (2 * (near * y[None, :]).sum(axis=1) > near.sum(axis=1)).astype(float)
        assert got[k] == pytest.approx((pred == yt).mean(), abs=1e-12)
