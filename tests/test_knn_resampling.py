"""Resampled choice of k against a vote counted row by row."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundscope.plans import models
from tests.conftest import data_dir


def projects(spark):
    """Made-up projects in two features, many of which share a point."""
    rng = np.random.default_rng(5)
    rows = [(i * 3, float(a), float(b), float(rng.random() < 0.3 + 0.05 * a)) for i, (a, b) in enumerate(rng.integers(0, 9, (400, 2)))]
    return spark.createDataFrame(rows, "project_id long, f1 double, f2 double, y double").repartition(3)


def test_one_k_is_chosen_and_scored(spark):
    rows = models.knn_resampled_k(spark, data_dir("sf0.001"), resamples=3).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(30, 101, 10))
    best = max(rows, key=lambda r: (r["accuracy"], -r["k"]))
    assert [r["k"] for r in rows if r["chosen"]] == [best["k"]] == [r["k"] for r in rows if r["test_accuracy"] is not None]
    wide = models.prepare(spark, data_dir("sf0.001"))
    plain = models.k_accuracy(models.knn_predictions(wide.split("train"), wide.split("test"), [best["k"]])).select(F.first("accuracy")).first()[0]
    assert best["test_accuracy"] == pytest.approx(plain)
