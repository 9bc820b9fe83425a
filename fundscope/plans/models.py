"""Classifier jobs on the eight effects of the encoded projects (penalty 160).

Models are fitted on train rows (or a stratified subset of them) and scored
on test rows; validation rows are scored only by ``validation_score``.
Metrics treat failure as the positive class.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.models import forest as forest_model
from fundscope.models import knn as knn_model
from fundscope.models.knn_lists import listed_neighbors
from fundscope.models.knn_resampling import resampled_accuracy
from fundscope.models.linear import (
    fit_logistic, least_squares, linear_score, logistic_coefficients, logistic_probability,
)
from fundscope.models.metrics import confusion_counts, confusion_metrics, null_metrics
from fundscope.models.network import fit_networks
from fundscope.models.qda import fit_qda, qda_prediction
from fundscope.operators.encoding import EFFECTS
from fundscope.operators.splitting import ladder_members
from fundscope.plans import modelling
from fundscope.session import table_path

SEED = 1
LADDER = ("0.01", "0.1", "0.3")
# The forest scored on validation: number of trees and training fraction.
CHOSEN_FOREST = (500, "0.3")
# Fits that run at the same time; a fit on a small subset leaves most of a cluster idle.
FITS_AT_ONCE = 8


@dataclass
class Prepared:
    encoded: DataFrame
    ladder: DataFrame

    def split(self, name: str) -> DataFrame:
        return self.encoded.filter(F.col("split") == name)

    def subset(self, fraction: str | float) -> DataFrame:
        """The training subset of this size; 1 is all of train."""
        train = self.split("train")
        if float(fraction) == 1:
            return train
        ids = self.ladder.filter(F.col("fraction") == float(fraction)).select("project_id")
        return train.join(ids, "project_id", "left_semi")


def with_ladder(encoded: DataFrame, seed: int = SEED) -> Prepared:
    """Draw the training-size ladder of a materialised encoded table."""
    ladder = ladder_members(encoded, seed=seed, fractions=LADDER, outcome="y")
    return Prepared(encoded, ladder.checkpoint(eager=True))


def prepare(spark: SparkSession, data_dir: str, lam: int = modelling.DEFAULT_PENALTY,
            seed: int = SEED) -> Prepared:
    """Encode once (checkpointed) and draw the training-size ladder."""
    return with_ladder(modelling.encoded_projects(spark, data_dir, lam, seed).checkpoint(eager=True), seed)


def at_once(spark: SparkSession, fits: Sequence[Callable]) -> list:
    """Results of independent fits, several of which run at the same time."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(lambda fit: fit(), [inheritable_thread_target(spark)(fit) for fit in fits], chunksize=1)


# --- least squares and logistic ------------------------------------------------

def linear_predictions(train: DataFrame, target: DataFrame) -> DataFrame:
    coef = least_squares(train, EFFECTS, "y")
    return target.withColumn("prediction", F.when(linear_score(coef, EFFECTS) > 0.5, 1.0).otherwise(0.0))


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    coef = least_squares(prepare(spark, data_dir).split("train"), EFFECTS, "y")
    return spark.createDataFrame(list(zip(["intercept", *EFFECTS], map(float, coef))),
                                 "term string, coefficient double")


def linear_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    return confusion_metrics(linear_predictions(p.split("train"), p.split("test")))


def logistic_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    coef = logistic_coefficients(fit_logistic(prepare(spark, data_dir).split("train"), EFFECTS))
    return spark.createDataFrame(list(zip(["intercept", *EFFECTS], map(float, coef))),
                                 "term string, coefficient double")


def logistic_predictions(train: DataFrame, target: DataFrame) -> DataFrame:
    coef = logistic_coefficients(fit_logistic(train, EFFECTS))
    return target.withColumn("prediction", F.when(logistic_probability(coef, EFFECTS) > 0.5, 1.0).otherwise(0.0))


def logistic_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    return confusion_metrics(logistic_predictions(p.split("train"), p.split("test")))


# --- quadratic discriminant --------------------------------------------------------

def qda_predictions(train: DataFrame, target: DataFrame) -> DataFrame:
    """Null predictions where a class has a singular covariance."""
    models = fit_qda(train, EFFECTS)
    return target.withColumn("prediction", F.lit(None).cast("double") if models is None
                             else qda_prediction(models, EFFECTS))


def qda_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    models = fit_qda(p.split("train"), EFFECTS)
    if models is None:
        return null_metrics(spark)
    return confusion_metrics(p.split("test").withColumn("prediction", qda_prediction(models, EFFECTS)))


# --- nearest neighbours -----------------------------------------------------------

def knn_neighbors(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Every test project's train neighbours within the k-th smallest distance."""
    p = prepare(spark, data_dir)
    nb = knn_model.exact_neighbors(p.split("train"), p.split("test"), EFFECTS, k)
    return nb.select("test_id", "train_id", "distance")


def knn_predictions(train: DataFrame, test: DataFrame, k_values) -> DataFrame:
    votes = knn_model.neighbor_votes(train, test, EFFECTS, k_values)
    return votes.join(test.select(F.col("project_id").alias("test_id"), "y"), "test_id")


def knn_vote_metrics(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    p = prepare(spark, data_dir)
    return confusion_metrics(knn_predictions(p.split("train"), p.split("test"), [k]))


def knn_k_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the neighbour vote for k = 3, 6, ..., 30 (one search at k = 30)."""
    p = prepare(spark, data_dir)
    return k_accuracy(knn_predictions(p.split("train"), p.split("test"), list(range(3, 31, 3))))


def knn_wide_k_grid(spark: SparkSession, data_dir: str, fraction: str = "0.01") -> DataFrame:
    """Test accuracy of the neighbour vote for k from 30 to 100 in steps of 10,
    with neighbours drawn from the 1 % training subset (one search at the
    largest k serves the whole grid)."""
    p = prepare(spark, data_dir)
    return k_accuracy(knn_predictions(p.subset(fraction), p.split("test"), list(range(30, 101, 10))))


def knn_resampled_k(spark: SparkSession, data_dir: str, resamples: int = 25, seed: int = SEED) -> DataFrame:
    """Accuracy of the neighbour vote for k = 30, 40, ..., 100 by resampling train alone;
    the best k (the smallest of equals) is chosen and scored once on test."""
    p = prepare(spark, data_dir)
    train = p.split("train")
    grid = resampled_accuracy(train, EFFECTS, list(range(30, 101, 10)), resamples, seed).checkpoint(eager=True)
    best = grid.orderBy(F.desc("accuracy"), "k").first()["k"]
    test = k_accuracy(knn_predictions(train, p.split("test"), [best])).withColumnRenamed("accuracy", "test_accuracy")
    return grid.join(test, "k", "left").select("k", "accuracy", (F.col("k") == best).alias("chosen"), "test_accuracy")


def k_accuracy(preds: DataFrame) -> DataFrame:
    return preds.groupBy("k").agg(F.avg(F.when(F.col("prediction") == F.col("y"), 1.0).otherwise(0.0))
                                  .alias("accuracy")).select(F.col("k").cast("int"), "accuracy")


def approx_knn_neighbors(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """k near train projects of every test project, from the lists nearest to it."""
    p = prepare(spark, data_dir)
    return listed_neighbors(p.split("train"), p.split("test"), EFFECTS, k)


# --- forest and network ---------------------------------------------------------------

# Forests whose features-per-split is tuned by bootstrap on 1 and 10 % of train.
TUNED_FOREST_RUNS = ["0.01", "0.1"]


def fit_forest(train: DataFrame, trees: int, seed: int = SEED, features_per_split: int = 2):
    return forest_model.fit_forest(train, EFFECTS, trees, features_per_split, seed)


def fit_net(train: DataFrame, hidden: int = 5, seed: int = SEED):
    return fit_networks(train, EFFECTS, [(hidden, seed, None)])[0]


def model_predictions(model, target: DataFrame) -> DataFrame:
    """The target rows with the model's prediction."""
    return model.transform(target).drop("probability")


# --- comparison of all models ------------------------------------------------------------

# (model, share of train it is fitted on, its neighbours or trees)
Fit = tuple[str, float, int | None]
FORESTS: list[Fit] = [("forest", 0.01, 500), ("forest", 0.1, 50), ("forest", 0.1, 200), ("forest", 0.1, 500),
                      ("forest", 0.3, 500)]
NETS: list[Fit] = [("net", 0.01, None), ("net", 0.1, None), ("net", 0.3, None)]
COMPARED: list[Fit] = [
    ("linear", 1.0, None), ("linear", 0.01, None), ("logistic", 1.0, None), ("qda", 1.0, None),
    ("knn", 0.01, 7), ("knn", 0.01, 50), ("knn", 0.1, 50), ("knn", 0.3, 50), *FORESTS, *NETS]
MEMBERS: list[Fit] = [("linear", 0.01, None), ("knn", 0.3, 50), ("forest", 0.3, 500), ("net", 0.3, None)]
CHOSEN: Fit = ("forest", float(CHOSEN_FOREST[1]), CHOSEN_FOREST[0])

PREDICTORS: dict[str, Callable[[DataFrame, DataFrame, int | None], DataFrame]] = {
    "linear": lambda train, target, _: linear_predictions(train, target),
    "logistic": lambda train, target, _: logistic_predictions(train, target),
    "qda": lambda train, target, _: qda_predictions(train, target),
    "knn": lambda train, target, k: target.join(
        knn_predictions(train, target, [k]).select(F.col("test_id").alias("project_id"), "prediction"), "project_id"),
    "forest": lambda train, target, trees: model_predictions(fit_forest(train, trees), target),
    "net": lambda train, target, _: model_predictions(fit_net(train), target),
}


def labelled(predictions: DataFrame, model: str, share: float | None, setting: int | None) -> DataFrame:
    return predictions.select(
        F.lit(model).alias("model"), F.lit(share).cast("double").alias("train_share"),
        F.lit(setting).cast("int").alias("setting"), "split", "project_id", "y", "prediction")


def predictions(p: Prepared, fits: Sequence[Fit], validated: Sequence[Fit] = ()) -> DataFrame:
    """Fit each model once and predict the test projects with it.

    Models in ``validated`` predict the validation projects too.  What a model
    predicts is checkpointed, so nothing is fitted or scored a second time.
    """
    subsets = {share: p.subset(share).checkpoint(eager=True) for share in {share for _, share, _ in fits}}

    def scored(fit: Fit) -> DataFrame:
        model, share, setting = fit
        target = p.encoded.filter(F.col("split").isin("test", *(["validation"] if fit in validated else [])))
        return labelled(PREDICTORS[model](subsets[share], target, setting), *fit).checkpoint(eager=True)

    longest_first = sorted(fits, key=lambda fit: -fit[1] * (fit[2] or 1))
    return reduce(DataFrame.unionByName, at_once(p.encoded.sparkSession, [lambda f=f: scored(f) for f in longest_first]))


def ensemble_vote(predicted: DataFrame) -> DataFrame:
    """Majority of the four members' test predictions; two against two is failure."""
    member = reduce(lambda a, b: a | b, [
        (F.col("model") == model) & (F.col("train_share") == share) & F.col("setting").eqNullSafe(F.lit(setting))
        for model, share, setting in MEMBERS])
    votes = predicted.filter(member & (F.col("split") == "test")).groupBy("split", "project_id", "y").agg(
        F.sum("prediction").alias("successes"))
    return labelled(votes.withColumn("prediction", (F.col("successes") > len(MEMBERS) / 2).cast("double")),
                    "ensemble", None, None)


def forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forests of 50 to 500 trees on 1, 10 and 30 percent subsets, on test."""
    return confusion_metrics(predictions(prepare(spark, data_dir), FORESTS), "setting", "train_share") \
        .withColumnsRenamed({"setting": "trees", "train_share": "train_fraction"})


def net_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hidden-layer networks on 1, 10 and 30 percent subsets, on test."""
    return confusion_metrics(predictions(prepare(spark, data_dir), NETS), "train_share") \
        .withColumnRenamed("train_share", "train_fraction")


def vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard vote of linear (1 %), kNN k = 50, forest 500 trees and net (30 %); 2-2 is failure."""
    return confusion_metrics(ensemble_vote(predictions(prepare(spark, data_dir), MEMBERS)))


def model_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two table of actual against predicted outcome on test for every compared model."""
    predicted = predictions(prepare(spark, data_dir), COMPARED)
    return confusion_counts(predicted.unionByName(ensemble_vote(predicted)), "model", "train_share", "setting")


def comparison(p: Prepared, predicted: DataFrame) -> DataFrame:
    """Test accuracy of the compared models, their ensemble and the tuned forests."""
    tuned = []
    for fraction in TUNED_FOREST_RUNS:
        _, best, forest = tuned_forest(p.subset(fraction))
        tuned.append(labelled(model_predictions(forest, p.split("test")), "tuned forest", float(fraction), best))
    everything = reduce(DataFrame.unionByName, [predicted.filter(F.col("split") == "test"), ensemble_vote(predicted), *tuned])
    return confusion_metrics(everything, "model", "train_share", "setting") \
        .select("model", "train_share", "setting", "n", "accuracy")


def model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of every fitted model and training-subset size.

    ``setting`` is the number of neighbours or trees, or a tuned forest's
    features per split.  A model that cannot be fitted has no accuracy.
    """
    p = prepare(spark, data_dir)
    return comparison(p, predictions(p, COMPARED))


# --- tuning and validation ------------------------------------------

def bootstrap_weight(id_col: str, replicate: int, seed: int) -> F.Column:
    """Poisson(1) resampling weight of a row from a hash of (id, replicate)."""
    u = (F.pmod(F.xxhash64(F.col(id_col), F.lit(replicate), F.lit(seed)), F.lit(1 << 30))
         .cast("double") + 0.5) / float(1 << 30)
    # Inverse CDF of Poisson(1): P(0) = e^-1, P(<=1) = 2e^-1, P(<=2) = 2.5e^-1, ...
    cdf, expr, acc, term = [], F.lit(None).cast("double"), 0.0, 1.0
    for j in range(12):
        if j > 0:
            term /= j
        acc += term
        cdf.append(acc * 0.36787944117144233)
    expr = F.lit(12.0)
    for j in reversed(range(12)):
        expr = F.when(u <= F.lit(cdf[j]), F.lit(float(j))).otherwise(expr)
    return expr


def resampled_choice(train: DataFrame, settings: Sequence[int], fit: Callable, replicates: int):
    """Choose a model's setting by bootstrap on ``train``.

    ``fit`` takes rows and a list of (setting, seed, column that tells how often each row
    counts, or None), and returns a function for each that gives the fitted model.

    For each setting and replicate, rows count Poisson(1) times; the
    model is fitted on them and scored on the rows left out.  The setting with
    the best mean accuracy (the smallest on a tie) is refitted on all rows.
    Returns the rows (setting, mean, min, max), the choice and the refitted model.
    """
    train = train.checkpoint(eager=True)
    times = [f"times_{b}" for b in range(replicates)]
    drawn = train.select("*", *[bootstrap_weight("project_id", b, SEED).cast("int").alias(t) for b, t in enumerate(times)])

    def left_out_accuracy(fitted: Callable, column: str) -> float:
        accuracy = confusion_metrics(model_predictions(fitted(), drawn.filter(F.col(column) == 0))).first()["accuracy"]
        return float("nan") if accuracy is None else accuracy

    fits = [(s, SEED + b, t) for s in settings for b, t in enumerate(times)]
    found = at_once(train.sparkSession, [lambda m=m, t=t: left_out_accuracy(m, t)
                                         for m, (*_, t) in zip(fit(drawn, fits), fits)])
    rows = []
    for i, setting in enumerate(settings):
        accuracies = found[i * replicates:(i + 1) * replicates]
        rows.append((setting, sum(accuracies) / replicates, min(accuracies), max(accuracies)))
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    return rows, best, fit(train, [(best, SEED, None)])[0]()


def tuned_forest(train: DataFrame, replicates: int = 5, trees: int = 50):
    """A forest whose features per split are chosen by resampling ``train``."""
    def fitted(rows: DataFrame, features_per_split: int, seed: int, times: str | None):
        if times:
            rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(times)))).filter(F.col(times) > 0)
        return fit_forest(rows, trees, seed, features_per_split)
    return resampled_choice(train, (2, 5, 8), lambda rows, fits: [lambda f=f: fitted(rows, *f) for f in fits], replicates)


def tuned_net(train: DataFrame, sizes: Sequence[int], replicates: int = 5):
    """A network whose number of hidden units is chosen by resampling ``train``."""
    return resampled_choice(train, sizes, lambda rows, fits: [lambda m=m: m for m in fit_networks(rows, EFFECTS, fits)], replicates)


def choice_report(spark: SparkSession, name: str, choice, test: DataFrame) -> DataFrame:
    """Accuracies per setting, and that of the refitted choice on test."""
    rows, best, refit = choice
    test_accuracy = confusion_metrics(model_predictions(refit, test)).first()["accuracy"]
    return spark.createDataFrame(
        [(*row, row[0] == best, test_accuracy if row[0] == best else None) for row in rows],
        f"{name} int, mean_oob_accuracy double, min_oob_accuracy double, "
        "max_oob_accuracy double, selected boolean, test_accuracy double")


def tuned_model_search(spark: SparkSession, data_dir: str, replicates: int = 5, trees: int = 50) -> DataFrame:
    """Bootstrap tuning of the forest's features-per-split on the training
    projects; the best setting is refitted on all of them and scored on test."""
    p = prepare(spark, data_dir)
    return choice_report(spark, "features_per_split", tuned_forest(p.split("train"), replicates, trees), p.split("test"))


def net_resampled_size(spark: SparkSession, data_dir: str, replicates: int = 5,
                       sizes: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """Bootstrap choice of the network's hidden units on the training projects;
    the best size is refitted on all of them and scored on test."""
    p = prepare(spark, data_dir)
    return choice_report(spark, "hidden_units", tuned_net(p.split("train"), sizes, replicates), p.split("test"))


def validation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen forest (500 trees, 30 % of train) scored on validation."""
    return validation_metrics(predictions(prepare(spark, data_dir), [CHOSEN], validated=[CHOSEN]))


def validation_metrics(predicted: DataFrame) -> DataFrame:
    return confusion_metrics(predicted.filter(F.col("split") == "validation"),
                             "model", "train_share", "setting", "split")


# --- feature importance and calibration ------------------------------------------

def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the eight effects in the chosen forest, ranked.

    Importances are the forest's mean decrease in impurity, normalised to sum
    to one: they say which features carry the prediction.
    """
    p = prepare(spark, data_dir)
    trees, fraction = CHOSEN_FOREST
    importances = fit_forest(p.subset(fraction), trees).importances
    ranked = sorted(zip(EFFECTS, map(float, importances)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


CALIBRATION_BINS = 10


def calibration_bins(scored: DataFrame, probability: str = "probability",
                     label: str = "y", bins: int = CALIBRATION_BINS) -> DataFrame:
    """Observed success rate per equal-width bin of predicted success
    probability ([0, 0.1), ..., [0.9, 1] for ten bins); empty bins are absent.

    One grouped aggregation: partial counts per task, one row per bin after
    the shuffle.
    """
    b = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    return (scored.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(probability).alias("mean_probability"),
                 F.avg(label).alias("observed_rate"))
            .select("bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
                    "n", "mean_probability", "observed_rate"))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the logistic regression (all of train) and the chosen
    forest on the test split: predicted against observed success rate."""
    p = prepare(spark, data_dir)
    test = p.split("test")
    coef = logistic_coefficients(fit_logistic(p.split("train"), EFFECTS))
    logistic = test.select("y", logistic_probability(coef, EFFECTS).alias("probability"))
    trees, fraction = CHOSEN_FOREST
    forest = fit_forest(p.subset(fraction), trees).transform(test).select("y", "probability")
    return (calibration_bins(logistic).select(F.lit("logistic").alias("model"), "*")
            .unionByName(calibration_bins(forest).select(F.lit(f"forest {trees} trees").alias("model"), "*")))


def validation_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the chosen forest on the validation projects.

    One row for each tenth of predicted success probability, empty ones too.
    """
    p = prepare(spark, data_dir)
    trees, fraction = CHOSEN_FOREST
    scored = fit_forest(p.subset(fraction), trees).transform(p.split("validation")).select("y", "probability")
    bins = spark.range(CALIBRATION_BINS).select(F.col("id").cast("int").alias("bin"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return bins.join(calibration_bins(scored), "bin", "left").select(
        "bin", n.alias("n"), F.coalesce(F.round(F.col("n") * F.col("observed_rate")), F.lit(0)).cast("long").alias("successes"),
        F.col("mean_probability").alias("mean_predicted"), F.col("observed_rate").alias("success_rate"))


def outcome_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: clean, split, tune the penalty, encode, fit, compare, validate.

    Every model is fitted once, on effects at the tuned penalty.  Writes the
    penalty curve, effect tables, encoded table, model comparison and
    validation score under the shared table folder; returns the summary.
    """
    tuned = modelling.tune_and_encode(spark, data_dir)
    p = with_ladder(tuned)
    predicted = predictions(p, COMPARED, validated=[CHOSEN])
    results = modelling.write_table(comparison(p, predicted), table_path(spark, "model_results", data_dir))
    valid = modelling.write_table(validation_metrics(predicted), table_path(spark, "validation_score", data_dir))
    summary = results.withColumn("split", F.lit("test")).unionByName(valid.select(*results.columns, "split"))
    return summary.withColumn("lambda", F.lit(tuned.first()["lambda"]))


# --- DuckDB restatements of the neighbour jobs ------------------------------------
# Brute force over every (test, train) pair of the encoded table; usable as a
# check at small scale only.

def _metrics_sql(source: str) -> str:
    return f"""cells AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE y = 0 AND prediction = 0)::DOUBLE AS ff,
         count(*) FILTER (WHERE y = 0 AND prediction = 1)::DOUBLE AS fs,
         count(*) FILTER (WHERE y = 1 AND prediction = 0)::DOUBLE AS sf,
         count(*) FILTER (WHERE y = 1 AND prediction = 1)::DOUBLE AS ss
  FROM {source}),
m AS (SELECT *, CASE WHEN n > 0 THEN (ff + ss) / n END AS acc,
             CASE WHEN n > 0 THEN ((ff + fs) * (ff + sf) + (sf + ss) * (fs + ss)) / (n::DOUBLE * n) END AS pe
      FROM cells)
SELECT n::BIGINT AS n, acc AS accuracy,
       CASE WHEN ff + fs <> 0 THEN ff / (ff + fs) END AS sensitivity,
       CASE WHEN sf + ss <> 0 THEN ss / (sf + ss) END AS specificity,
       CASE WHEN 1 - pe <> 0 THEN (acc - pe) / (1 - pe) END AS kappa
FROM m"""


_DIST = " + ".join(f"(te.{e} - tr.{e}) * (te.{e} - tr.{e})" for e in EFFECTS)
_PAIRS = f"""enc AS ({modelling.ENCODE_PROJECTS_SQL}),
tr AS (SELECT * FROM enc WHERE split = 'train'),
te AS (SELECT * FROM enc WHERE split = 'test'),
pairs AS (SELECT te.project_id AS test_id, tr.project_id AS train_id, te.y AS qy, tr.y AS ty,
                 sqrt({_DIST}) AS distance FROM te, tr),
ranked AS (SELECT *, rank() OVER (PARTITION BY test_id ORDER BY distance) AS rk FROM pairs)"""

KNN_NEIGHBORS_SQL = f"WITH {_PAIRS}\nSELECT test_id, train_id, distance FROM ranked WHERE rk <= 7"

KNN_VOTE_METRICS_SQL = f"""WITH {_PAIRS},
votes AS (SELECT test_id, any_value(qy) AS y,
                 CASE WHEN 2 * sum(ty) > count(*) THEN 1 ELSE 0 END AS prediction
          FROM ranked WHERE rk <= 7 GROUP BY test_id),
{_metrics_sql('votes')}"""

KNN_K_GRID_SQL = f"""WITH {_PAIRS},
ks AS (SELECT range::INT AS k FROM range(3, 31, 3)),
votes AS (SELECT k, test_id, any_value(qy) AS y,
                 CASE WHEN 2 * sum(ty) > count(*) THEN 1 ELSE 0 END AS prediction
          FROM ranked, ks WHERE rk <= k GROUP BY k, test_id)
SELECT k, avg(CASE WHEN prediction = y THEN 1.0 ELSE 0.0 END) AS accuracy FROM votes GROUP BY k"""
