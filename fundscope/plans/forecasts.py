"""Forecasts and explanations from the staged effects, outside the random split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.models.linear import least_squares, linear_score
from fundscope.operators.encoding import EFFECTS, attach_effects, attach_effects_of, fit_effects, fit_effects_of, outcome_value
from fundscope.operators.latest import latest_rows
from fundscope.plans.ingest import ingest_exports
from fundscope.plans.modelling import DEFAULT_PENALTY, DEFAULT_SEED, split_projects, write_table
from fundscope.plans.models import at_once
from fundscope.session import table_path
from fundscope.sources.campaigns import PROJECT_COLUMNS, clean_projects, load_clean, read_campaigns

# What is known of a project only after its launch, as forecast targets.
LATER_KNOWN = ["staff_pick", "log_backers", "log_pledged"]
# Letters and digits, with apostrophes between them.
WORD = r"[\p{L}\p{Nd}]+(?:'[\p{L}\p{Nd}]+)*"


def yearly_backtest(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY) -> DataFrame:
    """How well effects fitted on all earlier years forecast each launch year.

    The first year has nothing to learn from and no row.
    """
    projects = load_clean(spark, data_dir).withColumn("y", outcome_value()).checkpoint(eager=True)
    years = sorted(r["year"] for r in projects.filter("year IS NOT NULL").select("year").distinct().collect())

    def scored(year: int) -> DataFrame:
        effects, mu, n_train = fit_effects(projects.filter(F.col("year") < year), lam)
        error = F.col("y") - F.col("pred")
        return attach_effects(projects.filter(F.col("year") == year), effects, mu).groupBy("year").agg(
            F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n"), F.avg("y").alias("success_rate"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(((F.col("pred") > 0.5) == (F.col("y") == 1)).cast("double")).alias("accuracy")).checkpoint(eager=True)

    rows = at_once(spark, [lambda y=y: scored(y) for y in years[1:]])
    empty = spark.createDataFrame([], "year int, n_train long, n long, success_rate double, rmse double, accuracy double")
    return reduce(DataFrame.unionByName, [r.withColumn("year", F.col("year").cast("int")) for r in rows], empty)


def blurb_word_effects(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY) -> DataFrame:
    """Success of the projects that use each blurb word, beyond what their eight
    effects explain.  A word counts once a project, whatever its case."""
    projects = load_clean(spark, data_dir, ["blurb"]).withColumn("y", outcome_value()).checkpoint(eager=True)
    effects, mu, _ = fit_effects(projects, lam)
    words = F.array_distinct(F.transform(F.regexp_extract_all("blurb", F.lit(WORD), 0), F.lower))
    n = F.count(F.lit(1))
    return (attach_effects(projects, effects, mu).select("y", "pred", F.explode(words).alias("word"))
            .groupBy("word").agg(n.alias("n"), F.avg("y").alias("success_rate"),
                                 (F.sum(F.col("y") - F.col("pred")) / (n + lam)).alias("effect")))


def with_targets(assigned: DataFrame) -> DataFrame:
    """Add what is known only after a launch as numbers: staff_pick, log_backers and log_pledged,
    null where they are not finite."""
    def finite(value: Column) -> Column:
        return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
    return assigned.withColumns({
        "staff_pick": F.col("staff_pick").cast("double"), "log_backers": finite(F.log1p(F.col("backers_count").cast("double"))),
        "log_pledged": finite(F.log1p("usd_pledged"))})


def two_stage_forecasts(assigned: DataFrame, lam: int = DEFAULT_PENALTY) -> DataFrame:
    """Forecasts of every project from the train rows of ``assigned``.

    The first stage forecasts staff pick, backers, money and success from the eight launch
    features; the second forecasts success from these forecasts and success' own effects.
    ``single_pred`` is the second stage without the other three forecasts.
    """
    rows = with_targets(assigned).checkpoint(eager=True)
    effects, means = fit_effects_of(rows.filter(F.col("split") == "train"), lam, ["y", *LATER_KNOWN])
    later = [f"{t}_pred" for t in LATER_KNOWN]
    scored = attach_effects_of(rows, effects, means).select(
        "project_id", "split", "y", *later, *[F.col("effects_y")[i].alias(e) for i, e in enumerate(EFFECTS)]).checkpoint(eager=True)
    train = scored.filter(F.col("split") == "train")
    return scored.withColumns({name: linear_score(least_squares(train, used), used)
                               for name, used in (("success_pred", [*EFFECTS, *later]), ("single_pred", EFFECTS))})


def two_stage_forecast(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY, seed: int = DEFAULT_SEED) -> DataFrame:
    """Success of every project forecast by way of staff pick, backers and money, written as a table.

    The table ``two_stage_accuracy`` beside it has the share of test projects forecast
    correctly with the three forecasts and without them.
    """
    found = two_stage_forecasts(split_projects(spark, data_dir, seed), lam).checkpoint(eager=True)
    shares = [F.avg(((F.col(p) > 0.5) == (F.col("y") == 1)).cast("double")).alias(name)
              for name, p in (("with_forecasts", "success_pred"), ("without_forecasts", "single_pred"))]
    write_table(found.filter(F.col("split") == "test").agg(*shares), table_path(spark, "two_stage_accuracy", data_dir, lam, seed))
    return write_table(found.select("project_id", "split", "y", *[f"{t}_pred" for t in LATER_KNOWN], "success_pred"),
                       table_path(spark, "two_stage_forecast", data_dir, lam, seed))


def score_new_projects(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY) -> DataFrame:
    """Forecast of every project that only the exports know, written as a table.

    Effects come from all projects of ``campaigns``.  Invalid export records go
    to the rejects table; ``unseen_levels`` counts a project's feature values
    that no known project has.
    """
    known = load_clean(spark, data_dir).withColumn("y", outcome_value()).checkpoint(eager=True)
    effects, mu, _ = fit_effects(known, lam)
    exported = ingest_exports(spark, data_dir).join(read_campaigns(spark, data_dir).select("project_id"),
                                                    "project_id", "left_anti")
    new = clean_projects(latest_rows(exported, "project_id", ["scraped_at"], PROJECT_COLUMNS))
    scored = attach_effects(new, effects, mu).select("project_id", "pred", "unseen_levels")
    return write_table(scored, table_path(spark, "scored_new_projects", data_dir, lam))
