"""Profile, outcome-rate and distribution jobs over current projects.

Every job reads ``campaigns`` under ``data_dir``, keeps the latest scrape of
each project, normalises the keys (country trimmed and upper-cased, category
trimmed and lower-cased, empty text as null) and computes one summary.  The
``*_SQL`` constants restate each result in DuckDB SQL over the raw tables;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.numeric import natural_log, ratio, round_half_even
from fundscope.operators import profile
from fundscope.operators.distribution import box_summary, equal_width_histogram, kernel_density
from fundscope.operators.order_stats import exact_quantiles
from fundscope.operators.smoothing import local_quadratic_smoother, smoother_band
from fundscope.plans.modelling import write_table
from fundscope.plans.sql_common import (
    CURRENT_CTE, NORM_CTE, box_sql, density_sql, r_log, r_round, rate_sql, smoother_sql,
)
from fundscope.session import table_path
from fundscope.sources.campaigns import (
    PROJECT_COLUMNS, load_clean, load_current, load_normalised,
)

PROFILE_COLUMNS = ["location_country", "goal_USD", "category_name", "blurb_length", "backers_count"]
PLEDGE_COLUMNS = ["usd_pledged", "goal_USD"]
BAND_COLUMNS = ["location_country", "goal_USD", "category_name", "days_to_deadline"]


# --- current and clean project tables -------------------------------------

def current_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scrape per project, values as stored."""
    return load_current(spark, data_dir)


CURRENT_PROJECTS_SQL = f"WITH {CURRENT_CTE}\nSELECT * FROM cur"


def clean_projects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean twelve-column project table (boolean outcome, rounded log goal), written as a table."""
    return write_table(load_clean(spark, data_dir), table_path(spark, "clean_projects", data_dir))


CLEAN_PROJECTS_SQL = f"""WITH {CURRENT_CTE}
SELECT project_id,
       coalesce(lower(regexp_replace(binary_state, '^\\s+|\\s+$', '', 'g')) = 'successful', false) AS binary_state,
       "year", "month", "day",
       nullif(upper(regexp_replace(location_country, '^\\s+|\\s+$', '', 'g')), '') AS location_country,
       nullif(lower(regexp_replace(category_name, '^\\s+|\\s+$', '', 'g')), '') AS category_name,
       goal_USD, blurb_length, days_to_deadline, backers_count, staff_pick, usd_pledged,
       {r_round(r_log('goal_USD'))} AS log_goal
FROM cur"""


# --- counts ---------------------------------------------------------------

def project_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current(spark, data_dir, []).agg(F.count(F.lit(1)).alias("n"))


PROJECT_COUNT_SQL = f"WITH {CURRENT_CTE}\nSELECT count(*)::BIGINT AS n FROM cur"


def launch_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current(spark, data_dir, ["year"])
    return cur.agg(F.min("year").cast("int").alias("first_year"),
                   F.max("year").cast("int").alias("last_year"))


LAUNCH_YEAR_RANGE_SQL = (f"WITH {CURRENT_CTE}\nSELECT min(\"year\")::INT AS first_year, "
                         f"max(\"year\")::INT AS last_year FROM cur")


def projects_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_by(load_current(spark, data_dir, ["year"]), ["year"])


PROJECTS_BY_YEAR_SQL = (f"WITH {CURRENT_CTE}\nSELECT \"year\", count(*)::BIGINT AS n "
                        f"FROM cur GROUP BY \"year\"")


def outcome_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current(spark, data_dir, ["binary_state"]).select("binary_state").distinct()


OUTCOME_VALUES_SQL = f"WITH {CURRENT_CTE}\nSELECT DISTINCT binary_state FROM cur"


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the five profile columns, null counted as a value."""
    return profile.distinct_counts(load_normalised(spark, data_dir, PROFILE_COLUMNS), PROFILE_COLUMNS)


DISTINCT_COUNTS_SQL = f"WITH {NORM_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT "
    f"AS n_distinct FROM norm" for c in PROFILE_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts (within a few percent), exact for small columns."""
    return profile.approx_distinct_counts(load_normalised(spark, data_dir, PROFILE_COLUMNS), PROFILE_COLUMNS)


# --- success rates ----------------------------------------------------------

def _rate(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    df = profile.rate_by(load_normalised(spark, data_dir, [key]), [key])
    return df.select(key, "n", "success_rate")


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_normalised(spark, data_dir, []).agg(*profile.success_counts("success"))


SUCCESS_RATE_SQL = (f"WITH {NORM_CTE}\nSELECT count(*)::BIGINT AS n, "
                    f"sum(CASE WHEN success THEN 1 ELSE 0 END)::BIGINT AS successes, "
                    f"sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS success_rate FROM norm")


def success_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "year")


SUCCESS_BY_YEAR_SQL = rate_sql('"year"')


def success_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "month")


SUCCESS_BY_MONTH_SQL = rate_sql('"month"')


def success_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "day")


SUCCESS_BY_DAY_SQL = rate_sql('"day"')


def success_by_days_to_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "days_to_deadline")


SUCCESS_BY_DAYS_TO_DEADLINE_SQL = rate_sql("days_to_deadline")


def success_by_staff_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "staff_pick")


SUCCESS_BY_STAFF_PICK_SQL = rate_sql("staff_pick")


def success_by_spotlight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "spotlight")


SUCCESS_BY_SPOTLIGHT_SQL = rate_sql("spotlight")


def success_by_blurb_length(spark: SparkSession, data_dir: str, max_len: int = 30) -> DataFrame:
    """Success rate per blurb word count for blurbs of at most ``max_len`` words."""
    projects = load_normalised(spark, data_dir, ["blurb_length"]).filter(F.col("blurb_length") <= max_len)
    return profile.rate_by(projects, ["blurb_length"]).select("blurb_length", "n", "success_rate")


SUCCESS_BY_BLURB_LENGTH_SQL = rate_sql("blurb_length", "WHERE blurb_length <= 30")


def success_by_log_backers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per rounded log backer count (zero backers: -Infinity)."""
    projects = load_normalised(spark, data_dir, ["backers_count"])
    key = round_half_even(natural_log("backers_count")).alias("backers_bin")
    return profile.rate_by(projects, [key]).select("backers_bin", "n", "success_rate")


SUCCESS_BY_LOG_BACKERS_SQL = (
    f"WITH {NORM_CTE}\nSELECT {r_round(r_log('backers_count'))} AS backers_bin, count(*)::BIGINT AS n, "
    f"sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS success_rate FROM norm GROUP BY 1")


def success_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per category and launch year: how each category's trend moves."""
    projects = load_normalised(spark, data_dir, ["category_name", "year"])
    return profile.rate_by(projects, ["category_name", "year"]).select(
        "category_name", "year", "n", "success_rate")


SUCCESS_BY_CATEGORY_YEAR_SQL = rate_sql('category_name, "year"')


def success_by_country_year(spark: SparkSession, data_dir: str, min_n: int = 1000) -> DataFrame:
    """Success rate per country and launch year, for countries with at least
    ``min_n`` current projects over all years.

    The country size is summed over the (country, year) aggregate, which has
    one row per pair, so no second pass over the projects is needed.
    """
    projects = load_normalised(spark, data_dir, ["location_country", "year"])
    rates = profile.rate_by(projects, ["location_country", "year"])
    size = F.sum("n").over(Window.partitionBy("location_country"))
    return (rates.withColumn("country_n", size).filter(F.col("country_n") >= min_n)
            .select("location_country", "year", "n", "success_rate", "country_n"))


SUCCESS_BY_COUNTRY_YEAR_SQL = f"""WITH {NORM_CTE},
g AS (SELECT location_country, "year", count(*)::BIGINT AS n,
             sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS success_rate
      FROM norm GROUP BY location_country, "year"),
s AS (SELECT *, sum(n) OVER (PARTITION BY location_country)::BIGINT AS country_n FROM g)
SELECT location_country, "year", n, success_rate, country_n FROM s WHERE country_n >= 1000"""


def country_rates(projects: DataFrame) -> DataFrame:
    return profile.rate_by(projects, ["location_country"])


def big_countries(spark: SparkSession, data_dir: str, min_n: int = 1000) -> DataFrame:
    """Countries with at least ``min_n`` current projects, ranked by size."""
    rates = country_rates(load_normalised(spark, data_dir, ["location_country"])).filter(F.col("n") >= min_n)
    ranked = profile.display_rank(
        rates, [F.col("n").desc(), F.col("location_country").asc_nulls_last()], "rank")
    return ranked.select("location_country", "n", "success_rate", "rank")


BIG_COUNTRIES_SQL = f"""WITH {NORM_CTE},
g AS (SELECT location_country, count(*)::BIGINT AS n,
             sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS success_rate
      FROM norm GROUP BY location_country HAVING count(*) >= 1000)
SELECT location_country, n, success_rate,
       row_number() OVER (ORDER BY n DESC, location_country ASC NULLS LAST)::INT AS rank
FROM g"""


def _category_rank(projects: DataFrame, min_n: int | None) -> DataFrame:
    rates = profile.rate_by(projects, ["category_name"])
    if min_n is not None:
        rates = rates.filter(F.col("n") >= min_n)
    ranked = profile.display_rank(
        rates, [F.col("success_rate").desc(), F.col("category_name").asc_nulls_last()],
        "display_rank")
    return ranked.select("category_name", "n", "success_rate", "display_rank",
                         profile.every_nth("display_rank", 10).alias("label_shown"))


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per category ranked for display, every tenth label shown."""
    return _category_rank(load_normalised(spark, data_dir, ["category_name"]), None)


def big_category_rank(spark: SparkSession, data_dir: str, min_n: int = 1000) -> DataFrame:
    return _category_rank(load_normalised(spark, data_dir, ["category_name"]), min_n)


def _category_rank_sql(having: str) -> str:
    return f"""WITH {NORM_CTE},
g AS (SELECT category_name, count(*)::BIGINT AS n,
             sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS success_rate
      FROM norm GROUP BY category_name {having}),
r AS (SELECT *, row_number() OVER (ORDER BY success_rate DESC, category_name ASC NULLS LAST)::INT AS display_rank
      FROM g)
SELECT category_name, n, success_rate, display_rank, (display_rank - 1) % 10 = 0 AS label_shown FROM r"""


CATEGORY_RANK_SQL = _category_rank_sql("")
BIG_CATEGORY_RANK_SQL = _category_rank_sql("HAVING count(*) >= 1000")


def goal_bins(projects: DataFrame, min_n: int = 10) -> DataFrame:
    goal = round_half_even("goal_USD", -2).alias("goal")
    rates = profile.rate_by(projects, [goal]).filter(F.col("n") >= min_n)
    return rates.select("goal", "n", "success_rate", natural_log("goal").alias("log_goal"),
                        natural_log("n").alias("log_n"))


def goal_bin_success(spark: SparkSession, data_dir: str, min_n: int = 10) -> DataFrame:
    """Success rate per goal rounded (half to even) to hundreds, bins of >= ``min_n``."""
    return goal_bins(load_normalised(spark, data_dir, ["goal_USD"]), min_n)


GOAL_BIN_SUCCESS_SQL = f"""WITH {NORM_CTE},
g AS (SELECT round_even(goal_USD, -2) + 0.0 AS goal, count(*)::BIGINT AS n,
             sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS success_rate
      FROM norm GROUP BY 1 HAVING count(*) >= 10)
SELECT goal, n, success_rate, {r_log('goal')} AS log_goal, {r_log('n')} AS log_n FROM g"""


# --- histogram and densities ------------------------------------------------

def country_size_histogram(spark: SparkSession, data_dir: str, bins: int = 200) -> DataFrame:
    """Histogram (equal bins) of the number of current projects per country."""
    sizes = profile.count_by(load_normalised(spark, data_dir, ["location_country"]), ["location_country"])
    return equal_width_histogram(sizes, "n", bins, "countries")


COUNTRY_SIZE_HISTOGRAM_SQL = f"""WITH {NORM_CTE},
pts AS (SELECT count(*)::DOUBLE AS x FROM norm GROUP BY location_country),
st AS (SELECT min(x) AS lo, max(x) AS hi FROM pts),
binned AS (SELECT CASE WHEN hi = lo THEN 0
                  ELSE least(greatest(ceil((x - lo) / ((hi - lo) / 199) - 0.5), 0), 199) END::INT AS bin
           FROM pts, st),
grid AS (SELECT range::INT AS bin FROM range(200), st WHERE hi > lo OR range = 0)
SELECT grid.bin, lo + grid.bin * (CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 199 END) AS x_center,
       count(binned.bin)::BIGINT AS countries
FROM grid CROSS JOIN st LEFT JOIN binned ON binned.bin = grid.bin
GROUP BY grid.bin, lo, hi"""


def log_goal_density(spark: SparkSession, data_dir: str, adjust: float = 2.0) -> DataFrame:
    return kernel_density(load_current(spark, data_dir, ["goal_USD"]).select(natural_log("goal_USD").alias("v")),
                          "v", adjust)


LOG_GOAL_DENSITY_SQL = density_sql(r_log("goal_USD"), 2.0)


def blurb_length_density(spark: SparkSession, data_dir: str, adjust: float = 1.8) -> DataFrame:
    return kernel_density(load_current(spark, data_dir, ["blurb_length"]), "blurb_length", adjust)


BLURB_LENGTH_DENSITY_SQL = density_sql("blurb_length::DOUBLE", 1.8)


def log_backers_density(spark: SparkSession, data_dir: str, adjust: float = 3.0) -> DataFrame:
    return kernel_density(load_current(spark, data_dir, ["backers_count"]).select(natural_log("backers_count").alias("v")),
                          "v", adjust)


LOG_BACKERS_DENSITY_SQL = density_sql(r_log("backers_count"), 3.0)


# --- box summaries ----------------------------------------------------------

def pledge_ratio(projects: DataFrame) -> DataFrame:
    return projects.select("success",
                           natural_log(ratio("usd_pledged", "goal_USD")).alias("value"))


def pledge_ratio_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box summary of log(pledged / goal) per outcome."""
    return box_summary(pledge_ratio(load_normalised(spark, data_dir, PLEDGE_COLUMNS)), "value", ["success"])


def approx_pledge_ratio_box(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As ``pledge_ratio_box`` with sketch quartiles (rank error <= n / accuracy)."""
    return box_summary(pledge_ratio(load_normalised(spark, data_dir, PLEDGE_COLUMNS)), "value", ["success"],
                       approx_accuracy=accuracy)


_RATIO = ("(CASE WHEN usd_pledged IS NULL OR goal_USD IS NULL THEN NULL "
          "WHEN goal_USD <> 0 THEN usd_pledged / goal_USD "
          "WHEN isnan(usd_pledged) OR usd_pledged = 0 THEN 'NaN'::DOUBLE "
          "WHEN usd_pledged > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END)")
PLEDGE_RATIO_BOX_SQL = box_sql(r_log(_RATIO))


def pledge_ratio_by_category(spark: SparkSession, data_dir: str, min_n: int = 1000) -> DataFrame:
    """Box summary of log(pledged / goal) per category, for categories with at
    least ``min_n`` current projects.

    Boxes are computed for every category (the quantile work is spread over
    range partitions, so a category holding a third of the rows is no hot
    spot) and the small categories are dropped from the per-category result.
    """
    projects = load_normalised(spark, data_dir, PLEDGE_COLUMNS + ["category_name"])
    values = projects.select("category_name",
                             natural_log(ratio("usd_pledged", "goal_USD")).alias("value"))
    boxes = box_summary(values, "value", ["category_name"])
    return boxes.filter(F.col("n") + F.col("dropped_n") >= min_n)


def pledge_ratio_by_category_sql(min_n: int = 1000) -> str:
    return (f"SELECT * FROM ({box_sql(r_log(_RATIO), group='category_name')}) "
            f"WHERE n + dropped_n >= {int(min_n)}")


PLEDGE_RATIO_BY_CATEGORY_SQL = pledge_ratio_by_category_sql(1000)

# Deciles: probabilities 0, 0.1, ..., 1, named by percent.
DECILES = [i / 10 for i in range(11)]
DECILE_NAMES = [f"p{10 * i}" for i in range(11)]


def goal_quantiles_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles of the funding goal per outcome (linear interpolation
    between order statistics), the numeric companion of the goal density."""
    projects = load_normalised(spark, data_dir, ["goal_USD"])
    q = exact_quantiles(projects, "goal_USD", DECILES, ["success"])
    return q.select("success", "n", *[F.col(f"q{i}").alias(name) for i, name in enumerate(DECILE_NAMES)])


GOAL_QUANTILES_BY_OUTCOME_SQL = (
    f"WITH {NORM_CTE}\nSELECT success, count(goal_USD)::BIGINT AS n, "
    + ", ".join(f"quantile_cont(goal_USD::DOUBLE, {p}) AS {name}" for p, name in zip(DECILES, DECILE_NAMES))
    + "\nFROM norm WHERE goal_USD IS NOT NULL GROUP BY success")


# --- smoothers --------------------------------------------------------------

def country_points(projects: DataFrame) -> DataFrame:
    return country_rates(projects).select(natural_log("n").alias("x"), F.col("success_rate").alias("y"))


def goal_points(projects: DataFrame, min_n: int = 10) -> DataFrame:
    return goal_bins(projects, min_n).select(F.col("log_goal").alias("x"), F.col("success_rate").alias("y"))


def category_points(projects: DataFrame, min_n: int = 1000) -> DataFrame:
    rates = profile.rate_by(projects, ["category_name"]).filter(F.col("n") >= min_n)
    return rates.select(F.col("n").cast("double").alias("x"), F.col("success_rate").alias("y"))


def deadline_points(projects: DataFrame) -> DataFrame:
    rates = profile.rate_by(projects.filter(F.col("days_to_deadline").isNotNull()),
                            ["days_to_deadline"])
    return rates.select(F.col("days_to_deadline").cast("double").alias("x"),
                        F.col("success_rate").alias("y"))


def country_rate_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed country success rate against log(project count)."""
    return local_quadratic_smoother(country_points(load_normalised(spark, data_dir, ["location_country"])), "x", "y")


def goal_bin_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed success rate against log goal over goal bins of >= 10 projects."""
    return local_quadratic_smoother(goal_points(load_normalised(spark, data_dir, ["goal_USD"])), "x", "y")


def category_rate_smooth(spark: SparkSession, data_dir: str, min_n: int = 1000) -> DataFrame:
    """Smoothed category success rate against category size (large categories)."""
    return local_quadratic_smoother(category_points(load_normalised(spark, data_dir, ["category_name"]), min_n), "x", "y")


def deadline_rate_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed success rate against campaign length in days."""
    return local_quadratic_smoother(deadline_points(load_normalised(spark, data_dir, ["days_to_deadline"])), "x", "y")


_RATE_COLS = "count(*) AS n, sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS rate"
COUNTRY_RATE_SMOOTH_SQL = smoother_sql(
    f"WITH {NORM_CTE},\npts AS (SELECT {r_log('n')} AS x, rate AS y FROM "
    f"(SELECT {_RATE_COLS} FROM norm GROUP BY location_country))")
GOAL_BIN_SMOOTH_SQL = smoother_sql(
    f"WITH {NORM_CTE},\npts AS (SELECT {r_log('goal')} AS x, rate AS y FROM "
    f"(SELECT round_even(goal_USD, -2) + 0.0 AS goal, {_RATE_COLS} FROM norm GROUP BY 1) WHERE n >= 10)")
CATEGORY_RATE_SMOOTH_SQL = smoother_sql(
    f"WITH {NORM_CTE},\npts AS (SELECT n::DOUBLE AS x, rate AS y FROM "
    f"(SELECT {_RATE_COLS} FROM norm GROUP BY category_name) WHERE n >= 1000)")
DEADLINE_RATE_SMOOTH_SQL = smoother_sql(
    f"WITH {NORM_CTE},\npts AS (SELECT days_to_deadline::DOUBLE AS x, rate AS y FROM "
    f"(SELECT days_to_deadline, {_RATE_COLS} FROM norm WHERE days_to_deadline IS NOT NULL "
    f"GROUP BY days_to_deadline))")


def smooth_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the four smoothed curves with a pointwise 95 % standard-error band."""
    projects = load_normalised(spark, data_dir, BAND_COLUMNS)
    curves = {
        "country_rate": country_points(projects),
        "goal_bin": goal_points(projects),
        "category_rate": category_points(projects),
        "deadline_rate": deadline_points(projects),
    }
    bands = [smoother_band(points, "x", "y").select(F.lit(name).alias("curve"), "*")
             for name, points in curves.items()]
    out = bands[0]
    for band in bands[1:]:
        out = out.unionByName(band)
    return out


# --- report -----------------------------------------------------------------

REPORT_QUERIES = {
    "project_count": project_count,
    "launch_year_range": launch_year_range,
    "projects_by_year": projects_by_year,
    "outcome_values": outcome_values,
    "success_rate": success_rate,
    "success_by_year": success_by_year,
    "success_by_month": success_by_month,
    "success_by_day": success_by_day,
    "distinct_counts": distinct_counts,
    "country_size_histogram": country_size_histogram,
    "big_countries": big_countries,
    "country_rate_smooth": country_rate_smooth,
    "goal_bin_success": goal_bin_success,
    "goal_bin_smooth": goal_bin_smooth,
    "log_goal_density": log_goal_density,
    "category_rank": category_rank,
    "big_category_rank": big_category_rank,
    "category_rate_smooth": category_rate_smooth,
    "blurb_length_density": blurb_length_density,
    "success_by_blurb_length": success_by_blurb_length,
    "log_backers_density": log_backers_density,
    "success_by_log_backers": success_by_log_backers,
    "success_by_days_to_deadline": success_by_days_to_deadline,
    "deadline_rate_smooth": deadline_rate_smooth,
    "success_by_staff_pick": success_by_staff_pick,
    "success_by_spotlight": success_by_spotlight,
    "pledge_ratio_box": pledge_ratio_box,
    "success_by_category_year": success_by_category_year,
    "success_by_country_year": success_by_country_year,
    "goal_quantiles_by_outcome": goal_quantiles_by_outcome,
    "pledge_ratio_by_category": pledge_ratio_by_category,
}


def write_exploration_report(spark: SparkSession, data_dir: str, out_dir: str,
                             extra: dict | None = None) -> DataFrame:
    """Run every profile, distribution and rate job and write each result.

    The latest scrape of each project is found once, and every job reads the columns it
    needs of that table; ``extra`` jobs get the data folder.  Results go to
    ``out_dir/<job name>`` as Parquet.  Returns one row per job with its row count and path.
    """
    columns = [c for c in PROJECT_COLUMNS if c != "blurb"]
    projects = write_table(load_current(spark, data_dir, columns), table_path(spark, "report_projects", data_dir))
    jobs = {**{name: (job, projects) for name, job in REPORT_QUERIES.items()},
            **{name: (job, data_dir) for name, job in (extra or {}).items()}}
    rows = []
    for name, (job, data) in jobs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        job(spark, data).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "query string, rows long, path string")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile, distribution and rate job written under the shared table folder."""
    return write_exploration_report(spark, data_dir, table_path(spark, "exploration_report", data_dir))
