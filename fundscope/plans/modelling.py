"""Split, penalty sweep and effect encoding jobs.

All of them start from the clean project table and the leak-safe split of
``operators.splitting`` (seed 1 by default).  The outcome y is 1 for a
success and 0 otherwise; mu is the mean of y over the train split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import encoding
from fundscope.operators.splitting import assign_splits, ladder_members, leak_rows
from fundscope.session import table_path
from fundscope.sources.campaigns import load_clean

DEFAULT_SEED = 1
DEFAULT_PENALTY = 160


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result as Parquet and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_projects(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clean projects with their split, with the outcome as y (checkpointed)."""
    assigned = assign_splits(load_clean(spark, data_dir), seed=seed)
    return assigned.withColumn("y", encoding.outcome_value("binary_state"))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split label per project, written as a table."""
    out = split_projects(spark, data_dir, seed).select("project_id", "split")
    return write_table(out, table_path(spark, "holdout_split", data_dir, seed))


def split_leak_check(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     fail: bool = True) -> DataFrame:
    """Holdout rows with unseen key values; raises when any is found."""
    leaks = leak_rows(split_projects(spark, data_dir, seed)).checkpoint(eager=True)
    if fail and leaks.count() > 0:
        raise ValueError(f"split leaks: {leaks.limit(5).collect()}")
    return leaks


def size_ladder(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stratified 1 / 10 / 30 percent subsets of train, written as a table."""
    out = ladder_members(split_projects(spark, data_dir, seed), seed=seed)
    return write_table(out, table_path(spark, "size_ladder", data_dir, seed))


def train_rate(assigned: DataFrame) -> tuple[int, float]:
    row = assigned.filter(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mu")).first()
    return int(row["n"]), float(row["mu"])


def base_rate(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    n, mu = train_rate(split_projects(spark, data_dir, seed))
    return spark.createDataFrame([(n, mu)], "n long, mu double")


@dataclass
class EncoderInputs:
    assigned: DataFrame
    mu: float
    train_stats: DataFrame
    test_stats: DataFrame
    test_n: int
    test_q: float


def encoder_inputs(assigned: DataFrame) -> EncoderInputs:
    """mu and the level statistics of train and test (one pass each)."""
    _, mu = train_rate(assigned)
    train_stats = encoding.level_statistics(assigned.filter(F.col("split") == "train"), mu) \
        .checkpoint(eager=True)
    test_stats = encoding.level_statistics(assigned.filter(F.col("split") == "test"), mu) \
        .checkpoint(eager=True)
    # Test size and sum of squared residuals from a marginal of stage 1.
    tot = test_stats.filter((F.col("i") == 0) & (F.col("k") == 1)).agg(
        F.sum("cnt").alias("n"), F.sum("ss").alias("q")).first()
    return EncoderInputs(assigned, mu, train_stats, test_stats,
                         int(tot["n"] or 0), float(tot["q"] or 0.0))


def penalty_curve_from(inputs: EncoderInputs, lambdas=encoding.PENALTY_GRID) -> DataFrame:
    effects = encoding.staged_effects(inputs.train_stats, lambdas)
    return encoding.sweep_errors(effects, inputs.test_stats, inputs.test_n, inputs.test_q)


def choose_penalty(curve: DataFrame) -> tuple[int, float]:
    best = curve.orderBy(F.col("rmse").asc_nulls_last(), F.col("lambda").asc()).first()
    return int(best["lambda"]), float(best["rmse"])


def penalty_curve(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test RMSE of the additive effect score for penalties 0, 10, ..., 500."""
    return penalty_curve_from(encoder_inputs(split_projects(spark, data_dir, seed)))


def best_penalty(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The penalty with the least test RMSE (smallest on a tie)."""
    lam, rmse = choose_penalty(penalty_curve(spark, data_dir, seed).checkpoint(eager=True))
    return spark.createDataFrame([(lam, rmse)], "lambda int, rmse double")


def effects_at(inputs: EncoderInputs, lam: int) -> DataFrame:
    return encoding.staged_effects(inputs.train_stats, [lam]).select("k", "level", "b", "n")


def effect_table_rows(effects: DataFrame) -> DataFrame:
    names = F.element_at(F.array(*[F.lit(e) for e in encoding.EFFECTS]), F.col("k"))
    return effects.select(names.alias("feature"), "level", F.col("b").alias("effect"),
                          F.col("n").cast("long").alias("n"))


def effect_tables(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Effect of every level of the eight features at penalty ``lam``."""
    inputs = encoder_inputs(split_projects(spark, data_dir, seed))
    return effect_table_rows(effects_at(inputs, lam))


def effect_shrinkage(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Per level of each feature: the fitted effect, the unpenalised mean
    residual it shrinks, and the shrink factor n / (n + lambda).

    Each effect is the level's residual sum over (n + lambda), so the raw
    mean residual is effect * (n + lambda) / n; small levels are pulled
    furthest towards zero.
    """
    table = effect_tables(spark, data_dir, lam, seed)
    n = F.col("n").cast("double")
    return table.select("feature", "level", "n", "effect",
                        (F.col("effect") * (n + lam) / n).alias("raw_mean_residual"),
                        (n / (n + lam)).alias("shrink_factor"))


ENCODED_COLUMNS = ["project_id", "split", "y", *encoding.EFFECTS, "pred"]


def encode_with(inputs: EncoderInputs, lam: int) -> DataFrame:
    encoded = encoding.attach_effects(inputs.assigned, effects_at(inputs, lam), inputs.mu)
    return encoded.select(*ENCODED_COLUMNS)


def encoded_projects(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Encoded rows of every split (not written); shared by the model jobs."""
    return encode_with(encoder_inputs(split_projects(spark, data_dir, seed)), lam)


def encode_projects(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Every clean project with its eight effects and additive score, written."""
    return write_table(encoded_projects(spark, data_dir, lam, seed), table_path(spark, "encoded_projects", data_dir, lam, seed))


def split_rmse(encoded: DataFrame) -> DataFrame:
    err = F.col("y") - F.col("pred")
    return encoded.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                        F.sqrt(F.avg(err * err)).alias("rmse"))


def additive_rmse(spark: SparkSession, data_dir: str, lam: int = DEFAULT_PENALTY,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """RMSE of the additive effect score per split at penalty ``lam``."""
    return split_rmse(encoded_projects(spark, data_dir, lam, seed))


def tune_and_encode(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Choose the penalty on test, then encode every project with it.

    Writes the penalty curve, the effect tables and the encoded table.
    """
    inputs = encoder_inputs(split_projects(spark, data_dir, seed))
    curve = write_table(penalty_curve_from(inputs), table_path(spark, "penalty_curve", data_dir, seed))
    lam, _ = choose_penalty(curve)
    write_table(effect_table_rows(effects_at(inputs, lam)), table_path(spark, "effect_tables", data_dir, seed))
    encoded = encode_with(inputs, lam).withColumn("lambda", F.lit(lam).cast("int"))
    return write_table(encoded, table_path(spark, "tuned_encoded_projects", data_dir, seed))


# --- DuckDB restatements ------------------------------------------------------
# The split by window ranks over the same md5 draw order, and the staged
# effects computed row by row (one CTE per stage), independent of the
# statistics-based Spark plan above.

def _seen_all(table: str, cond: str, alias: str) -> str:
    return " AND ".join(
        f"EXISTS (SELECT 1 FROM {table} r WHERE {cond} AND r.{c} IS NOT DISTINCT FROM {alias}.{c})"
        for c in ("location_country", "category_name", "blurb_length"))


def _stage_sql(source: str, lam_expr: str, with_lam: bool) -> str:
    """CTEs e1..e8 (effects) and r1..r8 (rows with effects) over ``source``."""
    parts, prev, resid = [], source, "y - mu"
    lam_key = "lam, " if with_lam else ""
    for k, (name, col) in enumerate(encoding.STAGES, start=1):
        lv = f'CAST("{col}" AS VARCHAR)'
        parts.append(
            f"e{k} AS (SELECT {lam_key}{lv} AS lv, sum({resid}) / (count(*) + {lam_expr}) AS b, count(*) AS n "
            f"FROM {prev} t, mu WHERE split = 'train' GROUP BY {lam_key}lv)")
        join_lam = "t.lam = e.lam AND " if with_lam else ""
        parts.append(
            f"r{k} AS (SELECT t.*, coalesce(e.b, 0) AS {name} FROM {prev} t LEFT JOIN e{k} e "
            f"ON {join_lam}CAST(t.\"{col}\" AS VARCHAR) IS NOT DISTINCT FROM e.lv)")
        prev, resid = f"r{k}", f"{resid} - {name}"
    return ",\n".join(parts)


_CLEAN_SELECT = """SELECT project_id,
       coalesce(lower(regexp_replace(binary_state, '^\\s+|\\s+$', '', 'g')) = 'successful', false) AS binary_state,
       "year", "month", "day",
       nullif(upper(regexp_replace(location_country, '^\\s+|\\s+$', '', 'g')), '') AS location_country,
       nullif(lower(regexp_replace(category_name, '^\\s+|\\s+$', '', 'g')), '') AS category_name,
       goal_USD, blurb_length, days_to_deadline, backers_count, staff_pick, usd_pledged,
       (CASE WHEN goal_USD IS NULL THEN NULL WHEN isnan(goal_USD) THEN 'NaN'::DOUBLE
             WHEN goal_USD > 0 THEN round_even(ln(goal_USD), 0) + 0.0
             WHEN goal_USD = 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END) AS log_goal
FROM cur"""

ASSIGNED_CTE = f"""{{current}},
clean AS ({_CLEAN_SELECT}),
d1 AS (SELECT *, row_number() OVER (PARTITION BY binary_state
                  ORDER BY md5(project_id::VARCHAR || ':1:validation'), project_id) - 1
                 < ceil(count(*) OVER (PARTITION BY binary_state) * 0.1) AS v_drawn FROM clean),
s1 AS (SELECT d1.*, v_drawn AND {_seen_all('d1', 'NOT r.v_drawn', 'd1')} AS v_keep FROM d1),
pool AS (SELECT * EXCLUDE (v_drawn, v_keep) FROM s1 WHERE NOT v_keep),
d2 AS (SELECT *, row_number() OVER (PARTITION BY binary_state
                  ORDER BY md5(project_id::VARCHAR || ':1:test'), project_id) - 1
                 < ceil(count(*) OVER (PARTITION BY binary_state) * 0.2) AS t_drawn FROM pool),
s2 AS (SELECT d2.* EXCLUDE (t_drawn),
              CASE WHEN t_drawn AND {_seen_all('d2', 'NOT r.t_drawn', 'd2')} THEN 'test' ELSE 'train' END AS split
       FROM d2),
assigned AS (SELECT * EXCLUDE (v_drawn, v_keep), 'validation' AS split FROM s1 WHERE v_keep
             UNION ALL BY NAME SELECT * FROM s2),
yrows AS (SELECT *, CASE WHEN binary_state THEN 1.0 ELSE 0.0 END AS y FROM assigned),
mu AS (SELECT avg(y) AS mu FROM yrows WHERE split = 'train')"""


def _assigned(current_cte: str) -> str:
    return ASSIGNED_CTE.replace("{current}", current_cte)


def _level_text(expr: str) -> str:
    return (f"CASE WHEN {expr} = 'nan' THEN 'NaN' WHEN {expr} = '-inf' THEN '-Infinity' "
            f"WHEN {expr} = 'inf' THEN 'Infinity' ELSE {expr} END")


from fundscope.plans.sql_common import CURRENT_CTE as _CUR  # noqa: E402

HOLDOUT_SPLIT_SQL = f"WITH {_assigned(_CUR)}\nSELECT project_id, split FROM assigned"

SPLIT_LEAK_CHECK_SQL = f"""WITH {_assigned(_CUR)},
checks AS (
  SELECT a.project_id, a.split, c.column_name,
         CASE c.column_name WHEN 'location_country' THEN EXISTS (SELECT 1 FROM assigned r WHERE r.split IN ('train', CASE WHEN a.split = 'validation' THEN 'test' ELSE 'train' END) AND r.location_country IS NOT DISTINCT FROM a.location_country)
                            WHEN 'category_name' THEN EXISTS (SELECT 1 FROM assigned r WHERE r.split IN ('train', CASE WHEN a.split = 'validation' THEN 'test' ELSE 'train' END) AND r.category_name IS NOT DISTINCT FROM a.category_name)
                            ELSE EXISTS (SELECT 1 FROM assigned r WHERE r.split IN ('train', CASE WHEN a.split = 'validation' THEN 'test' ELSE 'train' END) AND r.blurb_length IS NOT DISTINCT FROM a.blurb_length) END AS seen
  FROM assigned a, (VALUES ('location_country'), ('category_name'), ('blurb_length')) c(column_name)
  WHERE a.split <> 'train')
SELECT project_id, split, column_name FROM checks WHERE NOT seen"""

SIZE_LADDER_SQL = f"""WITH {_assigned(_CUR)},
ranked AS (SELECT project_id, row_number() OVER (PARTITION BY binary_state
                  ORDER BY md5(project_id::VARCHAR || ':1:ladder'), project_id) - 1 AS r,
                  count(*) OVER (PARTITION BY binary_state) AS n
           FROM assigned WHERE split = 'train')
SELECT project_id, f::DOUBLE AS fraction FROM ranked, (VALUES (0.01), (0.1), (0.3)) v(f) WHERE r < ceil(n * f)"""

BASE_RATE_SQL = f"WITH {_assigned(_CUR)}\nSELECT count(*)::BIGINT AS n, avg(y) AS mu FROM yrows WHERE split = 'train'"

PENALTY_CURVE_SQL = f"""WITH {_assigned(_CUR)},
lams AS (SELECT range::INT AS lam FROM range(0, 501, 10)),
grid AS (SELECT l.lam, t.* FROM lams l, yrows t),
{_stage_sql('grid', 'lam', True)}
SELECT lam AS "lambda", sqrt(avg(power(y - (mu + b_y + b_m + b_d + b_co + b_cat + b_g + b_bl + b_dd), 2))) AS rmse
FROM r8, mu WHERE split = 'test' GROUP BY lam"""

BEST_PENALTY_SQL = (f"WITH curve AS ({PENALTY_CURVE_SQL})\n"
                    f"SELECT \"lambda\", rmse FROM curve ORDER BY rmse, \"lambda\" LIMIT 1")

_FIXED_STAGES = _stage_sql("yrows", "160", False)

EFFECT_TABLES_SQL = f"""WITH {_assigned(_CUR)},
{_FIXED_STAGES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feature, {_level_text('lv')} AS level, b AS effect, n::BIGINT AS n FROM e{k}"
    for k, (name, _) in enumerate(encoding.STAGES, start=1))

EFFECT_SHRINKAGE_SQL = (
    f"SELECT feature, level, n, effect, effect * (n + {DEFAULT_PENALTY}) / n AS raw_mean_residual, "
    f"n / (n + {DEFAULT_PENALTY}) AS shrink_factor FROM ({EFFECT_TABLES_SQL})")

ENCODE_PROJECTS_SQL = f"""WITH {_assigned(_CUR)},
{_FIXED_STAGES}
SELECT project_id, split, y, b_y, b_m, b_d, b_co, b_cat, b_g, b_bl, b_dd,
       mu + b_y + b_m + b_d + b_co + b_cat + b_g + b_bl + b_dd AS pred
FROM r8, mu"""

ADDITIVE_RMSE_SQL = (f"WITH enc AS ({ENCODE_PROJECTS_SQL})\n"
                     f"SELECT split, count(*)::BIGINT AS n, sqrt(avg(power(y - pred, 2))) AS rmse "
                     f"FROM enc GROUP BY split")
