"""DuckDB text shared by the check queries of the jobs.

The check queries restate each job's result in plain SQL over the raw tables
(registered as views under their table names), independently of the Spark
code, so tests can compare the two engines value by value.
"""

# Current projects: latest scrape per project (copies share project_id and
# scraped_at, so any of them will do), part_file dropped.
CURRENT_CTE = r"""
cur AS (
  SELECT project_id, binary_state, "year", "month", "day", location_country,
         category_name, goal_USD, blurb, blurb_length, backers_count,
         days_to_deadline, staff_pick, spotlight, usd_pledged, scraped_at
  FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY scraped_at DESC) AS rn_
        FROM campaigns) WHERE rn_ = 1)"""

# Current projects with normalised keys and the success flag.
NORM_CTE = CURRENT_CTE + r""",
norm AS (
  SELECT * REPLACE (
           nullif(upper(regexp_replace(location_country, '^\s+|\s+$', '', 'g')), '') AS location_country,
           nullif(lower(regexp_replace(category_name, '^\s+|\s+$', '', 'g')), '') AS category_name),
         coalesce(lower(regexp_replace(binary_state, '^\s+|\s+$', '', 'g')) = 'successful', false) AS success
  FROM cur)"""


def r_log(expr: str) -> str:
    """SQL for the natural log with log(0) = -Infinity and log(x < 0) = NaN."""
    x = f"CAST({expr} AS DOUBLE)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN'::DOUBLE "
            f"WHEN {x} > 0 THEN ln({x}) WHEN {x} = 0 THEN '-Infinity'::DOUBLE "
            f"ELSE 'NaN'::DOUBLE END)")


def r_round(expr: str) -> str:
    """SQL for rounding half to even to a whole number, -0 written as 0."""
    return (f"(CASE WHEN {expr} IS NULL THEN NULL WHEN NOT isfinite({expr}) THEN {expr} "
            f"ELSE round_even({expr}, 0) + 0.0 END)")


def rate_sql(keys: str, where: str = "") -> str:
    return (f"WITH {NORM_CTE}\nSELECT {keys}, count(*)::BIGINT AS n, "
            f"sum(CASE WHEN success THEN 1 ELSE 0 END) / count(*) AS success_rate\n"
            f"FROM norm {where} GROUP BY {keys}")


def smoother_sql(points_cte: str) -> str:
    """Local quadratic smoother over a CTE ``pts(x, y)`` (80 grid points, span 0.75)."""
    return points_cte + r""",
fin AS (SELECT x, y FROM pts WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)),
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM fin),
grid AS (SELECT (range + 1)::INT AS grid_no, lo + range * ((hi - lo) / 79.0) AS g
         FROM st, range(80) WHERE n > 0),
ex AS (SELECT grid_no, g, x, y, abs(x - g) AS d,
              row_number() OVER (PARTITION BY grid_no ORDER BY abs(x - g)) AS rn
       FROM grid, fin),
qq AS (SELECT grid_no, d AS q FROM ex, st WHERE rn = floor(0.75 * n)),
wt AS (SELECT ex.grid_no, x, y, x - g AS u,
              CASE WHEN d < q THEN power(1 - power(d / q, 3), 3) ELSE 0 END AS w
       FROM ex LEFT JOIN qq USING (grid_no)),
sums AS (SELECT grid_no, sum(w) s0, sum(w*u) s1, sum(w*u*u) s2, sum(w*u*u*u) s3, sum(w*u*u*u*u) s4,
                sum(w*y) t0, sum(w*u*y) t1, sum(w*u*u*y) t2,
                count(DISTINCT CASE WHEN w > 0 THEN x END) AS support
         FROM wt GROUP BY grid_no),
dets AS (SELECT *, s0*(s2*s4 - s3*s3) - s1*(s1*s4 - s3*s2) + s2*(s1*s3 - s2*s2) AS dt,
                t0*(s2*s4 - s3*s3) - s1*(t1*s4 - s3*t2) + s2*(t1*s3 - s2*t2) AS da
         FROM sums)
SELECT grid.grid_no, g AS x, CASE WHEN support >= 3 AND dt <> 0 THEN da / dt END AS fit
FROM grid LEFT JOIN dets USING (grid_no)"""


def density_sql(value_expr: str, adjust: float, source: str = "cur") -> str:
    """Gaussian kernel density at 512 points of the finite values of an expression."""
    return f"""WITH {NORM_CTE},
vals AS (SELECT {value_expr} AS v FROM {source}),
fin AS (SELECT v FROM vals WHERE v IS NOT NULL AND isfinite(v)),
st AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
              quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM fin),
bw AS (SELECT *, {adjust} * 0.9 * (CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
                               WHEN sd > 0 THEN sd WHEN abs(lo) > 0 THEN abs(lo) ELSE 1 END)
              * power(n, -0.2) AS bw, (hi - lo) / 511.0 AS step
       FROM st WHERE n >= 2),
grid AS (SELECT (range + 1)::INT AS point_no FROM range(512))
SELECT point_no, lo + (point_no - 1) * step AS x,
       sum(exp(-0.5 * ((lo + (point_no - 1) * step - v) / bw) ^ 2)) / (n * bw * sqrt(2 * pi())) AS density
FROM grid, bw, fin GROUP BY point_no, lo, step, n, bw"""


def box_sql(value_expr: str, extra_ctes: str = "", source: str = "norm", group: str = "success") -> str:
    """Box summary per ``group`` of an expression over ``source`` (default: the
    normalised current projects, grouped by success).  Null group keys form
    one group."""
    return f"""WITH {NORM_CTE}{extra_ctes},
vals AS (SELECT {group} AS g_, {value_expr} AS v FROM {source}),
fin AS (SELECT * FROM vals WHERE v IS NOT NULL AND isfinite(v)),
q AS (SELECT g_, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM fin GROUP BY g_),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT fin.g_, min(v) FILTER (WHERE v >= lf) AS lower, max(v) FILTER (WHERE v <= hf) AS upper,
             count(*) FILTER (WHERE v < lf OR v > hf) AS outliers
      FROM fin JOIN f ON fin.g_ IS NOT DISTINCT FROM f.g_ GROUP BY fin.g_),
c AS (SELECT g_, count(*) FILTER (WHERE v IS NOT NULL AND isfinite(v))::BIGINT AS n,
             count(*) FILTER (WHERE v IS NULL OR NOT isfinite(v))::BIGINT AS dropped_n
      FROM vals GROUP BY g_)
SELECT c.g_ AS {group}, n, dropped_n, q1, median, q3, lower, upper, coalesce(outliers, 0)::BIGINT AS outliers
FROM c LEFT JOIN f ON c.g_ IS NOT DISTINCT FROM f.g_ LEFT JOIN w ON c.g_ IS NOT DISTINCT FROM w.g_"""
