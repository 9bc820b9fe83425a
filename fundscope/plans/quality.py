"""Checks on the raw campaign rows, before any cleaning.

``data_quality_report`` counts rows failing each check (repeats included);
``rescrape_history`` compares the first and latest scrape of projects that
were scraped more than once.  Rows equal in project_id and scraped_at are
copies, so distinct rows are distinct (project_id, scraped_at) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.keys import strip_ws
from fundscope.sources.campaigns import read_campaigns

CHECKS = [
    "null_country", "country_case", "category_form", "null_blurb", "blank_blurb",
    "null_blurb_length", "null_days_to_deadline", "nonpositive_goal", "zero_backers",
    "repeated_row", "rescraped_project",
]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def quality_counts(campaigns: DataFrame) -> DataFrame:
    """One row per check with the number of rows (or projects) failing it."""
    country, category, blurb = F.col("location_country"), F.col("category_name"), F.col("blurb")
    row_checks = campaigns.agg(
        _count_if(country.isNull()).alias("null_country"),
        _count_if(country.isNotNull() & (country != F.upper(strip_ws(country)))).alias("country_case"),
        _count_if(category != F.lower(strip_ws(category))).alias("category_form"),
        _count_if(blurb.isNull()).alias("null_blurb"),
        _count_if(blurb.isNotNull() & (strip_ws(blurb) == "")).alias("blank_blurb"),
        _count_if(F.col("blurb_length").isNull()).alias("null_blurb_length"),
        _count_if(F.col("days_to_deadline").isNull()).alias("null_days_to_deadline"),
        _count_if(F.col("goal_USD") <= 0).alias("nonpositive_goal"),
        _count_if(F.col("backers_count") == 0).alias("zero_backers"),
    )
    # Scrapes per project: rows per (project, scraped_at) collapse copies.
    scrapes = (campaigns.groupBy("project_id", "scraped_at").agg(F.count(F.lit(1)).alias("rows"))
               .groupBy("project_id").agg(F.count(F.lit(1)).alias("scrapes"),
                                          F.sum("rows").alias("rows")))
    key_checks = scrapes.agg(
        F.coalesce(F.sum(F.col("rows") - F.col("scrapes")), F.lit(0)).cast("long").alias("repeated_row"),
        _count_if(F.col("scrapes") > 1).alias("rescraped_project"))
    wide = row_checks.crossJoin(key_checks)
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CHECKS]) \
        .unpivot([], CHECKS, "check", "n")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_counts(read_campaigns(spark, data_dir))


DATA_QUALITY_REPORT_SQL = r"""WITH s AS (
  SELECT project_id, count(DISTINCT scraped_at) AS scrapes, count(*) AS rows
  FROM campaigns GROUP BY project_id)
SELECT 'null_country' AS "check", count(*) FILTER (WHERE location_country IS NULL)::BIGINT AS n FROM campaigns
UNION ALL SELECT 'country_case', count(*) FILTER (WHERE location_country <> upper(regexp_replace(location_country, '^\s+|\s+$', '', 'g')))::BIGINT FROM campaigns
UNION ALL SELECT 'category_form', count(*) FILTER (WHERE category_name <> lower(regexp_replace(category_name, '^\s+|\s+$', '', 'g')))::BIGINT FROM campaigns
UNION ALL SELECT 'null_blurb', count(*) FILTER (WHERE blurb IS NULL)::BIGINT FROM campaigns
UNION ALL SELECT 'blank_blurb', count(*) FILTER (WHERE regexp_replace(blurb, '^\s+|\s+$', '', 'g') = '')::BIGINT FROM campaigns
UNION ALL SELECT 'null_blurb_length', count(*) FILTER (WHERE blurb_length IS NULL)::BIGINT FROM campaigns
UNION ALL SELECT 'null_days_to_deadline', count(*) FILTER (WHERE days_to_deadline IS NULL)::BIGINT FROM campaigns
UNION ALL SELECT 'nonpositive_goal', count(*) FILTER (WHERE goal_USD <= 0)::BIGINT FROM campaigns
UNION ALL SELECT 'zero_backers', count(*) FILTER (WHERE backers_count = 0)::BIGINT FROM campaigns
UNION ALL SELECT 'repeated_row', coalesce(sum(rows - scrapes), 0)::BIGINT FROM s
UNION ALL SELECT 'rescraped_project', count(*) FILTER (WHERE scrapes > 1)::BIGINT FROM s"""


def scrape_history(campaigns: DataFrame) -> DataFrame:
    """Projects with two or more distinct scrapes: first versus latest scrape."""
    snap = F.struct("scraped_at", "backers_count", "usd_pledged")
    per = campaigns.groupBy("project_id").agg(
        F.count_distinct("scraped_at").alias("scrapes"),
        F.min(snap).alias("first"), F.max(snap).alias("last"))
    return per.filter(F.col("scrapes") >= 2).select(
        "project_id", F.col("scrapes").cast("long").alias("scrapes"),
        F.col("first.scraped_at").alias("first_scraped_at"),
        F.col("last.scraped_at").alias("last_scraped_at"),
        F.col("first.backers_count").alias("backers_first"),
        F.col("last.backers_count").alias("backers_last"),
        F.col("first.usd_pledged").alias("pledged_first"),
        F.col("last.usd_pledged").alias("pledged_last"))


def rescrape_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrape_history(read_campaigns(spark, data_dir))


RESCRAPE_HISTORY_SQL = """SELECT project_id, count(DISTINCT scraped_at)::BIGINT AS scrapes,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
       arg_min(backers_count, scraped_at) AS backers_first, arg_max(backers_count, scraped_at) AS backers_last,
       arg_min(usd_pledged, scraped_at) AS pledged_first, arg_max(usd_pledged, scraped_at) AS pledged_last
FROM campaigns GROUP BY project_id HAVING count(DISTINCT scraped_at) >= 2"""
