"""The scraped campaign table and the project tables derived from it.

``campaigns`` holds one row per scrape: a project may be scraped several
times and some rows are exact repeats.  ``current_projects`` keeps the latest
scrape of each project; ``clean_projects`` is the twelve-column modelling
table with a boolean outcome, normalised keys and the rounded log goal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundscope.functions.keys import normalise_category, normalise_country, success_flag
from fundscope.functions.numeric import natural_log, round_half_even
from fundscope.operators.latest import latest_rows

# Columns of a current project, in output order (the raw table adds part_file).
PROJECT_COLUMNS = [
    "project_id", "binary_state", "year", "month", "day", "location_country",
    "category_name", "goal_USD", "blurb", "blurb_length", "backers_count",
    "days_to_deadline", "staff_pick", "spotlight", "usd_pledged", "scraped_at",
]

# Columns of the clean modelling table, in output order.
CLEAN_COLUMNS = [
    "project_id", "binary_state", "year", "month", "day", "location_country",
    "category_name", "goal_USD", "blurb_length", "days_to_deadline",
    "backers_count", "staff_pick", "usd_pledged", "log_goal",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def _carried(columns: Sequence[str]) -> list[str]:
    return [c for c in PROJECT_COLUMNS if c in set(columns) | {"project_id", "scraped_at"}]


def current_projects(campaigns: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest scrape per project; exact repeats collapse; values as stored.

    ``columns`` limits the carried columns (project_id and scraped_at are
    always kept).  Rows sharing project_id and scraped_at are copies, so the
    reduction over any subset of columns yields the values of the same row,
    and a job that needs three columns neither scans nor shuffles the rest.
    """
    wanted = PROJECT_COLUMNS if columns is None else _carried(columns)
    return latest_rows(campaigns, "project_id", ["scraped_at"], wanted)


def normalised_projects(current: DataFrame) -> DataFrame:
    """Current projects with normalised keys and a boolean ``success``.

    Keeps every other column as stored; the profile queries read this.
    """
    changes = {"success": success_flag("binary_state")}
    if "location_country" in current.columns:
        changes["location_country"] = normalise_country("location_country")
    if "category_name" in current.columns:
        changes["category_name"] = normalise_category("category_name")
    return current.withColumns(changes)


def clean_projects(current: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The clean twelve-column project table (plus ``project_id``, ``log_goal``).

    ``carried`` names columns to keep as stored beside these.
    """
    return current.select(
        "project_id",
        success_flag("binary_state").alias("binary_state"),
        "year", "month", "day",
        normalise_country("location_country").alias("location_country"),
        normalise_category("category_name").alias("category_name"),
        "goal_USD", "blurb_length", "days_to_deadline", "backers_count",
        "staff_pick", "usd_pledged",
        round_half_even(natural_log("goal_USD")).alias("log_goal"),
        *carried,
    )


def load_current(spark: SparkSession, data: str | DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current projects of the data folder, or ``data`` itself where that already holds them.

    Several jobs can share one table of current projects by passing it instead of the folder.
    """
    if isinstance(data, DataFrame):
        return data if columns is None else data.select(*_carried(columns))
    return current_projects(read_campaigns(spark, data), columns)


def load_normalised(spark: SparkSession, data: str | DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Normalised current projects carrying ``columns`` (and the outcome)."""
    wanted = None if columns is None else [*columns, "binary_state"]
    return normalised_projects(load_current(spark, data, wanted))


CLEAN_SOURCE_COLUMNS = [c for c in PROJECT_COLUMNS if c not in ("blurb", "spotlight")]


def load_clean(spark: SparkSession, data_dir: str, carried: Sequence[str] = ()) -> DataFrame:
    return clean_projects(load_current(spark, data_dir, [*CLEAN_SOURCE_COLUMNS, *carried]), carried)


