"""Structured Streaming jobs over arriving campaign rows.

A streaming aggregation keeps the latest scrape of each project in the state
store.  Each micro-batch writes the projects it touched to
``changes/batch=<id>``, overwritten if the batch is replayed after a failure,
so restarts never count twice.  The current projects are the latest row per
project over that change log, and the rates per year are counted from them.
A late or repeated row changes nothing.

A job's checkpoint and change log lie in one folder for each data folder: a
stopped job continues where it stopped, and a later run reads new files only.
A table that is a single file grows by being rewritten, and a file stream never
reads a path twice; each version of such a file has a folder of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.keys import success_flag
from fundscope.operators.latest import latest_rows
from fundscope.operators.profile import rate_by
from fundscope.session import table_path
from fundscope.sources.campaigns import PROJECT_COLUMNS, read_campaigns

YEAR_COLUMNS = ["project_id", "binary_state", "year", "scraped_at"]


def campaign_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Campaign rows arriving as Parquet files in ``source_dir``, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def run_latest_projects(stream: DataFrame, checkpoint_dir: str, output_dir: str,
                        columns: Sequence[str] = PROJECT_COLUMNS) -> None:
    """Process all available input, keeping the latest scrape per project."""
    payload = [c for c in columns if c not in ("project_id", "scraped_at")]
    latest = stream.groupBy("project_id").agg(F.max(F.struct("scraped_at", *payload)).alias("s"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("project_id", "s.*").write.mode("overwrite") \
            .parquet(f"{output_dir}/changes/batch={batch_id:012d}")

    query = (latest.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest_projects(spark: SparkSession, output_dir: str, columns: Sequence[str] = PROJECT_COLUMNS) -> DataFrame:
    return latest_rows(spark.read.parquet(f"{output_dir}/changes"), "project_id", ["scraped_at"], columns)


def read_success_by_year(spark: SparkSession, output_dir: str) -> DataFrame:
    """Projects and success rate per launch year over the change log."""
    projects = read_latest_projects(spark, output_dir, YEAR_COLUMNS)
    return rate_by(projects, ["year"], success_flag("binary_state")).drop("successes")


def _file_version(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Size and modification time of the file at ``path``; empty if it is a folder."""
    files = spark.read.format("binaryFile").load(path)
    whole = files.where(F.substring_index("path", "/", -1) == path.rsplit("/", 1)[-1])
    return tuple(n for r in whole.select("length", F.unix_micros("modificationTime")).collect() for n in r)


def _follow_campaigns(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]) -> str:
    """Log what the campaign table has gained since the last run; returns the log's folder."""
    folder = data_dir.rstrip("/")
    state = table_path(spark, name, data_dir, *_file_version(spark, f"{folder}/campaigns.parquet"))
    # A file stream reads a folder or a pattern; the table may also be a single file.
    stream = campaign_stream(spark, f"{folder}/campaigns.{{parquet}}",
                             read_campaigns(spark, data_dir).schema, files_per_trigger=1000)
    run_latest_projects(stream, f"{state}/checkpoint", state, columns)
    return state


def stream_current_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scrape per project, kept up to date from newly arrived campaign files."""
    return read_latest_projects(spark, _follow_campaigns(spark, data_dir, "stream_current_projects", PROJECT_COLUMNS))


def streaming_success_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate per launch year, kept up to date from newly arrived campaign files."""
    return read_success_by_year(spark, _follow_campaigns(spark, data_dir, "streaming_success_by_year", YEAR_COLUMNS))
