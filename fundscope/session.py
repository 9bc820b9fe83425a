"""Spark session helpers and the shared working folder.

Jobs that write tables or checkpoint intermediate results use the folder the
cluster names in ``spark.checkpoint.dir``.  It is read from the running
session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "fundscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    When the session names none, a session that runs in one local process gets
    a temporary folder; on a cluster this raises, since jobs must not fall back
    to a folder that only one machine can see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not conf_dir and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            conf_dir = tempfile.mkdtemp(prefix="run-")
        if not conf_dir:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach")
        sc.setCheckpointDir(conf_dir)
    return (conf_dir or current).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/fundscope/{name}/{uuid.uuid4().hex}"


def table_path(spark: SparkSession, name: str, *inputs) -> str:
    """A stable folder under the checkpoint root for a named output table.

    ``inputs`` are the data folder and parameters that the table is made from;
    tables of other inputs lie in other folders.
    """
    made_from = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/fundscope/tables/{name}/{made_from}"
