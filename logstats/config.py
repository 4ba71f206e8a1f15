"""Session-level settings shared by the jobs: where outputs go."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session setting naming the shared folder for job outputs (reports, snapshots, quarantines).
OUTPUT_DIR_CONF = "spark.logstats.outputDir"
#: Session setting with the JDBC URL of the statistics database.
JDBC_URL_CONF = "spark.logstats.jdbcUrl"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it (None when unset)."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or _conf(spark, "spark.checkpoint.dir")


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write when the caller gives no explicit target.

    Order of preference: ``spark.logstats.outputDir``, then a ``logstats`` folder in the
    session's checkpoint folder, then, in local mode only, one in the SQL warehouse folder.
    """
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/logstats"
    if not is_local(spark):
        raise ValueError(f"name a shared folder for outputs in {OUTPUT_DIR_CONF} or spark.checkpoint.dir")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/logstats"


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs in one process, where local folders and embedded databases can be used."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; each call returns a new, unused path."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """File-system path of a ``file:`` URI (embedded databases need a plain path)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Compute ``df`` once, store it and cut its lineage: a reliable checkpoint in the cluster's checkpoint
    folder when the session names one, else a Parquet table in a fresh run folder."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
