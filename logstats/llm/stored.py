"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logstats.config import run_folder


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and read it back.

    This cuts the lineage, and Spark then knows the table's size when it chooses how to join it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
