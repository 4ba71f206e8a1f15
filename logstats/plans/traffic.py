"""URL traffic jobs: hits per URL and the top URLs of each host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.config import materialize, run_folder
from logstats.operators import traffic as T
from logstats.sinks.files import write_per_key
from logstats.sources.logs import dated_url_log, url_log
from logstats.sources.tables import read_table


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return T.url_hits(url_log(read_table(spark, root, "web_hits")))


def url_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits per exact URL, with its host."""
    return _hits(spark, root)


def host_daily_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits per day and host, to follow how traffic to each site changes (lines without a date
    in their time field are left out)."""
    dated = dated_url_log(read_table(spark, root, "web_hits")).where(F.col("day").isNotNull())
    return T.daily_host_hits(dated)


def host_top_urls(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most visited URLs of each host."""
    return T.top_urls_per_host(_hits(spark, root), k)


def busiest_hosts(hits: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` hosts with the most hits (a top-n report, e.g. to choose hosts to follow)."""
    return (
        hits.where(F.col("host").isNotNull()).groupBy("host").agg(F.sum("hits").alias("total"))
        .orderBy(F.desc("total"), F.asc("host")).limit(n)
    )


def selected_hosts_top_urls(spark: SparkSession, root: str, hosts: Sequence[str] | None = None,
                            k: int = 3) -> DataFrame:
    """Top URLs of each listed host; without a list, of every host seen in the log.

    A list is matched exactly and case-sensitively, so a URL without a host never qualifies.
    """
    hits = _hits(spark, root)
    if hosts is None:
        return T.top_urls_per_host(hits.where(F.col("host").isNotNull()), k)
    return T.top_urls_for_hosts(hits, hosts, k)


def host_partitioned_top_urls(spark: SparkSession, root: str, k: int = 2, target: str | None = None) -> DataFrame:
    """Top ``k`` URLs per host, written with one folder per host, rows sorted by rank."""
    top = materialize(T.top_urls_per_host(_hits(spark, root), k).where(F.col("host").isNotNull()))
    write_per_key(top, "host", ["rank"], target or run_folder(spark, "host_top_urls"))
    return top
