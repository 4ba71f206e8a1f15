"""URL traffic: hits per URL and the most visited URLs of each host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logstats.functions.net import url_host


def url_hits(urls: DataFrame) -> DataFrame:
    """``url, host, hits``: lines per exact URL; the host is parsed once per distinct URL."""
    counts = urls.groupBy("url").agg(F.count("*").alias("hits"))
    return counts.select("url", url_host("url").alias("host"), "hits")


def daily_host_hits(dated_urls: DataFrame) -> DataFrame:
    """``day, host, hits``: lines per day and host (NULL host for URLs without a scheme).

    Lines are counted per ``(day, url)`` first, so each distinct URL's host is parsed once a day.
    """
    per_url = dated_urls.groupBy("day", "url").agg(F.count("*").alias("n"))
    return per_url.groupBy("day", url_host("url").alias("host")).agg(F.sum("n").cast("bigint").alias("hits"))


def top_urls_per_host(hits: DataFrame, k: int = 3) -> DataFrame:
    """``host, url, hits, rank`` with ``rank <= k`` by hits descending, ties by URL.

    NULL hosts form one group. Spark applies the limit per task before shuffling by host, so a
    host with very many URLs sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("host").orderBy(F.desc("hits"), F.asc("url"))
    ranked = hits.select("host", "url", "hits", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k)


def top_urls_for_hosts(hits: DataFrame, hosts: Sequence[str] | DataFrame, k: int = 3) -> DataFrame:
    """Top URLs of the listed hosts only (exact, case-sensitive), filtered before ranking."""
    if isinstance(hosts, DataFrame):
        chosen = hits.join(hosts.select("host"), "host", "left_semi")
    else:
        chosen = hits.where(F.col("host").isin(list(hosts)))
    return top_urls_per_host(chosen, k)
