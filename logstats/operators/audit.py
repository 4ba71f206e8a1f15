"""Registry entries that make usage reports wrong, found by comparing the registry with the power-on log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.sources.registry import normalize_mac


def _usable(address: Column) -> Column:
    return F.coalesce(address.rlike(r"^[0-9A-Fa-f]{12}\z"), F.lit(False))


def registry_audit(registry: DataFrame, launch: DataFrame) -> DataFrame:
    """``problem, item, hotels``: one row for each problem and the registry id or box that has it.

    An address is usable if it is 12 hex digits, colons aside; the box is that address in upper case.

    * ``bad_address``: the id of a registry row without a usable address.
    * ``several_hotels``: a box listed under more than one hotel.
    * ``unregistered``: a box of the log without a registry row; it has no hotels.
    * ``missed``: a box of both whose spellings differ (upper or lower case), so that reports take it for silent.

    Each side is read and aggregated once. A box has a few spellings and hotels, however often it occurs.
    """
    listed = registry.select("id", "customerId", normalize_mac().alias("address")).withColumn("usable", _usable(F.col("address")))
    key = F.when(F.col("usable"), F.upper("address")).otherwise(F.col("id"))
    listed = listed.groupBy("usable", key.alias("item")).agg(
        F.array_sort(F.collect_set("customerId")).alias("hotels"), F.collect_set(F.when(F.col("usable"), F.col("address"))).alias("listed_as"))
    seen = launch.select("mac").distinct().where(_usable(F.col("mac")))
    seen = seen.groupBy(F.upper("mac").alias("box")).agg(F.collect_set("mac").alias("logged_as"))
    both = listed.join(seen, F.col("usable") & (F.col("item") == F.col("box")), "full")
    none = F.array().cast("array<string>")
    problems = {
        "bad_address": ~F.col("usable"),
        "several_hotels": F.col("usable") & (F.size("hotels") > 1),
        "unregistered": F.col("item").isNull(),
        "missed": F.col("usable") & F.col("box").isNotNull() & ~F.arrays_overlap("listed_as", "logged_as"),
    }
    found = F.filter(F.array(*(F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in problems.items())), lambda p: p.isNotNull())
    return both.select(F.explode(found).alias("problem"), F.coalesce("item", "box").alias("item"), F.coalesce("hotels", none).alias("hotels"))
