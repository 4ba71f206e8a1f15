"""The hotel device registry: normalisation and database reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_COLUMNS = (
    "id", "provinceId", "cityId", "countyId", "areaCode", "customerId", "customerName", "mac", "status",
)


def normalize_mac(mac: str | F.Column = "mac") -> F.Column:
    """Box address with every ':' removed; case and other characters kept, NULL stays NULL."""
    c = F.col(mac) if isinstance(mac, str) else mac
    return F.replace(c, F.lit(":"), F.lit(""))


def normalize_registry(registry: DataFrame) -> DataFrame:
    """The nine registry columns with ``mac`` normalised; every row kept, duplicates included."""
    return registry.select(
        *[normalize_mac().alias("mac") if c == "mac" else F.col(c) for c in REGISTRY_COLUMNS]
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A whole database table or view; filters and column choices are pushed to the database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_range(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lo: int,
    hi: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows with ``lo <= column <= hi``, read by ``partitions`` parallel queries.

    The bounds only split the key range between the queries; the explicit filter (pushed to
    the database) decides which rows are returned, so the partition count cannot change them.
    """
    df = spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=partitions, properties=properties or {},
    )
    return df.where(F.col(column).between(lo, hi))
