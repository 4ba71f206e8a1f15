"""JSON power-on lines: keep the box address and date each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.sources.delimited import Parsed


def file_date(file_col: str = "file") -> F.Column:
    """First eight characters of the file name (the part after the last '/')."""
    return F.substring(F.substring_index(F.col(file_col), "/", -1), 1, 8)


def tag_launch_json(lines: DataFrame, run_date: str | None = None) -> DataFrame:
    """``file, mac, date`` of each JSON line whose key ``mac`` (exact name) holds a string; ``value, reason`` of the others.

    Lines that are not JSON objects, or whose ``mac`` is missing, null or not a string, are
    rejected, and so are objects that repeat a key, as it is open which of its values counts. With ``run_date`` (``yyyyMMdd``) every row is stamped with it; otherwise the date
    is taken from the file name, as the daily files are named ``yyyyMMdd…``.
    """
    doc = F.try_parse_json(F.col("value"))
    mac = F.variant_get(doc, "$.mac", "variant")
    date = F.lit(run_date) if run_date is not None else file_date()
    staged = lines.select(
        "file", "value", date.alias("date"),
        F.when(F.schema_of_variant(mac) == F.lit("STRING"), F.variant_get(doc, "$.mac", "string")).alias("mac"),
        F.when(doc.isNull(), F.lit("not JSON"))
        .when(~F.schema_of_variant(doc).startswith("OBJECT"), F.lit("not an object"))
        .when(F.coalesce(F.schema_of_variant(mac), F.lit("")) != F.lit("STRING"), F.lit("no string mac"))
        .alias("reason"),
    )
    valid = F.col("reason").isNull()
    return staged.select("file", F.when(valid, F.col("mac")).alias("mac"), F.when(valid, F.col("date")).alias("date"), F.when(~valid, F.col("value")).alias("value"), "reason")


def parse_launch_json(lines: DataFrame, run_date: str | None = None) -> Parsed:
    """The two parts of ``tag_launch_json``: ``file, mac, date`` and ``file, value, reason``."""
    tagged = tag_launch_json(lines, run_date)
    valid = F.col("reason").isNull()
    return Parsed(tagged.where(valid).select("file", "mac", "date"), tagged.where(~valid).select("file", "value", "reason"))
