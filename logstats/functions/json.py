"""JSON rendering of summary rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_json(**fields: Column) -> Column:
    """Compact JSON object with the given keys in the given order (no spaces)."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]))
