"""Applies a Python function to every text of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
}


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, fields: str,
    load: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
) -> DataFrame:
    """The id column of ``docs`` beside new columns made from its texts.

    ``fields`` declares the new columns as DDL. ``load`` runs once in each task and returns the function
    that turns a list of texts into one sequence of values for each new column. All other columns of
    ``docs`` are left out, so their names cannot clash with the new ones.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    added = StructType.fromDDL(fields)
    types = [_ARROW[f.dataType.simpleString()] for f in added]
    names = [id_col, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = load()
        for batch in batches:
            columns = apply(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)

    return rows.mapInArrow(run, StructType([type(f)(id_col, f.dataType) for f in rows.schema[:1]] + list(added)))
