"""Publishing results to a key-value store (hash fields, string keys and expiring lists).

Results are first expressed as a DataFrame of commands, one row per key, and then either sent
by every partition through a client created on the executor (``client_factory``), or written
as a Parquet *outbox* that a loader replays into the store. A client must offer
``hset(key, field, value)``, ``set(key, value)``, ``delete(key)`` and
``replace_list(key, items, ttl)``, the last one atomic (delete, push and expire in one
transaction). ``RedisClient`` adapts a ``redis`` connection when that package is installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.sinks.files import write_parquet

COMMAND_SCHEMA = "op string, key string, field string, value string, items array<string>, ttl bigint"


class KeyValueClient(Protocol):
    def hset(self, key: str, field: str, value: str) -> Any: ...
    def set(self, key: str, value: str) -> Any: ...
    def delete(self, key: str) -> Any: ...
    def replace_list(self, key: str, items: list[str], ttl: int | None) -> Any: ...


class RedisClient:
    """``KeyValueClient`` over a ``redis.Redis`` connection (the package is optional)."""

    def __init__(self, **connection: Any) -> None:
        import redis  # imported on the executor that publishes

        self._r = redis.Redis(**connection)

    def hset(self, key: str, field: str, value: str) -> Any:
        return self._r.hset(key, field, value)

    def set(self, key: str, value: str) -> Any:
        return self._r.set(key, value)

    def delete(self, key: str) -> Any:
        return self._r.delete(key)

    def replace_list(self, key: str, items: list[str], ttl: int | None) -> Any:
        pipe = self._r.pipeline(transaction=True)
        pipe.delete(key)
        if items:
            pipe.rpush(key, *items)
            if ttl:
                pipe.expire(key, ttl)
        return pipe.execute()


def _command(op: str, key: Column, field: Column | None = None, value: Column | None = None,
             items: Column | None = None, ttl: int | None = None) -> list[Column]:
    return [
        F.lit(op).alias("op"),
        key.cast("string").alias("key"),
        (field if field is not None else F.lit(None)).cast("string").alias("field"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
        (items if items is not None else F.lit(None)).cast("array<string>").alias("items"),
        F.lit(ttl).cast("bigint").alias("ttl"),
    ]


def hash_commands(df: DataFrame, key: str, field: Column, value: Column) -> DataFrame:
    """``HSET key field value`` for each row."""
    return df.select(*_command("hset", F.lit(key), field, value))


def value_commands(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """``SET key value`` for each row."""
    return df.select(*_command("set", key, value=value))


def _comparator(order: list[tuple[str, bool]]) -> Callable[[Column, Column], Column]:
    def compare(x: Column, y: Column) -> Column:
        result = None
        for name, ascending in order:
            first, second = (-1, 1) if ascending else (1, -1)
            lt, gt = x[name] < y[name], x[name] > y[name]
            result = (F.when(lt, first) if result is None else result.when(lt, first)).when(gt, second)
        return result.otherwise(0) if result is not None else F.lit(0)

    return compare


def list_commands(items: DataFrame, key: Column, item: Column, order: list[tuple[str, bool]],
                  ttl: int | None, empty_keys: Iterable[str] = ()) -> DataFrame:
    """Replace each key's list by its items sorted by ``order`` (``(column, ascending)`` pairs).

    Keys in ``empty_keys`` that have no items are deleted. Items of one key are gathered into
    one command, so the store sees one atomic replacement per key; a key holds one title's
    hours, a list bounded by the hours of a day.
    """
    fields = [F.col(name).alias(name) for name, _ in order] + [item.alias("_item")]
    keyed = items.select(key.alias("_key"), F.struct(*fields).alias("_e"))
    grouped = keyed.groupBy("_key").agg(
        F.array_sort(F.collect_list("_e"), _comparator(order)).alias("_es")
    )
    commands = grouped.select(*_command("replace_list", F.col("_key"), items=F.col("_es._item"), ttl=ttl))
    wanted = list(empty_keys)
    if wanted:
        present = commands.select(F.col("key").alias("_k"))
        deletes = (
            items.sparkSession.createDataFrame([(k,) for k in wanted], "_k string")
            .join(present, "_k", "left_anti")
            .select(*_command("delete", F.col("_k")))
        )
        commands = commands.unionByName(deletes)
    return commands


def _send(factory: Callable[[], KeyValueClient]) -> Callable[[Iterable[Any]], None]:
    def send(rows: Iterable[Any]) -> None:
        client = None
        for row in rows:
            if client is None:
                client = factory()
            if row.op == "hset":
                client.hset(row.key, row.field, row.value)
            elif row.op == "set":
                client.set(row.key, row.value)
            elif row.op == "delete":
                client.delete(row.key)
            elif row.op == "replace_list":
                client.replace_list(row.key, list(row.items or []), row.ttl)
            else:
                raise ValueError(f"unknown command {row.op}")

    return send


def apply_commands(commands: DataFrame, client_factory: Callable[[], KeyValueClient] | None = None,
                   outbox: str | None = None) -> None:
    """Send ``commands`` through clients made on the executors, or append them to ``outbox``.

    Every command sets a whole value, so replaying it after a lost task gives the same state.
    """
    if client_factory is not None:
        commands.foreachPartition(_send(client_factory))
    elif outbox is not None:
        write_parquet(commands, outbox, mode="append")
    else:
        raise ValueError("give a client_factory or an outbox path")
