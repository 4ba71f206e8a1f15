"""Aligns the tokens that two tokenizers make of the same text, and counts which tokens of theirs go together in a corpus.

Both token sequences cut the same bytes, so a text falls into groups wherever both end a token. The bytes that two tokens share end where the
first of the two ends. So each end of a token stands for one link, to the token of the other side that holds the byte before it. A search of the
sorted ends finds these tokens for a whole text at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstats.config import materialize
from logstats.llm.stored import store_table
from logstats.llm.texts import map_texts
from logstats.llm.vocabularies import ByteLevelTokenizer, PieceTokenizer

#: Pairs whose counts every task holds; the counts of rarer pairs are joined.
FREQUENT_PAIRS = 1 << 18
#: Links counted together before their counts leave a task.
_COUNTED_AT_ONCE = 1 << 22


def equal_stretch(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many entries of ``a`` from ``i`` equal those of ``b`` from ``j``."""
    done, step = 0, 4
    while i + done < len(a) and a[i + done : i + done + step] == b[j + done : j + done + step]:
        done += step
        step *= 2
    if i + done >= len(a):
        return len(a) - i
    while step > 1:
        step //= 2
        if a[i + done : i + done + step] == b[j + done : j + done + step]:
            done += step
    return done


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens are linked, as an index on either side for each link, and the number of tokens on either side up to the end of each group.

    Both sides have the same last end.
    """
    b_at_a, a_at_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    common = ends_a[a_at_b] == ends_b
    alone = np.flatnonzero(~common)  # links of common ends are found from the first side
    linked_a = np.concatenate([np.arange(len(ends_a)), a_at_b[alone]])
    linked_b = np.concatenate([b_at_a, alone])
    return linked_a, linked_b, a_at_b[common] + 1, np.flatnonzero(common) + 1


def _written_ids(size: int, last: str) -> np.ndarray:
    """Each id below ``size`` followed by a comma, then each followed by ``last``, in eight bytes that zeros fill up."""
    return np.array([f"{i}{mark}" for mark in (",", last) for i in range(size)], "S8").view(np.uint64)


def write_groups(ids_a: np.ndarray, upto_a: np.ndarray, written_a: np.ndarray, ids_b: np.ndarray, upto_b: np.ndarray, written_b: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``, from the number of tokens up to the end of each group and the written forms of all ids."""
    words = np.empty(len(ids_a) + len(ids_b), np.uint64)
    before_b = np.concatenate([[0], upto_b[:-1]])
    for ids, upto, written, others in ((ids_a, upto_a, written_a, before_b), (ids_b, upto_b, written_b, upto_a)):
        forms = ids.copy()
        forms[upto - 1] += len(written) // 2
        words[np.arange(len(ids)) + np.repeat(others, np.diff(upto, prepend=0))] = written[forms]
    return words.tobytes().translate(None, b"\0")[:-1]


def _describe(folder: str | None) -> tuple[Callable, int, type]:
    """The function that aligns texts, the size of the second vocabulary and the type that holds a pair of ids."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    first, second = ByteLevelTokenizer(folder), PieceTokenizer(folder)
    kind = np.uint32 if first.size * second.size <= 1 << 32 else np.uint64
    written_a, written_b = _written_ids(first.size, "|"), _written_ids(second.size, ";")
    nothing = (0, 0, 0, 0, "", b"")

    def one(text: str | None) -> tuple:
        if not text:
            return nothing
        data = f" {text}".encode()
        ids_a = first.encode_plain(f" {text}")
        ids_b = second.encode(text)
        if second.decode_bytes(ids_b) != data or first.decode_bytes(ids_a) != data:
            return nothing
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        linked_a, linked_b, upto_a, upto_b = align(first.ends(ids_a), second.ends(ids_b))
        codes = (ids_a * second.size)[linked_a] + ids_b[linked_b]
        groups = write_groups(ids_a, upto_a, written_a, ids_b, upto_b, written_b)
        return len(ids_a), len(ids_b), len(upto_a), len(codes), hashlib.sha256(groups).hexdigest(), codes.astype(kind).tobytes()

    return (lambda texts: list(zip(*map(one, texts))) or [[]] * 6), second.size, kind


def _pair_counts(aligned: DataFrame, kind: type) -> DataFrame:
    """``(pair, links)``: how many links of the corpus hold each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["pair", "links"])

        for batch in batches:
            for codes in batch.column(0):
                waiting.append(np.frombuffer(codes.as_buffer(), kind))
                size += len(waiting[-1])
                if size >= _COUNTED_AT_ONCE:
                    yield counted()
                    waiting, size = [], 0
        if size:
            yield counted()

    return aligned.select("pairs").mapInArrow(run, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))


def _frequent(pairs: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach with their links."""
    sizes = pairs.groupBy((F.length(F.bin("links")) - 1).alias("power")).count().collect()  # up to 63 rows
    held, least = 0, 63
    for r in sorted(sizes, reverse=True):
        held += r["count"]
        if held > most:
            break
        least = r["power"]
    return 1 << least if least < 63 else (1 << 63) - 1


def align_tokenizers(
    docs: DataFrame, folder: str | None = None, frequent_pairs: int = FREQUENT_PAIRS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``, one row for each row of ``docs``.

    A blank and the text are encoded by the byte-level (a) and the piece vocabulary (b) in ``folder``, by default the one that TOKENIZER_DIR
    names. A link is a token of each side that share bytes. Of its pair of ids, the corpus has a number of links: ``count_sum`` adds these numbers up,
    ``n_best`` counts the links whose pair is the most frequent one of its b id. Null and empty texts, and texts that either side does
    not give back unchanged, have no tokens, zeros and an empty hash. Strings of special tokens are plain text.

    The pairs are counted over all rows. Up to ``frequent_pairs`` of the most frequent ones are looked up in memory, which takes hot pairs
    out of the join that serves the others.
    """
    _, size_b, kind = _describe(folder)
    keyed = docs.select(F.struct(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row")).alias("key"), docs[text_col].alias("text"))
    fields = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary"
    aligned = store_table(map_texts(keyed, "key", "text", fields, lambda: _describe(folder)[0]), "aligned_tokens")

    counts = materialize(_pair_counts(aligned, kind), "pair_counts")
    of_b = F.pmod("pair", F.lit(size_b))
    best = counts.groupBy(of_b.alias("b")).agg(F.max("links").alias("most"))  # at most as many rows as the vocabulary has ids
    counts = materialize(counts.join(F.broadcast(best), of_b == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("is_best")), "pair_ranks")
    least = _frequent(counts, frequent_pairs)
    known = counts.where(F.col("links") >= least).toPandas().sort_values("pair")  # at most ``frequent_pairs`` rows
    known_pairs, known_links, known_best = known["pair"].to_numpy(np.int64), known["links"].to_numpy(np.int64), known["is_best"].to_numpy(bool)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, bests, rests = [], [], []
            for codes in batch.column(batch.num_columns - 1):
                codes = np.frombuffer(codes.as_buffer(), kind).astype(np.int64)
                at = np.minimum(np.searchsorted(known_pairs, codes), max(len(known_pairs) - 1, 0))
                found = known_pairs[at] == codes if len(known_pairs) else np.zeros(len(codes), bool)
                sums.append(int(known_links[at[found]].sum()))
                bests.append(int(known_best[at[found]].sum()))
                rests.append(codes[~found])
            added = [pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), pa.array(rests, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=[*batch.schema.names[:-1], "n_best", "count_sum", "rest"])

    schema = StructType([*aligned.drop("pairs").schema, *StructType.fromDDL("n_best bigint, count_sum bigint, rest array<bigint>")])
    looked_up = store_table(aligned.mapInArrow(look_up, schema), "aligned_counts")
    rare = looked_up.select(F.col("key.row").alias("row"), F.explode("rest").alias("pair")).join(counts.where(F.col("links") < least), "pair")
    rare = rare.groupBy("row").agg(F.sum("links").alias("rare_sum"), F.count_if("is_best").alias("rare_best"))
    total = lambda known, rare: (F.col(known) + F.coalesce(rare, F.lit(0))).alias(known)
    return looked_up.join(rare, F.col("key.row") == F.col("row"), "left").select(
        F.col("key.id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", total("n_best", "rare_best"), total("count_sum", "rare_sum"), "groups_sha256")
