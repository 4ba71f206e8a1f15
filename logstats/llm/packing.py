"""Packs tokenized documents, in their order, into training sequences of a fixed length.

Where to cut is chosen by dynamic programming over the ends of documents, the ends of sentences and, in long
stretches without either, every 32nd token. A sequence costs its padding, and a cut costs a penalty where it
parts a document or a sentence. As the padding is a difference of positions, the best previous cut is a sliding-window
minimum, kept in a monotone queue, so the work grows linearly with the text.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logstats.llm.vocabularies import ByteLevelTokenizer

END_OF_DOCUMENT = 1
#: Penalties in tokens of padding.
SENTENCE_CUT, FORCED_CUT = 4, 16
_FORCED_EVERY = 32
#: Tokens planned together; the plan's last, open sequence is carried into the next block.
_BLOCK = 1 << 19
_SENTENCE_ENDS = (b".", b"!", b"?", b"\n", "。".encode(), "！".encode(), "？".encode())


def cut_points(ids: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document may be cut (tokens before the cut) and what each cut costs; its end is last and free."""
    sentence = np.flatnonzero(ends_sentence[ids[:-1]]) + 1
    forced = np.arange(_FORCED_EVERY, len(ids), _FORCED_EVERY)
    after = np.searchsorted(sentence, forced)
    bounds = np.concatenate([[0], sentence, [len(ids)]])
    forced = forced[bounds[after + 1] - bounds[after] > 2 * _FORCED_EVERY]
    cuts = np.concatenate([sentence, forced, [len(ids)]])
    costs = np.concatenate([np.full(len(sentence), SENTENCE_CUT), np.full(len(forced), FORCED_CUT), [0]])
    order = np.argsort(cuts, kind="stable")
    return cuts[order], costs[order]


def plan_cuts(cuts: list[int], costs: list[int], length: int, final: bool) -> list[int]:
    """The chosen cuts, ascending, for text that begins at 0.

    ``cuts`` ascend with steps of at most ``length``. If ``final``, the last cut is always chosen; else the plan
    may end at any cut within ``length`` of it, and what follows stays open.
    """
    total = [0]  # least cost of a plan that ends at each cut
    before = [-1]
    queue = deque([(0, 0, 0)])  # (cost - padding's share of the position, position, index), best first
    for k, (cut, cost) in enumerate(zip(cuts, costs), 1):
        while queue[0][1] < cut - length:
            queue.popleft()
        value, _, best = queue[0]
        here = value + length - cut + cost
        total.append(here)
        before.append(best)
        here += cut
        while queue and queue[-1][0] >= here:
            queue.pop()
        queue.append((here, cut, k))
    k = len(cuts)
    if not final:
        k = min((i for i in range(k, 0, -1) if cuts[i - 1] > cuts[-1] - length), key=total.__getitem__)
    chosen = []
    while k > 0:
        chosen.append(cuts[k - 1])
        k = before[k]
    return chosen[::-1]


class _Packer:
    """Collects the documents of one task and yields their pieces as sequences are closed."""

    def __init__(self, length: int, first_sequence: int, ends_sentence: np.ndarray) -> None:
        self._length, self._sequence, self._ends = length, first_sequence, ends_sentence
        self._docs: list[tuple] = []  # (id, tokens, tokens already packed)
        self._cuts: list[int] = []
        self._costs: list[int] = []
        self._size = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        cuts, costs = cut_points(ids, self._ends)
        self._cuts += (cuts + self._size).tolist()
        self._costs += costs.tolist()
        self._docs.append((doc_id, ids, 0))
        self._size += len(ids)
        if self._size >= _BLOCK:
            yield from self.close(final=False)

    def close(self, final: bool) -> Iterator[tuple]:
        """Pieces ``(id, start, tokens, document's tokens, sequence, offset)`` of all closed sequences."""
        if not self._cuts:
            return
        chosen = plan_cuts(self._cuts, self._costs, self._length, final)
        docs, at, begin = iter(self._docs), 0, 0
        doc_id, ids, packed = next(docs)
        for cut in chosen:
            while at < cut:
                if packed == len(ids):
                    doc_id, ids, packed = next(docs)
                n = min(len(ids) - packed, cut - at)
                yield doc_id, packed, ids[packed : packed + n], len(ids), self._sequence, at - begin
                packed, at = packed + n, at + n
            begin = cut
            self._sequence += 1
        self._docs = [(doc_id, ids, packed), *docs] if packed < len(ids) else list(docs)
        keep = np.searchsorted(self._cuts, at, side="right")
        self._cuts = [c - at for c in self._cuts[keep:]]
        self._costs = self._costs[keep:]
        self._size -= at


def pack(
    docs: DataFrame, folder: str | None = None, length: int = 2048, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of documents as they lie in sequences of at most ``length`` tokens.

    Returns ``(id, start, length, tokens, doc_tokens, sequence_id, offset)``: ``tokens`` holds the piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` counts the document's tokens before it and ``offset`` those before
    it in its sequence. Every document ends with id 1, so null and empty texts give one piece of one token.
    Documents keep the order in which their partition holds them, no text is shuffled, and only the last
    sequence of each partition may be short. ``folder`` holds the byte-level 50k vocabulary at the same path on every machine; by default
    TOKENIZER_DIR names it. The string of a special token becomes that token.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = StructType.fromDDL("start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    names = [id_col, *schema.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(folder or os.environ["TOKENIZER_DIR"])
        ends = np.array([token.endswith(_SENTENCE_ENDS) for token in tokenizer.tokens])
        packer = _Packer(length, TaskContext.get().partitionId() << 36, ends)
        id_type = None

        def record(pieces: list[tuple]) -> pa.RecordBatch:
            ids, starts, tokens, totals, sequences, offsets = zip(*pieces)
            return pa.RecordBatch.from_arrays([
                pa.array(ids, id_type), pa.array(starts, pa.int64()), pa.array(map(len, tokens), pa.int64()),
                pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array(totals, pa.int64()),
                pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())], names=names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "")
                ids.append(END_OF_DOCUMENT)
                if pieces := list(packer.add(doc_id, np.array(ids, "<u4"))):
                    yield record(pieces)
        if pieces := list(packer.close(final=True)):
            yield record(pieces)

    return rows.mapInArrow(run, StructType([type(f)(id_col, f.dataType) for f in rows.schema[:1]] + list(schema)))
