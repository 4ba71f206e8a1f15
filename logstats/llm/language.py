"""Language identification with averaged embeddings of hashed subwords and a linear softmax.

A subword is a run of three or four bytes of a lower-cased word, its borders included. Its hash picks a row of an
embedding table; the mean row of a text goes through a linear layer. Training is stochastic gradient descent in numpy
on a bounded sample of labelled documents. A temperature fitted on documents kept back from training calibrates the
probabilities, and predictions below the threshold learned there are marked as not accepted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.texts import map_texts

BUCKETS = 1 << 13
UNKNOWN = "und"
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)
_PART = 1 << 20  # bytes hashed at once


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # embedding table times linear layer: one row of language scores for each bucket
    bias: np.ndarray
    accept: float


def subword_counts(text: str | None) -> np.ndarray:
    """How often each bucket's subwords occur in a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _PART):
        part = np.concatenate([[32], data[start : start + _PART + 3], [32]]).astype(np.uint8)
        letter = _LETTER[part]
        codes = np.where(letter, _LOWER[part], np.uint32(32))
        three = (codes[:-2] * np.uint32(961) + codes[1:-1]) * np.uint32(961) + codes[2:]
        four = three[:-1] * np.uint32(961) + codes[3:] + np.uint32(7)
        grams = np.concatenate([three[letter[1:-1]], four[letter[1:-2] & letter[2:-1]]])
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - 13), minlength=BUCKETS)
    return counts


def fit_language_model(
    counts: np.ndarray, labels: list[str], size: int = 16, epochs: int = 30, rate: float = 2.0, precision: float = 0.98, seed: int = 7,
) -> LanguageModel:
    """Train on one row of subword counts for each document; every fifth row is kept back for calibration."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    x = (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)
    held = np.arange(len(x)) % 5 == 4
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.3, (BUCKETS, size)).astype(np.float32)
    linear, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 16)):
            rows = x[batch]
            hidden = rows @ table
            error = _softmax(hidden @ linear + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            inner = error @ linear.T
            linear -= step * hidden.T @ error
            bias -= 0.1 * step * error.sum(0)
            used = np.flatnonzero(rows.any(0))
            table[used] -= 50 * step * rows[:, used].T @ inner  # shares of a text are small numbers
    weights = table @ linear
    check = held if held.any() else ~held
    scores = x[check] @ weights + bias
    losses = {s: -np.log(_softmax(s * scores)[np.arange(len(scores)), target[check]] + 1e-9).mean() for s in np.geomspace(0.1, 10, 41)}
    scale = min(losses, key=losses.get)
    sure = _softmax(scale * scores)
    order = np.argsort(-sure.max(1))
    right = np.cumsum((sure.argmax(1) == target[check])[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    accept = float(sure.max(1)[order[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, (scale * weights).astype(np.float64), (scale * bias).astype(np.float64), accept)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_language_model(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", max_docs: int = 2000,
) -> LanguageModel:
    """Fit on about ``max_docs`` documents whose language is not null, an equal number for each language.

    Documents are drawn by a hash of their id; the driver receives at most 8,192 counts for each of them.
    """
    known = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(known[lang_col].cast("string")).count().collect()}  # one row for each language
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)
    draw = F.pmod(F.xxhash64(known[id_col].cast("string"), F.lit("language")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1_000_000, int(1e6 * max_docs / len(sizes) / n) + 1))])
    chosen = known.where(draw < share[known[lang_col].cast("string")])

    def load():
        def sparse(texts):
            rows = [subword_counts(t) for t in texts]
            return [[r.nonzero()[0].astype("<u2").tobytes() for r in rows], [r[r > 0].astype("<u4").tobytes() for r in rows]]
        return sparse

    labelled = chosen.select(F.struct(known[lang_col].cast("string").alias("lang"), known[id_col].cast("string").alias("id")).alias("key"), known[text_col].alias("text"))
    rows = map_texts(labelled, "key", "text", "buckets binary, counts binary", load).collect()  # bounded by max_docs
    rows.sort(key=lambda r: (str(r.key.id), r.key.lang, r.counts))
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for i, r in enumerate(rows):
        counts[i, np.frombuffer(r.buckets, "<u2")] = np.frombuffer(r.counts, "<u4")
    return fit_language_model(counts, [r.key.lang for r in rows])


def predict_language(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Likeliest language of a whole text and its calibrated probability; ``und`` and 0 for texts without letters."""
    if not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    counts = subword_counts(text)
    used = counts.nonzero()[0]
    scores = _softmax((counts[used] / max(counts.sum(), 1) @ model.weights[used] + model.bias)[None])[0]
    best = int(scores.argmax())
    return model.languages[best], float(scores[best])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, accepted)``, one row for each row of ``docs``.

    ``accepted`` is false for texts without letters and for predictions less certain than the calibrated threshold.
    """

    def predict(texts: list[str | None]) -> list:
        found = [predict_language(model, t) for t in texts]
        return [[f[0] for f in found], [f[1] for f in found], [f[0] != UNKNOWN and f[1] >= model.accept for f in found]]

    return map_texts(docs, id_col, text_col, "lang_pred string, score double, accepted boolean", lambda: predict)
