"""Text quality scores from a regularised quadratic discriminant over document statistics.

Each class of labelled documents is described by the mean and the covariance of a few transformed statistics. The
covariances are shrunk towards their diagonal. A document's score compares its log densities under both
classes, whose Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.config import materialize
from logstats.llm.texts import map_texts

_UPPER, _LOWER, _DIGIT, _SPACE, _BREAK, _POINT, _OTHER, _SYMBOL = range(8)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL)
    for group, members in (
        (_UPPER, range(65, 91)), (_LOWER, range(97, 123)), (_DIGIT, range(48, 58)), (_SPACE, (32, 9)),
        (_BREAK, (10, 13)), (_POINT, b".,;:?'\"()-"), (_OTHER, range(128, 256)),
    ):
        classes[list(members)] = group
    return classes


_CLASSES = _byte_classes()


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text: size, kinds of characters, words, repeated words and lines."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.zeros(8)
    np.add.at(kinds, _CLASSES, np.bincount(np.frombuffer(data, np.uint8), minlength=256))
    words, lines = data.split(), data.split(b"\n")
    n, w = len(data) + 1, len(words) + 1
    repeated = len(words) - len(set(words))
    pairs = len(words) - 1 - len(set(zip(words, words[1:])))
    return [
        np.log(n),
        *np.log((kinds[[_UPPER, _DIGIT, _SPACE, _BREAK, _POINT, _SYMBOL, _OTHER]] + 0.5) / n).tolist(),
        np.log((kinds[_LOWER] + 1) / n),
        np.log(n / w),
        repeated / w,
        max(pairs, 0) / w,
        1 - len(set(lines)) / len(lines),
    ]


def fit_model(moments: dict[int, np.ndarray], shrinkage: float = 0.05) -> dict:
    """Class means, Cholesky factors and priors from each class's sum of ``zz'`` with ``z = (1, statistics)``.

    A class without rows takes the moments of the other; without any labelled row, every score is 0.5.
    """
    known = {c: m for c, m in moments.items() if m[0, 0] > 0}
    if not known:
        return {}
    counts = {c: known[c][0, 0] if c in known else 0.0 for c in (0, 1)}
    model = {"offset": float(np.log(counts[1] + 1) - np.log(counts[0] + 1))}
    for c in (0, 1):
        m = known.get(c, next(iter(known.values())))
        mean = m[0, 1:] / m[0, 0]
        covariance = m[1:, 1:] / m[0, 0] - np.outer(mean, mean)
        spread = np.diag(np.diag(covariance) + 1e-4)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(mean)))
        model[c] = (mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum()))
    return model


def log_ratios(model: dict, rows: np.ndarray) -> np.ndarray:
    """Signed logarithm of how much likelier class 1 is than class 0, for each row of statistics.

    The log densities differ by hundreds for odd texts, so their difference is compressed by ``asinh``.
    """
    if 0 not in model:
        return np.zeros(len(rows))
    density = [-0.5 * (((rows - mean) @ inverse.T) ** 2).sum(1) - log_root for mean, inverse, log_root in (model[0], model[1])]
    return np.arcsinh(density[1] - density[0] + model["offset"])


def calibrate(values: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and midpoint of the likeliest logistic curve through a histogram of log ratios by class."""
    if not len(values):
        return 1.0, 0.0
    slopes, middles = np.geomspace(0.25, 8, 26), np.linspace(-12, 12, 121)
    side = np.where(classes == 1, -1.0, 1.0)
    loss = np.array([[(counts * np.logaddexp(0, side * a * (values - m))).sum() for m in middles] for a in slopes])
    slope, middle = np.unravel_index(loss.argmin(), loss.shape)
    return float(slopes[slope]), float(middles[middle])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, statistics)`` of every text of ``docs``."""
    return map_texts(docs, id_col, text_col, "statistics array<double>", lambda: lambda texts: [[statistics(t) for t in texts]])


def _over_rows(rows: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function(matrix of statistics, batch)`` to batches of ``rows``, whose last column is the statistics."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
                yield function(matrix.reshape(batch.num_rows, -1), batch)

    return rows.mapInArrow(run, schema)


def _moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """Per class, the sum of ``zz'`` over all labelled rows; partial sums are made in each batch."""

    def sums(matrix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        z, classes = np.c_[np.ones(len(matrix)), matrix], batch.column(0).to_numpy()
        cells = [(c, i, j, v) for c in (0, 1) for (i, j), v in np.ndenumerate(z[classes == c].T @ z[classes == c])]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cells), kinds)], names=["class", "i", "j", "v"])

    cells = _over_rows(labelled, sums, "class int, i int, j int, v double").groupBy("class", "i", "j").agg(F.sum("v").alias("v"))
    found = cells.collect()  # two small matrices, whatever the input
    size = 1 + max((r.i for r in found), default=0)
    moments = {c: np.zeros((size, size)) for c in (0, 1)}
    for r in found:
        moments[r["class"]][r.i, r.j] = r.v
    return moments


def train_quality(features: DataFrame, labels: DataFrame, label: Column, id_col: str = "doc_id") -> dict:
    """The discriminant and its calibration, from all rows of ``features`` that ``labels`` gives a class 0 or 1.

    ``label`` is the class column of ``labels``; rows whose class is null or another number are left out, and an id
    that is repeated counts once for each pair of rows.
    """
    known = labels.select(labels[id_col].alias("_id"), label.cast("int").alias("_class")).where(F.col("_class").isin(0, 1))
    rows = features.select(features[id_col].alias("_id"), "statistics").join(known, "_id").select("_class", "statistics")
    model = fit_model(_moments(rows))

    def ratios(matrix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.round(log_ratios(model, matrix), 1))], names=["class", "ratio"])

    bins = _over_rows(rows, ratios, "class int, ratio double").groupBy("class", "ratio").count().collect()  # a few hundred bins
    columns = np.array([(r.ratio, r["class"], r["count"]) for r in bins], float).reshape(-1, 3).T
    return model | {"curve": calibrate(*columns)}


def score_quality(features: DataFrame, model: dict, threshold: float = 0.3, id_col: str = "doc_id") -> DataFrame:
    """``(id, score, predicted)`` for every row of ``features``: the probability of class 1, and whether it
    reaches ``threshold``. Null and empty texts are scored like any other text."""

    def score(matrix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        slope, middle = model["curve"]
        scores = 1 / (1 + np.exp(-slope * (log_ratios(model, matrix) - middle)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], names=[id_col, "score", "predicted"])

    kind = features.schema[id_col].dataType.simpleString()
    return _over_rows(features.select(id_col, "statistics"), score, f"`{id_col}` {kind}, score double, predicted int")


def rate_quality(
    docs: DataFrame, labels: DataFrame, label: Column, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Train on the labelled documents and score all of them; the statistics are computed once and stored.

    Returns ``(id, score, predicted)``, one row for each row of ``docs``.
    """
    features = materialize(document_statistics(docs, id_col, text_col), "quality_statistics")
    return score_quality(features, train_quality(features, labels, label, id_col), threshold, id_col)


def keep_good(docs: DataFrame, labels: DataFrame, label: Column, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, after training on the labelled ones.

    The rows are scored where they lie, so no text is moved. Null and empty texts are scored like any other text.
    """
    features = materialize(document_statistics(docs, id_col, text_col), "quality_statistics")
    model = train_quality(features, labels, label, id_col)
    slope, middle = model["curve"]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        ratios = log_ratios(model, np.array([statistics(t) for t in texts]).reshape(len(texts), -1))
        return pd.Series(1 / (1 + np.exp(-slope * (ratios - middle))))

    return docs.where(score(docs[text_col].cast("string")) >= threshold)
