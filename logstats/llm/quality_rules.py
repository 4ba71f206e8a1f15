"""Readable quality rules for texts: a decision list learned from labelled documents by sequential covering.

A rule is a conjunction of thresholds on document statistics, such as ``symbol_share > 0.08 AND n_words <= 140``, and rejects the texts that it
covers. Each rule is grown on one part of the labelled rows, one condition at a time by information gain, and pruned on the other part, where
it must also be precise. The rows it covers are set aside before the next rule is grown. The list becomes one conditional
expression of Spark, so judging a table needs no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.llm.texts import map_texts
from logstats.llm.word_hashes import WHITE_SPACE, byte_table, mix, word_bounds, word_hashes

WINDOW = 8
#: Labelled rows that rules are learned from; of more, a sample by hash is taken.
TRAINING_ROWS = 40_000
#: Limits of the learner: conditions in a rule, rules in a list, thresholds tried for each statistic.
CONDITIONS, RULES, THRESHOLDS = 4, 12, 40
#: Share of rejected rows, among those covered in the pruning part, that a rule needs, and rows that it must cover there.
PRECISION, LEAST_COVERED = 0.95, 3

COUNTS = ("n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_digits", "n_upper", "n_points", "n_spaces")
_PER = {
    "symbol_share": ("n_symbols", "n_chars"), "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"), "digit_share": ("n_digits", "n_chars"), "upper_share": ("n_upper", "n_chars"),
    "point_share": ("n_points", "n_chars"), "space_share": ("n_spaces", "n_chars"), "word_length": ("word_chars", "n_words"), "line_words": ("n_words", "n_lines"),
}
#: What conditions may test, by name.
STATISTICS = {"n_words": "cast(n_words as double)"} | {name: f"{part} / greatest({whole}, 1)" for name, (part, whole) in _PER.items()}

_WORDS = byte_table(WHITE_SPACE)
_PLACES = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
_SYMBOLS, _DIGITS, _UPPER = list(b"#*$%&|<>"), list(range(48, 58)), list(range(65, 91))
_POINTS, _SPACES = list(b".,;:?!'\"()-"), sorted(WHITE_SPACE)
_BLANKS = "".join(map(chr, _SPACES))


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a run of eight words that occurs twice or more; ``words`` are hashes."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows += words[i : i + n] * _PLACES[i]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def count_statistics(text: str | None) -> list[int]:
    """The ``COUNTS`` of a whole text; all are 0 for null and empty texts."""
    if not text:
        return [0] * len(COUNTS)
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_bounds(data, _WORDS)
    words = word_hashes(data, starts, ends)
    kinds = np.bincount(data, minlength=256)
    spaces = int(kinds[_SPACES].sum())
    lines = text.split("\n")
    full = [line for line in lines if line.strip(_BLANKS)]
    counts = [len(text), len(words), len(text) - spaces, kinds[_SYMBOLS].sum(), len(lines), len(full) - len(set(full)), repeated_words(words), len(np.unique(words))]
    return [int(c) for c in (*counts, kinds[_DIGITS].sum(), kinds[_UPPER].sum(), kinds[_POINTS].sum(), spaces)]


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``COUNTS`` of every row of ``docs``. Words are separated by white space; lines with a word that equal an earlier one are duplicates."""
    fields = ", ".join(f"{c} bigint" for c in COUNTS)
    return map_texts(docs, id_col, text_col, fields, lambda: lambda texts: list(zip(*map(count_statistics, texts))) or [[]] * len(COUNTS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions ``(statistic, is it an upper bound, threshold)``."""

    conditions: tuple[tuple[str, bool, float], ...]

    def __str__(self) -> str:
        return " AND ".join(f"{name} {'<=' if upper else '>'} {limit!r}" for name, upper, limit in self.conditions)

    def column(self) -> Column:
        tests = [F.expr(STATISTICS[name]) <= F.lit(limit) if upper else F.expr(STATISTICS[name]) > F.lit(limit) for name, upper, limit in self.conditions]
        found = tests[0]
        for test in tests[1:]:
            found = found & test
        return found

    def covers(self, rows: np.ndarray, names: Sequence[str]) -> np.ndarray:
        found = np.ones(len(rows), bool)
        for name, upper, limit in self.conditions:
            values = rows[:, names.index(name)]
            found &= values <= limit if upper else values > limit
        return found


def _conditions(rows: np.ndarray, names: Sequence[str]) -> tuple[list[tuple[str, bool, float]], np.ndarray]:
    """All conditions worth trying, at quantiles of each statistic, and which rows meet each of them."""
    conditions, met = [], []
    for name, values in zip(names, rows.T):
        levels = np.unique(values)
        between = (levels[1:] + levels[:-1]) / 2
        if len(between) > THRESHOLDS:
            between = np.unique(between[np.searchsorted(between, np.quantile(values, np.linspace(0, 1, THRESHOLDS + 2)[1:-1])).clip(max=len(between) - 1)])
        for limit in between.tolist():
            for upper in (True, False):
                conditions.append((name, upper, float(f"{limit:.4g}")))
                met.append(values <= conditions[-1][2] if upper else values > conditions[-1][2])
    return conditions, np.array(met, np.float32).reshape(len(conditions), len(rows))


def _grow(conditions: list, met: np.ndarray, bad: np.ndarray, left: np.ndarray) -> Rule | None:
    """The rule that keeps adding the condition with the most information gain until it covers bad rows only."""
    chosen, covered = [], left.astype(np.float32)
    while len(chosen) < CONDITIONS:
        hits, others = met @ (covered * bad), met @ (covered * ~bad)
        now = (covered * bad).sum() / covered.sum()
        gain = hits * (np.log2(np.maximum(hits, 1e-9) / np.maximum(hits + others, 1e-9)) - np.log2(now))
        best = int(gain.argmax())
        if gain[best] <= 1e-6:
            break
        chosen.append(conditions[best])
        covered = covered * met[best]
        if not (covered * ~bad).any():
            break
    return Rule(tuple(chosen)) if chosen else None


def _pruned(rule: Rule, rows: np.ndarray, bad: np.ndarray, names: Sequence[str]) -> tuple[Rule, float, int]:
    """The start of the rule that tells bad rows from others best, with its precision and coverage, on rows it was not grown on."""
    found = []
    for n in range(1, len(rule.conditions) + 1):
        part = Rule(rule.conditions[:n])
        covered = part.covers(rows, names)
        hits, size = int((covered & bad).sum()), int(covered.sum())
        found.append(((2 * hits - size) / max(size, 1), hits, -n, part, hits / max(size, 1), size))
    return max(found, key=lambda f: f[:3])[3:]


def learn_rules(rows: np.ndarray, bad: np.ndarray, names: Sequence[str] = tuple(STATISTICS)) -> list[Rule]:
    """An ordered list of rules that cover the ``bad`` rows; every third row serves for pruning. One class alone gives no rules."""
    pruning = np.arange(len(rows)) % 3 == 2
    growing = ~pruning
    conditions, met = _conditions(rows[growing], names)
    left_to_grow, left_to_prune = np.ones(growing.sum(), bool), np.ones(pruning.sum(), bool)
    rules: list[Rule] = []
    while conditions and len(rules) < RULES and (left_to_grow & bad[growing]).any():
        rule = _grow(conditions, met, bad[growing], left_to_grow)
        if rule is None:
            break
        held = rows[pruning][left_to_prune]
        rule, precision, covered = _pruned(rule, held, bad[pruning][left_to_prune], names)
        if precision < PRECISION or covered < LEAST_COVERED:
            break
        rules.append(rule)
        left_to_grow &= ~rule.covers(rows[growing], names)
        left_to_prune &= ~rule.covers(rows[pruning], names)
    return rules


def train_rules(counts: DataFrame, labels: DataFrame, label: Column, id_col: str = "doc_id", most: int = TRAINING_ROWS) -> list[Rule]:
    """Rules learned from the rows of ``counts`` that ``labels`` gives class 0 (to reject) or 1; about ``most`` of them are taken by hash.

    Rows of ``labels`` whose class is null or another number are left out.
    """
    known = labels.select(labels[id_col].alias("_id"), label.cast("int").alias("_class")).where(F.col("_class").isin(0, 1))
    rows = counts.join(known, counts[id_col] == known["_id"]).select("_class", *(F.expr(e).alias(n) for n, e in STATISTICS.items()), F.xxhash64(*counts.columns).alias("_hash"))
    share = min(1.0, most / max(rows.count(), 1))
    # The limit only matters where one row is repeated so often that its copies, which share a hash, exceed the sample.
    sample = rows.where(F.pmod("_hash", F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * most).toPandas().sort_values("_hash")
    return learn_rules(sample[list(STATISTICS)].to_numpy(float), sample["_class"].to_numpy() == 0)


def accepted_by(rules: Sequence[Rule]) -> Column:
    """Whether no rule rejects a row of ``document_counts``; rules are tried in order."""
    if not rules:
        return F.lit(True)
    verdict = F.when(rules[0].column(), False)
    for rule in rules[1:]:
        verdict = verdict.when(rule.column(), False)
    return verdict.otherwise(True)
