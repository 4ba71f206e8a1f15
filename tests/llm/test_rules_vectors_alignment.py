"""Learned quality rules, whitened vectors and aligned tokenizers against plain implementations."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from test_documents import ODD, odd_docs

from logstats.llm import quality_rules, queries, token_alignment, whitening
from logstats.llm.vocabularies import ByteLevelTokenizer, PieceTokenizer
from logstats.sources.tables import read_table


def plain_counts(text):
    """Words, characters in words, symbols, repeated lines and words in repeated windows, counted directly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_statistics_match_plain_counts(spark, folder):
    texts = {r.doc_id: r.text for r in read_table(spark, data_dir(folder), "documents").select("doc_id", "text").collect()}
    rows = queries.document_rules(spark, data_dir(folder)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)


def test_rules_separate_labelled_documents(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels")
    counts = quality_rules.document_counts(read_table(spark, folder, "documents")).join(labels.select("doc_id", "quality"), "doc_id").checkpoint()
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    rules = quality_rules.train_rules(counts.where(learn).drop("quality"), labels, labels["quality"])
    held = counts.where(~learn).select("quality", quality_rules.accepted_by(rules).alias("kept")).collect()
    good, bad = ([r.kept for r in held if r.quality == q] for q in (1, 0))
    assert len(held) > 500 and np.mean(good) > 0.97 and np.mean(bad) < 0.05


def test_planted_rules_are_found_and_noise_gives_none():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, 3))
    bad = ((rows[:, 0] > 0.8) & (rows[:, 1] <= 0.5)) | (rows[:, 2] > 0.9)
    rules = quality_rules.learn_rules(rows, bad, ("a", "b", "c"))
    caught = np.any([r.covers(rows, ("a", "b", "c")) for r in rules], axis=0)
    assert np.mean(caught == bad) > 0.97 and len(rules) <= 4 and "c > 0.9" in " ".join(map(str, rules))
    assert quality_rules.learn_rules(rows, rng.random(3000) < 0.3, ("a", "b", "c")) == []
    assert quality_rules.learn_rules(rows, np.ones(3000, bool), ("a", "b", "c")) == quality_rules.learn_rules(rows[:0], bad[:0], ("a", "b", "c")) == []


def test_rules_with_few_or_odd_labels(spark):
    counts = quality_rules.document_counts(odd_docs(spark).withColumn("n_words", F.lit("clash")))
    assert counts.count() == len(ODD) + 2
    for labels in ([], [(6, 1)], [(6, 1), (8, 0), (6, 1), (None, 1), (10, None), (11, 7)]):
        table = spark.createDataFrame(labels, "doc_id bigint, quality int")
        rules = quality_rules.train_rules(counts, table, table["quality"])
        assert counts.where(quality_rules.accepted_by(rules)).count() == counts.count()
    assert quality_rules.document_counts(odd_docs(spark).where("false")).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if e is None else float(e) for e in v]) for i, v in enumerate(rows)], "vec_id bigint, v array<double>")


def check_components(spark, rows, count=4, rank=None):
    """Deviations and whitened rows agree with an eigendecomposition; equal eigenvalues only need to span the same space."""
    found = whitening.principal_components(vectors(spark, rows), "v", count)
    centred = rows - rows.mean(0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(rows))[::-1]
    rank = min(count, rank or rows.shape[1])
    assert len(found.deviations) == rank and found.identity_error < 1e-6
    np.testing.assert_allclose(found.deviations**2, values[:rank], rtol=1e-9)
    covariance = centred.T @ (centred @ found.directions) / len(rows)
    np.testing.assert_allclose(covariance, found.directions * found.deviations**2, atol=1e-8 * values[0])
    np.testing.assert_allclose(found.explained, values[:rank] / values.sum(), rtol=1e-9)
    return found


def test_components_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(300, 6)) @ np.diag([9, 5, 4.9, 2, 1, 0.01]) + 1e5
    found = check_components(spark, rows)
    white = np.array([r[0] for r in vectors(spark, rows).orderBy("vec_id").select(found.whiten(F.col("v"))).collect()])
    np.testing.assert_allclose(white, (rows - rows.mean(0)) @ found.directions / found.deviations, atol=1e-9)


def test_components_with_equal_deviations_low_rank_or_one_row(spark):
    cross = np.array([s * np.eye(5)[i] * (2 if i < 3 else 1) for i in range(5) for s in (1.0, -1.0)])
    check_components(spark, cross)
    line = np.outer(np.arange(20.0), [1, 2, 3])
    check_components(spark, line, rank=1)
    assert len(whitening.principal_components(vectors(spark, [np.ones(3)] * 4), "v").deviations) == 0
    none = whitening.principal_components(vectors(spark, [np.ones(3)]).where("false"), "v")
    assert none.rows == 0 and len(none.deviations) == 0


def test_incomplete_vectors_are_left_out(spark):
    rows = vectors(spark, [[1, 2], None, [1, None], [float("nan"), 1], [float("inf"), 1], [], [1, 2, 3], [3, 4]])
    assert [r.vec_id for r in whitening.complete_vectors(rows, "v").orderBy("vec_id").collect()] == [0, 7]
    assert whitening.complete_vectors(rows.where("false"), "v").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_embeddings_match_numpy(spark, folder):
    table = {r.vec_id: r.embedding for r in read_table(spark, data_dir(folder), "embeddings").collect()}
    table = {i: np.floor(1024 * np.array(v, float)) + 100_000 for i, v in table.items() if v and all(e is not None and np.isfinite(e) for e in v)}
    x = np.array(list(table.values()))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    rows = {(r.vec_id, r.component): r for r in queries.whitened_embeddings(spark, data_dir(folder)).collect()}
    assert len(rows) == 8 * len(table)
    n, sums = len(x), x.sum(0).astype(int)
    for i, v in table.items():
        assert rows[i, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) and rows[i, 1].n == n
        white = np.abs((v - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
        np.testing.assert_allclose([abs(rows[i, k].whitened) for k in range(1, 9)], white, atol=1e-6)
    assert rows[i, 1].identity_error < 1e-8 and abs(rows[i, 8].explained - values[-8] / values.sum()) < 1e-9


def plain_alignment(texts):
    """Links, their counts and groups of every text by the tokenizers' own libraries and a search over all neighbouring tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = {}  # the printable characters that stand for bytes in the first vocabulary
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for k, b in enumerate(shown + [b for b in range(256) if b not in shown]):
        alphabet[chr(b if b in shown else 256 + k - len(shown))] = b
    found, counts = [], Counter()
    for text in texts:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            found.append(None)
            continue
        spans = lambda parts: list(zip(np.cumsum([0, *map(len, parts)]).tolist(), np.cumsum([*map(len, parts)]).tolist()))
        own_a, own_b = spans(bytes_a), spans(bytes_b)
        owner_a, owner_b = ([i for i, (s, e) in enumerate(own) for _ in range(s, e)] for own in (own_a, own_b))
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        both = {e for _, e in own_a} & {e for _, e in own_b}
        write = lambda ids, own: "".join(f"{i}{';' if e in both else ','}" for i, (_, e) in zip(ids, own)).rstrip(";").split(";")
        groups = ";".join(map("|".join, zip(write(a, own_a), write(b, own_b))))
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], f[2].count(";") + 1, len(f[3]), sum(counts[p] == best[p[1]] for p in f[3]), sum(counts[p] for p in f[3]),
        hashlib.sha256(f[2].encode()).hexdigest()) for f in found]


def alignment_rows(df):
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in df.collect()}


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 50, 0])
def test_alignment_matches_all_overlapping_tokens(spark, frequent):
    texts = dict(enumerate([*ODD, "▁ is not a blank", "<s> and <0x41> are text", "<|endoftext|>", "naïve café 東京 😀", " two  blanks "]))
    texts |= {100 + r.doc_id: r.text for r in read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumn("n_a", F.lit("clash"))
    found = alignment_rows(token_alignment.align_tokenizers(docs, frequent_pairs=frequent))
    assert found == dict(zip(texts, plain_alignment(texts.values())))


def test_alignment_of_repeated_rows_and_empty_tables(spark):
    docs = odd_docs(spark)
    assert token_alignment.align_tokenizers(docs).count() == docs.count()
    assert token_alignment.align_tokenizers(docs.where("false")).count() == 0


def test_alignment_takes_little_more_time_than_the_tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first, second = ByteLevelTokenizer(folder), PieceTokenizer(folder)
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 1000, 20_000))) for _ in range(5)]  # one side cuts numbers into digits
    align_texts = token_alignment._describe(folder)[0]

    def seconds(work):
        found = []
        for _ in range(3):
            start = time.process_time()
            work()
            found.append(time.process_time() - start)
        return min(found)

    encoding = seconds(lambda: [(first.encode_plain(f" {t}"), second.encode(t)) for t in texts])
    assert seconds(lambda: align_texts(texts)) < 3.5 * encoding


def test_equal_stretches_end_at_the_first_difference():
    rng = np.random.default_rng(4)
    for _ in range(300):
        n = int(rng.integers(1, 40))
        a = list(range(n))
        b = [x if rng.random() < 0.95 else -1 for x in a[:-1]] + a[-1:]
        want = next((i for i in range(n) if a[i] != b[i]), n)
        assert token_alignment.equal_stretch(a, b, 0, 0) == want
