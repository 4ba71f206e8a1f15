"""Jobs over a folder of tables: ``job(spark, data_folder)`` applies one operator to a whole table and returns its findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm import benchmark_overlap, language, licenses, near_duplicates, packing, personal_data, quality, quality_rules, token_alignment, token_counts, whitening
from logstats.llm.stored import store_table
from logstats.sources.tables import read_table


def _kept_back(doc_id: str, parts: int, part: int):
    """Whether a document belongs to the fixed part that models are tested on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def _joined_spans(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and tokens of every document, to plan training budgets."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: identifiers by kind, and all spans with the words that give them away."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind != personal_data.TERM)
    return found.select(
        "doc_id", *map(of, personal_data.KINDS), F.sha2(_joined_spans(base), 256).alias("base_sha256"), _joined_spans("spans").alias("spans"), of(personal_data.TERM))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    labels = read_table(spark, folder, "labels").where(~_kept_back("doc_id", 5, 0))
    scored = quality.rate_quality(read_table(spark, folder, "documents"), labels, labels["quality"])
    return scored.select("doc_id", _kept_back("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~_kept_back("doc_id", 4, 2)))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", _kept_back("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document mentions or declares."""
    found = licenses.scan_licences(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word", F.array_join("names", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "expressions")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items concerned."""
    found = benchmark_overlap.find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("bigint").alias("n_near_items"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay: neither very short nor mostly repeated, and not rejected by rules learned from the labelled ones."""
    counts = store_table(quality_rules.document_counts(read_table(spark, folder, "documents")), "document_counts")
    labels = read_table(spark, folder, "labels")
    rules = quality_rules.train_rules(counts, labels, labels["quality"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & quality_rules.accepted_by(rules)).alias("kept"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in whitened coordinates of the first eight principal components, as fixed-point numbers.

    ``deviation`` is null where the exact number exceeds a bigint.
    """
    rows = whitening.complete_vectors(read_table(spark, folder, "embeddings"), "embedding")
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("x"))
    found = whitening.principal_components(rows, "x", 8)
    sums = F.array(*(F.lit(int(s)) for s in found.sums)).cast("array<bigint>")
    apart = F.transform("x", lambda x, i: F.try_subtract(F.try_multiply(x, F.lit(found.rows)), F.get(sums, i)))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e)) for e in found.explained)).cast("array<double>")
    rows = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(found.whiten(F.col("x"))).alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.rows).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document, to carry what was learned with one over to the other."""
    return token_alignment.align_tokenizers(read_table(spark, folder, "documents"))
