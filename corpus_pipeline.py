"""Prepares the ``documents`` table for training a language model, stage by stage.

Documents of low quality go, one of each group of near-duplicates stays, documents that repeat benchmark items go, personal data is
masked, and what is left is packed into training sequences. Each stage's rows are written to the cluster's shared folder and
read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logstats.llm import benchmark_overlap, near_duplicates, packing, personal_data, quality
from logstats.llm.stored import store_table
from logstats.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the table ``labels``."""
    labels = read_table(spark, folder, "labels")
    return quality.keep_good(docs, labels, labels["quality"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
