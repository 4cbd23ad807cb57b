"""From raw documents to packed token sequences for language-model training.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the columns of
docs; the last one returns pieces of token sequences. sf_dir is the folder with the tables
documents and labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.jaccard_join import one_of_each_group
from shoplens.llm.mixing import mixed_rows
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality_classifier import accepted, fit_quality_model
from shoplens.llm.statistics import document_counts
from shoplens.llm.substring_dedup import without_passages
from shoplens.llm.text import documents, held_out, saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all, if the labels are missing or of one kind only.

    A quarter of the labels stays unused, for tests.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 4, 2))
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = fit_quality_model(document_counts(labelled), labels)
    return accepted(docs, model) if model.learnt else docs


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document has."""
    return without_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_rows(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096 ids, as pieces of documents."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
