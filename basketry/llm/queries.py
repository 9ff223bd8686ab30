"""Jobs over a folder of text tables, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (centroids, contamination, divergence, language, licenses, packing, personal_data,
                          quality, repeated_passages, simhash, token_counts)
from basketry.sources.raw import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    return token_counts.token_counts(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.packed_sequences(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, spans and their scores."""
    return personal_data.span_digest(_table(spark, folder, "documents"))


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty or more words that occur in more than one document."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contamination.contaminated(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one in four is held out from learning."""
    return language.document_languages(_table(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it reaches the top grade."""
    documents = _table(spark, folder, "documents")
    return quality.graded_documents(
        documents, quality.fit_grades(documents, _table(spark, folder, "labels")))


def license_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that state a licence, with its family."""
    return licenses.license_paragraphs(_table(spark, folder, "documents"))


def source_departures(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's wording departs from the others of its language, and in which terms."""
    return divergence.source_departures(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with distances and a hash of the cluster's centroid."""
    found = centroids.clustered(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
                        .alias("centroid_sha256"))
