"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.benchmark_overlap import benchmark_overlaps
from adlens.llm.class_language_model import class_model_scores
from adlens.llm.credentials import find_credentials
from adlens.llm.importance_sampling import importance_sample
from adlens.llm.labelled import in_fold
from adlens.llm.near_duplicates import near_duplicates
from adlens.llm.quality import quality_scores
from adlens.llm.repeated_passages import remove_repeated_passages
from adlens.llm.source_mixing import mix_sources
from adlens.llm.subword_tokens import subword_tokens
from adlens.llm.toxicity import toxicity_scores
from adlens.llm.vector_clusters import cluster_vectors
from adlens.llm.vector_search import nearest_neighbours
from adlens.llm.web_archive import read_archives, write_archives
from adlens.settings import shared_dir
from adlens.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=85)


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = find_credentials(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a WARC record, read back from the archives written in this run."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4()}"
    write_archives(read_table(spark, data_dir, "pages"), path)
    header = F.col("headers")
    return (
        read_archives(spark, path)
        .where("headers is not null")
        .select(
            F.regexp_extract(header["warc-record-id"], r"(-?\d+)>$", 1).cast("long").alias("page_id"),
            header["warc-payload-length"].cast("long").alias("payload_bytes"),
            F.substring_index(header["warc-payload-digest"], ":", -1).alias("payload_digest"),
            header["warc-type"].alias("record_type"),
            F.regexp_extract(header["warc-refers-to"], r"(-?\d+)>$", 1).cast("long").alias("refers_to"),
        )
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in documents that repeat a benchmark item, replaced words included."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix as large as the corpus that evens out its sources, none repeated more than 1.2 times."""
    return mix_sources(read_table(spark, data_dir, "documents"), repeats=1.2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from three quarters of the labelled ones."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    scores = quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), learn_from=~held_out
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from four fifths of the labelled ones."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scores = toxicity_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), learn_from=~held_out
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from four fifths of them."""
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scores = class_model_scores(read_table(spark, data_dir, "documents"), learn_from=~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that the corpus repeats."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), length=200).drop("kept")


def tokenised_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them.

    The vocabulary is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` unless a file is given.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = subword_tokens(read_table(spark, data_dir, "documents"), vocabulary_file)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by their resemblance to the benchmark texts."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with one of 16 clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
