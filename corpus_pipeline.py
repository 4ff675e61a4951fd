"""Turns a folder's documents into a training mix, in five stages.

Each stage works on all documents that the one before kept, written as Parquet
in the shared folder.  A failed run loses at most the stage it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.benchmark_overlap import benchmark_overlaps
from adlens.llm.credentials import mask_credentials
from adlens.llm.labelled import in_fold
from adlens.llm.near_duplicates import near_duplicates
from adlens.llm.source_mixing import mix_sources
from adlens.llm.toxicity import toxicity_scores
from adlens.settings import shared_dir
from adlens.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose matched clauses don't make them toxic; null and empty texts have none and stay."""
    labels = read_table(spark, sf_dir, "labels")
    learn_from = ~in_fold(F.col("doc_id"), 5, 0)
    # A column of the documents may be called score too.
    columns = {name: f"_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    renamed = docs.withColumnsRenamed(columns)
    scored = toxicity_scores(renamed, labels, learn_from, keep=tuple(renamed.columns))
    return scored.where("score < 0.5").select(*(F.col(columns.get(name, name)).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id one stays.  Documents without an id or without
    words are in no group and stay.
    """
    copies = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    once = docs.join(copies.unionByName(repeated), "doc_id", "left_anti")
    first = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return once.unionByName(first).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; those without a text or an id stay."""
    leaks = benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and their length counted anew; a null text stays null."""
    return mask_credentials(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: one row for each use of a document, to be read in the order of ``place``.

    A null source is one of its own.  Documents without words are used once in
    each whole pass; a source without words is left out.
    """
    return mix_sources(docs, repeats=1.2, keep=("text", "lang", "n_chars"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
