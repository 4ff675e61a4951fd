"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.settings import checkpointed


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, limit: int) -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled documents, picked by a hash of their ids.

    ``learn_from`` is a condition on ``doc_id``.  Only the picked ids, whose
    number is bounded, are sent to the tasks that read the texts.
    """
    picked = (
        labels.where(learn_from & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return checkpointed(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label"))


def with_score(batch: pa.RecordBatch, score: np.ndarray) -> pa.RecordBatch:
    """The batch with its last column, the scored text, replaced by the scores."""
    return pa.record_batch([*batch.columns[:-1], score], names=[*batch.schema.names[:-1], "score"])
