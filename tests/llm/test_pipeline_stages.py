"""Each stage of the corpus pipeline on odd documents, made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TEXT = " ".join(f"word{i}" for i in range(60))
ITEM = " ".join(f"item{i}" for i in range(30))
ROWS = [
    (1, TEXT, "web", 5), (1, TEXT, "web", 5), (2, TEXT + " end", None, 5), (3, None, "web", 5), (4, "", None, 5),
    (5, f"before {ITEM} after", "web", 5), (6, "my password: hunter2hunter2", "web", 5), (7, "é " * 20_000, "web", 5),
]
# Ids that each stage keeps, in the order of the stages.
KEPT = [
    [1, 1, 2, 3, 4, 5, 6, 7],
    [1, 3, 4, 5, 6, 7],
    [1, 1, 2, 3, 4, 6, 7],
    [1, 1, 2, 3, 4, 5, 6, 7],
    None,
]


@pytest.mark.parametrize("i", range(5))
def test_stage_on_odd_documents(spark, tmp_path, i):
    schema = "doc_id long, text string, source string, score int"
    docs = spark.createDataFrame(ROWS, schema).withColumns({"lang": F.lit("en"), "n_chars": F.lit(0)})
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    name, stage = corpus_pipeline.STAGES[i]
    found = stage(spark, docs, str(tmp_path))
    ids = sorted(row.doc_id for row in found.select("doc_id").collect())
    if KEPT[i] is None:
        assert ids and set(ids) <= set(range(1, 8)) and found.select("source", "place").distinct().count() == len(ids) - 1
    else:
        assert ids == KEPT[i] and found.columns == docs.columns, name
    if name == "secret scans":
        assert found.where("doc_id = 6").first().text == "my [credential]"
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
