"""The stages of the corpus pipeline on odd documents, made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.sources.tables import read_table


def test_stages_on_odd_documents(spark, sf0001):
    columns = read_table(spark, sf0001, "documents").schema
    text = "a river runs past the old mill and the miller counts sacks of rye until dusk"
    texts = [(1, text), (1, text), (2, text), (3, None), (4, ""), (None, "no id here at all"),
             (5, "quite another story about ships that sail north in spring with salt and wool")]
    docs = spark.createDataFrame(
        [tuple({"doc_id": i, "text": t}.get(c) for c in columns.names) for i, t in texts], columns)
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, sf0001)
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert made.columns == docs.columns, name
        ids = sorted(r.doc_id or 0 for r in made.select("doc_id").collect())
        if name == "near-duplicates":
            assert ids == [0, 1, 3, 5]
        if name in ("benchmark decontamination", "byte-level BPE"):
            assert ids == [0, 1, 1, 2, 3, 4, 5]


def test_other_columns_stay_as_they_are(spark, sf0001):
    """Columns of names that the stages use themselves."""
    extra = ["url", "tail", "digest", "others", "packed", "n_removed", "component"]
    docs = read_table(spark, sf0001, "documents").where("doc_id < 40")
    docs = docs.select("*", *(F.concat(F.lit(c), "doc_id").alias(c) for c in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, sf0001)
        assert made.columns == docs.columns, name
        rows = made.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra), name


def test_benchmark_items_in_documents_without_id(spark, sf0001):
    columns = read_table(spark, sf0001, "documents").schema
    item = read_table(spark, sf0001, "benchmark").first().text
    texts = [(None, f"before {item} after"), (5, item), (None, "a text of its own"), (None, None)]
    docs = spark.createDataFrame(
        [tuple({"doc_id": i, "text": t}.get(c) for c in columns.names) for i, t in texts], columns)
    kept = corpus_pipeline.drop_contaminated(spark, docs, sf0001).collect()
    assert {r.text for r in kept} == {"a text of its own", None} and len(kept) == 2
