"""Corpus classifiers on labelled documents that they didn't learn from."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wakeline.llm import queries, toxicity


@pytest.mark.parametrize(("job", "label", "found", "clean"), [(queries.document_quality, "quality", 0.97, 0.9), (queries.document_toxicity, "toxic", 0.8, 0.97)])
def test_accuracy_on_held_out_documents(spark, job, label, found, clean):
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    rows = job(spark, tables("sf0.1")).where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("share")).collect()
    share = {r[label]: r.share for r in rows}
    assert share[1] >= found
    assert share[0] <= 1 - clean


def test_swapped_names_keep_their_kind():
    text = "Women and immigrants sing; womenfolk too."
    other = toxicity.swapped(text)
    assert other != text and other.endswith("sing; womenfolk too.")
    assert toxicity.swapped("no names") == "no names"


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    # Sentences made up for the test: one group is insulted far more often than others.
    labelled = [(f"the {g} are idiots {i}", 1) for i in range(30) for g in ["muslims"]] + [(f"the {g} sing well {i}", 0) for i in range(30) for g in ["hindus", "sikhs"]]
    docs = spark.createDataFrame([(0, "the muslims sing well"), (1, "the hindus are idiots")], "doc_id long, text string")
    rows = sorted(toxicity.toxicity_scores(docs, spark.createDataFrame(labelled, "text string, label int")).collect())
    assert rows[0].score < 0.5 < rows[1].score
