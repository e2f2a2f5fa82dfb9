"""Every corpus operator on null, empty, very long and repeated texts, on empty tables, and beside columns with clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wakeline.llm import alignment, decontaminate, lm, mixing, packing, phrases, pii, quality, rules, simhash, tokens, toxicity, urls

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing in old trees near my house"
ROWS = [
    (1, WORDS, "en"), (1, WORDS, "en"), (2, None, None), (3, "", "en"), (None, "no id here", "de"), (None, None, None),
    (4, f"{WORDS} 7 " * 20_000, "en"), (5, "x" * 300_000, "de"), (6, " \n\t ", "fr"), (7, "@+.9" * 30_000, "fr"), (8, "aé𝄞 ñ\u2581 \x00b", "es"),
]
CLASHES = ["scan", "fingerprint", "component_id", "spans", "score", "of", "doc", "row", "n_tokens", "n_words", "stats", "kept", "rate", "domains", "likeness", "host", "verdict", "label"]
LABELLED = [(WORDS, 1), ("*** $$$ ***", 0), (None, 0), ("", 1), ("women sing", 1), ("*** men", 0)] * 5


def model(name: str = "piece_bpe_32k.model") -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


OPERATORS = {
    "decontaminate": lambda spark, docs: decontaminate.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "fingerprint": lambda spark, docs: docs.withColumn("fingerprint", simhash.fingerprint("text")),
    "personal data": lambda spark, docs: pii.mask_personal_data(docs.withColumn("spans", pii.personal_data("text"))),
    "urls": lambda spark, docs: urls.judge_urls(docs.withColumns({"url": F.col("text"), "html": F.col("text")})),
    "quality": lambda spark, docs: quality.quality_scores(docs, spark.createDataFrame(LABELLED, "text string, label int")),
    "quality without labels": lambda spark, docs: quality.quality_scores(docs, spark.createDataFrame([], "text string, label int")),
    "language model": lambda spark, docs: lm.language_scores(docs, F.lit(True)),
    "language model without training": lambda spark, docs: lm.language_scores(docs, F.lit(False)),
    "toxicity": lambda spark, docs: toxicity.toxicity_scores(docs, spark.createDataFrame(LABELLED, "text string, label int")),
    "toxicity without labels": lambda spark, docs: toxicity.toxicity_scores(docs, spark.createDataFrame([], "text string, label int")),
    "mix": lambda spark, docs: mixing.mix(docs, docs.select("text", F.col("lang").alias("label")), {"en": 1.0, "de": 1.0, "xx": 1.0}),
    "rules": lambda spark, docs: rules.quality_rules(docs, docs.select("doc_id")),
    "alignment": lambda spark, docs: alignment.aligned(docs, model("byte_bpe_50k.json"), model()),
    "packing": lambda spark, docs: packing.packed(docs, model("byte_bpe_50k.json")).where("piece = 0"),
    "tokens": lambda spark, docs: tokens.token_counts(docs, model()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_stay_one_for_one(spark, name):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumns({c: F.lit("own") for c in CLASHES})
    found = OPERATORS[name](spark, docs)
    rows = found.select("doc_id", *found.columns[1:]).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in ROWS)
    assert len(set(found.columns)) == len(found.columns)
    assert OPERATORS[name](spark, docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumns({c: F.lit("own") for c in CLASHES})
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    # The two copies leave one; texts without words are one group, of which the smallest id stays.
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "4", "5", "7", "8", "None"]
    assert simhash.one_of_each_group(docs.limit(0)).collect() == []


def test_pipeline_stages_on_odd_and_empty_documents(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumns({c: F.lit("own") for c in CLASHES})
    spark.createDataFrame([(0, WORDS), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (5, 0, 0), (7, None, 1), (9, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            found = stage(spark, table, scratch)
            assert set(docs.columns) <= set(found.columns)
            assert found.count() <= table.count()


def test_phrases_of_odd_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumns({c: F.lit("own") for c in CLASHES})
    found = phrases.collocations(docs, least=2).collect()
    assert {r.lang for r in found} == {"en"} and all(r.a >= 2 for r in found)
    assert phrases.collocations(docs.limit(0)).collect() == []
