"""Ready-made jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``documents`` has doc_id, text and lang; ``benchmark`` item_id and text; ``labels``
doc_id, quality and toxic; ``pages`` page_id, url and html.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import alignment, decontaminate, lm, mixing, packing, phrases, pii, quality, rules, simhash, tokens, toxicity, urls
from wakeline.llm.labelled import fold, labelled_sample
from wakeline.sources.stage import materialize
from wakeline.sources.tables import read_table

QUALITY_LIMIT = 0.3
TOXICITY_LIMIT = 0.5
#: One labelled row in five is kept from fitting, to measure on.
LABEL_FOLDS = 5
#: One document in seven is kept from the language model.
TEXT_FOLDS, HELD_TEXT_FOLD = 7, 2
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
TOKENIZER, BYTE_TOKENIZER = "piece_bpe_32k.model", "byte_bpe_50k.json"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _tokenizer(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, those shared with benchmark passages, and a digest of the items they come from."""
    found = decontaminate.contamination(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "scan.n_words", decontaminate.hit_words().alias("n_hit"), F.size("scan.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("scan.items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest id among its near duplicates."""
    prints = _documents(spark, tables_dir).select("doc_id", simhash.fingerprint("text").alias("fingerprint"))
    found = simhash.near_duplicates(materialize(spark, prints, "prints"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much personal data of each basic kind it holds, a digest of it, and all spans found."""
    found = _documents(spark, tables_dir).select("doc_id", pii.personal_data("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(pii.listed(F.filter("found", pii.is_basic)), 256).alias("base_sha256"), pii.listed(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether its URL is allowed or blocked, by a rule or by the links between hosts."""
    judged = urls.judge_urls(read_table(spark, tables_dir, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that classifiers may learn from."""
    return read_table(spark, tables_dir, "labels").where(fold("doc_id", LABEL_FOLDS) != 0)


def _judged(scored: DataFrame, limit: float) -> DataFrame:
    held: Column = fold("doc_id", LABEL_FOLDS) == 0
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability that it is of good quality."""
    docs = _documents(spark, tables_dir)
    return _judged(quality.quality_scores(docs, labelled_sample(docs, training_labels(spark, tables_dir), "quality")), QUALITY_LIMIT)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log probability under a model of the other documents, and a unigram score to compare with."""
    docs = _documents(spark, tables_dir)
    found = lm.language_scores(docs, fold("doc_id", TEXT_FOLDS) != HELD_TEXT_FOLD)
    held = fold("doc_id", TEXT_FOLDS) == HELD_TEXT_FOLD
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic."""
    docs = _documents(spark, tables_dir)
    labelled = labelled_sample(docs, training_labels(spark, tables_dir), "toxic", toxicity.MAX_LABELLED)
    return _judged(toxicity.toxicity_scores(docs, labelled), TOXICITY_LIMIT)


def language_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(text, label) of labelled documents, their language as label."""
    checked = docs.select("doc_id", "lang").join(read_table(spark, tables_dir, "labels"), "doc_id", "left_semi")
    return labelled_sample(docs, checked, "lang")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its probable languages and how often it enters a mix with set shares of each."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs.select("doc_id", "text"), language_labels(spark, docs, tables_dir), LANGUAGE_SHARES, ["doc_id"])


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, text statistics and whether the quality rules keep it."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    judged = rules.quality_rules(_documents(spark, tables_dir), trusted)
    return judged.select("doc_id", "stats.*", "base_failed", "kept", "likeness")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its bytes and tokens, and how much of it fits a context of 4,096 tokens."""
    found = tokens.token_counts(_documents(spark, tables_dir), _tokenizer(TOKENIZER, tokenizer_dir))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > tokens.TOKEN_LIMIT).alias("over_limit"), "limit_chars")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a document, its place in a training sequence of 2,048 tokens."""
    return packing.packed(_documents(spark, tables_dir), _tokenizer(BYTE_TOKENIZER, tokenizer_dir))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how the tokens of two tokenizers cover each other, and how common its linked pairs are."""
    models = (_tokenizer(name, tokenizer_dir) for name in (BYTE_TOKENIZER, TOKENIZER))
    return alignment.aligned(_documents(spark, tables_dir), *models)


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))
