"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask and weigh.

``run(spark, tables_dir)`` applies the ``STAGES`` in order to the ``documents`` of a
folder of tables. Each stage takes (spark, docs, tables_dir), works on everything
that the one before kept, and is written to the shared folder, from where the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import decontaminate, mixing, pii, quality, queries, simhash
from wakeline.llm.labelled import labelled_sample
from wakeline.sources.stage import materialize
from wakeline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of poor quality."""
    labelled = labelled_sample(docs, queries.training_labels(spark, tables_dir), "quality")
    scored = quality.quality_scores(docs, labelled)
    return scored.where(scored.score >= queries.QUALITY_LIMIT).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more comes from benchmark texts."""
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated()).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    return pii.mask_personal_data(docs)


def weigh_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds how often each document enters a mix with set shares of each language."""
    return mixing.mix(docs, queries.language_labels(spark, docs, tables_dir), queries.LANGUAGE_SHARES)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("mix", weigh_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
