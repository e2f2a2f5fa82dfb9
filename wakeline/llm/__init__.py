"""Preparing text corpora for language-model training: filtering, scoring, deduplication and mixing.

Every operator takes and returns DataFrames with any further columns kept.
``queries`` holds one ready-made job per operator over a folder of tables.
"""
