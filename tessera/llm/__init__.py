"""Corpus preparation for language-model training: filtering, deduplication, mixing, scoring.

Every module holds one operator, which takes and returns DataFrames and keeps its own general
interface, and a query function of ``(spark, data_dir)`` that applies it to a folder of tables.
"""
