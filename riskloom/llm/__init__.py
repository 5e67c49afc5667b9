"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and a small
job of ``(spark, tables_dir)`` that applies it to the tables in a folder.
Nothing outside this package imports it.
"""
