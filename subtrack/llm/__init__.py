"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame
out) and a ready-made job of ``(spark, tables_dir)`` that applies it to a whole
table. Nothing outside this subpackage imports it.
"""
