"""Operators that prepare text corpora for language-model training, and their jobs.

Each module holds one operator with a general interface (any DataFrame, any column names) and a
job of ``(spark, root)`` that applies it to a folder of tables. Nothing outside this package
imports it.
"""
