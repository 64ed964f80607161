"""Preparation of text collections for language-model training, as distributed Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies them to a folder of
Parquet tables.
"""
