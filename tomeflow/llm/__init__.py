"""Preparation of language-model training data: deduplication, filtering, tagging,
redaction, mixing, tokenization and web archives.

Each module holds one operator that works on any DataFrame with the columns it
names, and a small function ``(spark, folder)`` that applies it to a whole table.
"""
