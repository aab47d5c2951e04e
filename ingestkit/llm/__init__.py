"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame and returns one; the functions named after a
table (``packed_documents``, ``exact_copies`` ...) take ``(spark, folder)``,
read that folder's Parquet tables and apply the operator to all of their rows.
"""
