"""Preparing text and vector corpora for model training.

Each module holds one operator over DataFrames: near-duplicate vectors and
documents, repeated paragraphs, exact duplicates, web archives, secrets,
personal data, quality scores, token packing, subword coding, characteristic
phrases, hard negatives and token files.  ``jobs`` has
the functions of ``(spark, base_dir)`` that apply them to the corpus tables.
"""
