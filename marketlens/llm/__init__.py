"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, packing.

Every operator takes DataFrames and returns DataFrames; the ``*_job`` functions
read ``documents.parquet`` or ``pages.parquet`` of a folder and return the
operator's decisions for each row.
"""
