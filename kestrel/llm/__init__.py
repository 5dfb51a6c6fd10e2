"""Preparing text corpora for language-model training.

Each module holds one operator as a function of DataFrames: packing token
sequences, finding near-duplicate documents and passages, extracting page text,
removing repeated substrings, selecting and scoring documents, quality rules,
benchmark decontamination and personal-data removal.  :mod:`kestrel.llm.jobs`
runs them over a folder of Parquet tables.
"""
