"""Preparing text corpora for training language models: deduplication, filtering, scoring and mixing.

Every module holds one operator that takes and returns DataFrames;
:mod:`adlens.llm.jobs` applies them to the tables of a data folder.
"""
