"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors;
:mod:`matchday.llm.jobs` applies them to a folder of raw tables.
"""
