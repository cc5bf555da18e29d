"""Preparation of text corpora for training language models.

Each module holds one operator with a general DataFrame interface;
``rollstream.llm.jobs`` applies them to a folder of Parquet tables.
"""
