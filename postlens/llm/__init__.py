"""Preparation of text corpora for language-model training.

Each module holds one operation on a documents, pages or embeddings table;
``queries`` applies them to a folder of Parquet tables.
"""
