"""Training-data preparation for language models over a corpus of documents.

Every operator takes a DataFrame of documents (or vectors) and returns a DataFrame; the
jobs in :mod:`tidemark.llm.jobs` apply them to the tables of a data folder.
"""
