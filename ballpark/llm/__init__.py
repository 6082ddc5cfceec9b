"""Preparation of text corpora for language-model training: filters,
deduplication, mixing, tokenisation, archives and vector search as Spark jobs."""
