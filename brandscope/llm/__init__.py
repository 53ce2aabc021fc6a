"""Preparation of text corpora for language-model training: deduplication, filtering,
mixing, privacy, archives, nearest neighbours and tokenisation, all as Spark jobs."""
