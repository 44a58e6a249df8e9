"""Corpus preparation for language-model training.

Filters, deduplication, sharding, mixing and tokenisation of a table of
documents, plus main-text extraction and URL rules for web pages and
near-duplicate search over embeddings.  ``claimlake.llm.queries`` has one
entry point per job.
"""
