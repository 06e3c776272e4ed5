"""Operators for preparing language-model training data from document, page
and embedding tables: deduplication, filtering, extraction, tokenising,
packing, sharding and archive audits. Nothing outside this package imports it.
"""
