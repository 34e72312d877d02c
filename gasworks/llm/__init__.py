"""Preparing text corpora for training: filtering, deduplication, scans, sharding and tokenisation.

Each module holds one operator on DataFrames of documents; ``queries`` applies
them to whole tables. Nothing else in the library imports this package.
"""
