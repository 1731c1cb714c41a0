"""Preparing text corpora for language models: filtering, deduplication, packing, token files and search.

Each module holds one operator with its own general interface; :mod:`backlog_analytics.llm.jobs` applies them to
whole tables.
"""
