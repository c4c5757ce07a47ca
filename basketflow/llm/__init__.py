"""Text corpus preparation for LLM training: filtering, deduplication, mixing and output formats.

Operators take DataFrames of documents and read only ``doc_id`` and ``text`` unless documented otherwise, so additional
columns may have any name. ``jobs`` runs each operator over stored tables.
"""
