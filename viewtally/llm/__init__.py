"""Operators that turn crawled documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` and passes other columns through. Added columns
overwrite input columns of the same name. IDs may be null or duplicated: rows are identified by their full content.
"""
