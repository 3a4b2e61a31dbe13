"""Operators that turn a web corpus into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. See README.md in this directory.
"""
