"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of one folder.  Rows are told apart by an integer ``doc_id``, which is
expected to be unique; rows without one are left out of results that are keyed
by it.
"""
