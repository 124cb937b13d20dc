"""Operators that turn a raw text corpus into training data for language models.

Document tables have an integer `doc_id` column and a `text` column. Both are nullable, and ids need not be unique.
Additional columns, regardless of name, are ignored by reporting operators and preserved by filtering operators.
"""
