"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators expect an integer ``doc_id`` and a string ``text`` column. Reports ignore all
other columns, and filters pass them through unchanged regardless of their names.
"""
