"""Operators that turn web pages and documents into training data for language models.

Each module implements one DataFrame operator, and ``queries`` applies each to its input table. Nothing else in
the library depends on this package.
"""
