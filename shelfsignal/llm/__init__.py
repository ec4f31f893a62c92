"""Operators that turn a raw text corpus into training data for language models.

See README.md in this directory for details. Nothing else in the library depends on this package.
"""
