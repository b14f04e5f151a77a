"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. ``queries`` applies each operator to the
input tables. See ``README.md`` in this directory for an overview.
"""
