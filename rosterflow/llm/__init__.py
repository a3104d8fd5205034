"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies them to the
landed tables ``documents``, ``pages`` and ``benchmark``. Operators read only the columns
they name, so further input columns, whatever they are called, never get in the way.
"""
