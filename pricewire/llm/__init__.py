"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to whole stored tables.  Nothing outside this subpackage imports
it.
"""
