"""Operators that prepare training text at corpus scale.

Every operator takes DataFrames and returns DataFrames; ``queries.py`` applies each of
them to the ``documents`` or ``pages`` table of a folder.
"""
