"""Text-corpus operators for preparing training data.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the corpus tables.  Nothing else in the library imports this
subpackage.
"""
