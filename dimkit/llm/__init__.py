"""Preparing text for language-model training: language, duplicates, mixing, packing, storage.

Operators take DataFrames and column names and return DataFrames. They read only the columns
they are given, so further columns of a table, whatever their names, never get in the way.
``queries`` applies them to the ``documents``, ``embeddings`` and ``pages`` tables of a folder.
"""
