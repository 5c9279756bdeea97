"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a data folder. A table of documents has the columns
``doc_id, text, lang, source, n_chars``; operators read only the columns they name
and ignore any others, whatever they are called.
"""
