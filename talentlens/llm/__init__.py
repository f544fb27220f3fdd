"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a tables folder.
All of them read ``documents`` by ``doc_id`` and ``text`` only, so other columns
may have any names. A null text counts as an empty one. ``doc_id`` identifies a
document: rows that repeat an id and its text are one document, unless an
operator says otherwise.
"""
