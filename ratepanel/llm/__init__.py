"""Preparation of text corpora for language-model training.

Each module holds one operator on a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``) or an ``embeddings`` table, plus the job that applies it
to the tables of a data folder. Nothing else in the library imports this
subpackage.
"""
