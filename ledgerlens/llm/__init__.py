"""Preparation of text corpora for training language models.

Every module holds one operator that takes a DataFrame with the columns
``doc_id`` and ``text`` (or a page table) and one job that applies it to the
tables of a data folder.  Only the columns an operator names are read, so
further columns of any name do no harm.
"""
