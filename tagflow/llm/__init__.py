"""Preparing text corpora for language-model training.

Each module is one operator on a table of documents, conversations or archives.
Operators select the columns they read by name and return only columns of their
own, so further input columns never clash with them.
"""
