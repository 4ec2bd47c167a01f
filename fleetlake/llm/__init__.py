"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages, embeddings
or conversations.  Nothing else in the library imports this subpackage.
"""
