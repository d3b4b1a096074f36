"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or of vectors) with its own general interface;
``marketlens.llm.jobs`` applies them to the tables of a folder with production settings. Nothing else in the library
imports this subpackage.
"""
