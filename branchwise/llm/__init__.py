"""Operators that prepare a document corpus for language-model training.

Quality rules, toxicity, line, span and near-duplicate removal, source mixing, packing,
web archives and vector search.  Each operator takes and returns DataFrames; the module
``queries`` applies them to the tables of one folder.
"""
