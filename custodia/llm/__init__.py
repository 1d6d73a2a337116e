"""Operators that prepare text corpora for language-model training.

Each module holds one operator and a function of (spark, data_dir) that applies
it to the stored `documents` table.
"""
