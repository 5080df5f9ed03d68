"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies the operators to stored tables.  Nothing else in the
library imports this package.
"""
