"""Operators that clean, judge and encode large text corpora for model training.

Each module holds one operator with a general interface over DataFrames. The modules
``spans`` (words and hashes of text batches), ``components`` (connected components) and
``tables`` (checkpoints and size-checked joins) are shared helpers.
"""
