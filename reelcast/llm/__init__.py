"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies the operators to the
named tables and derives compact per-row results (digests, counts, classes) from their outputs.
"""
