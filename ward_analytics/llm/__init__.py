"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames; ``queries.py`` applies them
to whole tables of a data folder. Nothing else in the package imports this one.
"""
