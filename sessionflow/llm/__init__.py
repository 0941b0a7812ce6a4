"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; each takes DataFrames and returns a DataFrame. Nothing
else in the library imports this package.
"""
