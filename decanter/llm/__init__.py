"""Preparing text for language-model training: filtering, deduplication, scoring, tokens and packing.

Every operator takes a DataFrame of documents and the names of its id and text
columns, works on whole texts over all rows, and returns a DataFrame. Other
columns of the input, whatever their names, are ignored unless an operator says
that it passes them on. ``queries`` applies the operators to a folder of tables.
"""
