"""Text corpus preparation: tokens, language scores, duplicates, page text and document screening.

Every operator takes DataFrames and returns one; the functions that take a data folder read its tables and
apply the operator with production parameters.
"""
