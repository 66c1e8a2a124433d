"""Operators that take DataFrames and return DataFrames or small fitted objects.

They share three column names: ``features`` (an array of doubles), ``label`` (a class index, null
when unknown) and ``probabilities`` (an array with one entry per class).
"""
