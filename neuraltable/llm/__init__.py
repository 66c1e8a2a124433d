"""Operators that prepare a text corpus for training a language model.

This subpackage is optional: it uses the library's shared helpers, and nothing else depends on it.
"""
