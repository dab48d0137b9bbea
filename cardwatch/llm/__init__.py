"""Corpus operators for preparing language-model training data.

Each module holds one operator: a general DataFrame interface, and a thin job
taking ``(spark, folder)`` that applies it to a whole table of that folder.
"""
