"""Operators that turn a web crawl into language-model training text.

Each module holds one operator with a general interface over DataFrames, and a
query function of ``(spark, base)`` that applies it to the tables in ``base``.
"""
