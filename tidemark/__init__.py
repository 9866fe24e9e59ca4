"""Spark-native analytics for route traffic, shopper behaviour, check-ins, headline
term weighting and set-similarity joins.

Every analysis is a lazy function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst and adaptive execution choose the physical plan.
``tidemark.plans`` holds the analyses, ``tidemark.sources`` the readers, parsers and
report writers, ``tidemark.operators`` the reusable relational building blocks,
``tidemark.functions`` column expressions and ``tidemark.streaming`` the
incremental versions that keep their state in a checkpoint.
"""

__version__ = "0.1.0"
