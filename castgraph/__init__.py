"""castgraph: film-credit ingestion, collaboration graph and casting recommendations on Spark.

Every operator is a function from DataFrames to DataFrames. Whole jobs live in
:mod:`castgraph.plans`, streaming jobs in :mod:`castgraph.streaming`.
"""

__all__ = ["session", "schemas"]
