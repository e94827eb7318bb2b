"""presswork: a Spark-native engine for curating, searching and summarising news articles.

Every operator is a lazy function from DataFrames to DataFrames; the whole jobs
in :mod:`presswork.plans` bind them to stored tables.
"""

__version__ = "0.1.0"
