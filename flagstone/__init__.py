"""flagstone: tag, cache and search versioned listing records with Spark.

The package selects the current version of each listing from a change log,
answers configurable yes/no questions about it through a semantic cache that
reuses answers for similar texts, writes partitioned tables, runs top-k vector
search, and reports on object-store folders.  Every operator is a
DataFrame -> DataFrame (or Column -> Column) function on the public PySpark API.
"""

__version__ = "0.1.0"
