"""Motor-racing analytics on Apache Spark.

Every job is a function ``job(spark, source, **options)`` that returns a DataFrame. ``source`` is
a folder of Parquet tables, or a mapping from table names to DataFrames. ``lapledger.catalog``
lists the jobs, and ``python -m lapledger`` runs them from the command line.
"""

__version__ = "0.1.0"
