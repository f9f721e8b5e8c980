"""carelake: care-facility data cleaning, incremental Parquet ingest and metrics on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``carelake.sources``   landing-file listing, CSV parsing, Parquet history and sinks, catalog, export
* ``carelake.functions`` column expressions and distributed statistics (exact quantiles, modes)
* ``carelake.operators`` profiling, imputation, de-duplication, outlier capping, merging
* ``carelake.plans``     facility metrics, state risk views and the folder ingest job
* ``carelake.streaming`` Structured Streaming ingest and alerting
* ``carelake.jobs``      ready-made jobs of ``(spark, data_dir)`` over a folder of Parquet tables
"""

__version__ = "0.1.0"
