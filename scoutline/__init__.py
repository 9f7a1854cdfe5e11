"""Scoutline: find, score and explain video creators for brand campaigns with Apache Spark.

A batch job is a function that takes a SparkSession and a data directory containing one ``<table>.parquet``
per table, and returns a DataFrame. Jobs that write output also take an ``output_dir``, which defaults
to a new directory under ``spark.scoutline.results.dir``.
"""

__version__ = "0.4.0"
