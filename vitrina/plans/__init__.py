"""End-to-end jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the catalogue tables as Parquet files.
"""
