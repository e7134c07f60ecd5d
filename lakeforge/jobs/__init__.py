"""Runnable jobs over a folder of source tables.

Every job has the form ``job(spark, data_dir, **parameters) -> DataFrame``: it reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), does its work on the
cluster, writes what it lands or curates below the shared job folder, and returns the
result as a lazy DataFrame.  Several jobs have a DuckDB statement of the same result in
``jobs/sql/<job>.sql`` that the test suite compares against.
"""
