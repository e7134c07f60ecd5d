"""lakeforge: Spark jobs that turn operational marketplace tables into analytics-ready data.

The package profiles raw sources, extracts them incrementally, lands them as partitioned
files, checks them against data-quality suites, merges them into curated tables (SCD1,
SCD2, incremental and change-data-capture loads) and denormalizes them for reporting.

Layout:
    sources/    readers and writers (Parquet tables, CSV, JDBC, catalog)
    functions/  Column-level helpers (timestamp parsing, text cleaning, number widths)
    operators/  DataFrame -> DataFrame building blocks (profiling, merges, checks, ...)
    plans/      multi-step jobs that write data (landing, watermark extraction, audit)
    streaming/  Structured Streaming ingestion and change application
    jobs/       runnable jobs of the form job(spark, data_dir) over a folder of tables
"""

__version__ = "0.1.0"
