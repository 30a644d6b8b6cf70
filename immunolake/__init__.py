"""immunolake: country-by-year health indicators on Spark.

The library lands indicator feed responses as bronze Parquet, projects them into
typed silver observations, and builds a gold fact that sets reported disease
cases beside the coverage of the matching vaccine for every country and year.
Dashboard questions, data-quality reports and series analytics are DataFrame
functions over those tables.

Layout:

* ``sources``   -- readers and writers: bronze Parquet, dimension CSVs, the feed
  fetcher (a Python Data Source).
* ``functions`` -- column expressions shared by the operators (number parsing,
  labels, JSON envelope handling).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: staging, the fact,
  serving queries, series analytics, quality and feed reports.
* ``plans``     -- composite jobs: feed ingest, full and incremental refresh,
  record merge.
* ``streaming`` -- Structured Streaming jobs over landed responses and bronze.
* ``jobs``      -- every job as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
