"""Runnable jobs. Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` is the folder holding the event tables; the keyword parameters have
the defaults of the production schedule. SQL constants beside a job state the
same result for DuckDB over the same tables and are used by the test-suite.
"""
