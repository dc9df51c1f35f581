"""Named queries: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of raw tables stored as ``<table>.parquet``.  The
``*_SQL`` constants beside some queries state the same result in plain SQL over
the raw tables (as DuckDB runs it); the test-suite checks the two agree.
"""
