"""martlet: retail analytics and data-quality jobs written as Spark DataFrame plans.

Layout:

* ``sources``   -- readers and writers for raw tables (Parquet, CSV, JDBC).
* ``functions`` -- column-level helpers: exact money, rounding, time spans, text keys.
* ``operators`` -- DataFrame -> DataFrame building blocks (staging, facts, reports,
  rules, profiles, analytics, models).
* ``plans``     -- named queries over a folder of raw tables, ``fn(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the order-status feed.
"""

__version__ = "0.1.0"
