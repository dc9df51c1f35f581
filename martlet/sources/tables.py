"""Parquet-backed raw and derived tables.

A *data folder* as exports deliver it holds one Parquet file or folder per table,
named ``<table>.parquet``.  A folder that this library writes to holds each table
as the partition ``table=<table>``, which Spark replaces as a whole: until the new
rows are complete, the old ones stay.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlet.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Raw tables are read with their declared schema so a missing column fails
    loudly instead of silently changing type; other tables keep their own.
    """
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, n) for n in names)


def stored_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"table={name}")


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table last written as ``name``; raw tables with their declared schema."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(stored_path(folder, name))


def find_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, folder: str, name: str, key: str = "table") -> int:
    """Replace the table ``name`` with ``df`` (never appends) and return its number of rows.

    ``df`` may read the table it replaces, whose rows go only when the new ones are written.
    """
    written = Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("rows")).withColumn(key, F.lit(name))
    write_parts(rows, folder, [key])
    count = written.get.get("rows", 0)
    if not count:  # no row names the partition, so it was not touched
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(os.path.join(folder, f"{key}={name}"))
    return count


def write_parts(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for; all others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def follow(spark: SparkSession, view: str, source: str) -> None:
    """Register ``view`` over a stored table's path or a query, replacing an older one.

    The view keeps its text, not a list of files, so it always shows the rows
    that are stored when it is read.
    """
    query = source if source.lstrip().upper().startswith("SELECT") else f"SELECT * FROM {at_path(source)}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")


def at_path(path: str) -> str:
    """A stored table's path as a table name in SQL."""
    return f"parquet.`{path}`"
