"""Relational databases over JDBC: parallel table reads and whole-table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel slices of a numeric ``column``.

    Slices split ``[lower_bound, upper_bound]`` evenly; values outside the
    bounds land in the first or last slice and rows whose column is NULL in the
    first, so every row is read exactly once whatever the slice count.  The
    bounds are usually the column's min and max.
    """
    if column is None:
        return spark.read.jdbc(url=url, table=table, properties=properties)
    return spark.read.jdbc(url=url, table=table, column=column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               num_partitions: int | None = None) -> None:
    """Replace a database table's rows and columns with ``df`` (never appends)."""
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url=url, table=table, mode="overwrite", properties=properties)
