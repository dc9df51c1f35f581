"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martlet.session import scratch_path


def stored(df: DataFrame, name: str, page_rows: int = 20_000) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later stages then start from shared files: nothing is computed twice, and a
    lost executor costs only its own tasks.  The folder lies under
    ``spark.checkpoint.dir`` and is left to that folder's own clean-up, because
    the returned table is read lazily.  A filter skips pages of ``page_rows`` rows,
    which matters where a row is large.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("parquet.page.row.count.limit", page_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str, name: str) -> DataFrame:
    """``docs`` with a whole number under ``name`` that tells all rows apart and follows their ids.

    Ids that are whole numbers, none of them missing or repeated, serve
    themselves.  Otherwise the rows are sorted by id, nulls first, numbered and
    stored; rows with one id keep the order they had.
    """
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        unclear = docs.groupBy(F.col(id_col).alias("id")).count().where("id is null or count > 1")
        if unclear.isEmpty():
            return docs.withColumn(name, F.col(id_col).cast("long"))
    # The second sort column deals rows with the same id, or none, to many tasks.
    placed = docs.withColumn("_place", F.monotonically_increasing_id()).orderBy(F.col(id_col).asc_nulls_first(), "_place")
    return stored(placed.drop("_place").withColumn(name, F.monotonically_increasing_id()), "keyed-rows")
