"""Headed CSV exports: typed reads and the manifest-driven load job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from martlet.sources.schemas import RAW_SCHEMAS
from martlet.sources.tables import write_table

# Reader options for RFC-4180 style files: quoted fields may hold commas, doubled
# quotes and line breaks (CR LF included); an empty unquoted cell is NULL, a
# quoted empty string reads as NULL too, and blank-only text is kept as text.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}

#: What exports write for a missing number or time.
MISSING = ("NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null", "None")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             line_sep: str = "\n") -> DataFrame:
    """Read a headed CSV file (or folder of files) into typed rows, one per record.

    With ``schema`` the columns are typed as declared and a value that does not
    parse fails the read, as does a header with other names (their order is
    free).  In number and time columns the marks of a missing value, such as
    NA, read as NULL; in text they are text.  Without a schema, types are
    inferred from the data.
    ``line_sep`` is the record separator ("\n" or "\r\n").  Naming it keeps
    line breaks inside quoted text byte-identical; left to auto-detection the
    parser would rewrite CR LF inside quotes to LF.

    Only text can hold line breaks, so a file whose declared columns are all
    numbers and times is split between tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("lineSep", line_sep)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    # Columns bind by position: order the schema as the header has it.
    header = spark.read.text(path).first()
    names = [n.strip('"') for n in header.value.rstrip("\r").split(",")] if header else schema.names
    if sorted(names) != sorted(schema.names):
        raise ValueError(f"the header has {', '.join(names)}; expected {', '.join(schema.names)}")
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema)
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return reader.option("multiLine", has_text).schema(text).csv(path).select(*(_typed(schema[n]).alias(n) for n in schema.names))


def _typed(field: T.StructField) -> Column:
    """A cell's text as the declared type."""
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    text = F.when(~text.isin(*MISSING), text)
    wrong = F.raise_error(F.lit(f"{field.name} has a value that is no {field.dataType.simpleString()}"))
    return F.coalesce(text.try_cast(field.dataType), F.when(text.isNotNull(), wrong).cast(field.dataType))


REPORT_SCHEMA = "table_name string, status string, row_count bigint, error string"


def ingest(spark: SparkSession, manifest: dict[str, str], source_dir: str, target_dir: str,
           schemas: dict[str, T.StructType] = RAW_SCHEMAS, line_sep: str = "\n") -> DataFrame:
    """Load every table of ``manifest`` (table -> file) and replace its stored copy.

    One row per entry: 'loaded' with the stored row count, 'missing' when the
    file is absent, 'failed' when it cannot be read under the declared schema.
    A missing or failed table does not stop the others; a rerun replaces the
    same tables, so the job can be repeated safely.  A failed load leaves the
    old rows, and views made by ``follow`` show the new ones after a good load.
    """
    report = []
    for table, file_name in manifest.items():
        path = os.path.join(source_dir, file_name)
        try:
            df = read_csv(spark, path, schemas.get(table), line_sep)
            report.append((table, "loaded", write_table(df, target_dir, table), None))
        except AnalysisException as e:
            status = "missing" if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) else "failed"
            report.append((table, status, None, f"{file_name} does not exist" if status == "missing" else _reason(e)))
        except Exception as e:
            report.append((table, "failed", None, _reason(e)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _reason(e: Exception) -> str:
    """The first line of the underlying cause, which is the same on every run."""
    cause = getattr(e, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    text = str((cause.getMessage() if cause is not None else None) or e).strip() or type(e).__name__
    return text.splitlines()[0]
