"""Reading and writing feature documents and result tables.

Any Spark data source can hold the feature store; Parquet and JSON are the
tested ones. Reads either declare the two fields the clustering needs, so
every other field is dropped at the scan, or infer the stored schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The declared schema of the clustering readers: a flat vector and a file name.
FEATURE_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("filename", T.StringType()),
])

# The full stored document.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("oid", T.StringType())])),
    T.StructField("filename", T.StringType()),
    T.StructField("audio_file", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("genre", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])


def scan_features(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The store read with the declared two-field schema; other fields are not read."""
    return spark.read.format(fmt).options(**options).schema(FEATURE_SCHEMA).load(path).select("features", "filename")


def scan_inferred(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The store with the schema taken from the data itself, nested id included."""
    return spark.read.format(fmt).options(**options).load(path)


def write_features(docs: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                   **options) -> None:
    """Append documents to a store location; existing records are never overwritten.

    JSON keeps NaN and infinite values as the tokens ``NaN`` and
    ``Infinity``, which Spark's JSON reader accepts back, and timestamps with
    their microseconds.
    """
    if mode not in ("append", "error", "errorifexists", "ignore"):
        raise ValueError("the feature store is append-only; use mode='append'")
    if fmt == "json":
        options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"} | options
    docs.write.format(fmt).mode(mode).options(**options).save(path)


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read documents back with their declared schema (JSON cannot carry types)."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.format(fmt).schema(DOCUMENT_SCHEMA).option("allowNonNumericNumbers", "true").load(path)


def export_results(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write a result table for downstream use and return it read back.

    By default an existing ``path`` is an error rather than replaced.

    ``fmt`` is any Spark format (parquet, json, csv, ...); CSV gets a header
    and keeps leading and trailing blanks, which are part of file names.
    With ``partition_by`` each value gets its own folder.
    """
    w = df.write.format(fmt).mode(mode)
    csv_options = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if fmt == "csv":
        w = w.options(**csv_options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.schema(df.schema)
        if fmt == "csv":
            reader = reader.options(**csv_options)
    back = reader.load(path)
    return back.select(*df.columns)
