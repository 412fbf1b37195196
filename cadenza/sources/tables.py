"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Reads declare nothing beyond the path, so
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.session import new_run_folder


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new shared folder and read it back, which ends its lineage."""
    path = f"{new_run_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def id_table(spark: SparkSession, ids: list, name: str, data_type: str = "int") -> DataFrame:
    """A one-column relation of the given ids, with an explicit type.

    For choosing a handful of users or tracks to score (for example the
    users passed to ``recommend_for_subset``).
    """
    return spark.createDataFrame([(i,) for i in ids], f"{name} {data_type}")
