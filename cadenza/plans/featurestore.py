"""Feature-store queries over a data folder: listing, profiling, validation,
deduplication and the readers and writers of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import FEATURE_DIM, oid_as_int
from cadenza.operators import featurestore as FS
from cadenza.plans.workspace import run_folder, write_table
from cadenza.sources import documents as D
from cadenza.sources.tables import read_table, table_path


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_features")


def list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored file name, once per document."""
    return FS.list_catalog(_docs(spark, data_dir))


def filter_dimension(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Documents whose vector has exactly ``dim`` elements."""
    return FS.filter_dimension(_docs(spark, data_dir), dim)


def feature_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each stored vector."""
    return FS.feature_sizes_per_document(_docs(spark, data_dir))


def feature_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vector lengths and how many documents have each."""
    return FS.feature_sizes(_docs(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and row count of the feature store."""
    return FS.profile_table(_docs(spark, data_dir))


def check_trainable(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Whether clustering can run, counted after the length filter."""
    return FS.check_trainable(_docs(spark, data_dir), dim)


def validate_feature_documents(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Validity and first failing check per document; invalid ones go to a quarantine table."""
    checked = write_table(FS.validate_feature_documents(_docs(spark, data_dir), dim),
                          f"{run_folder(spark, 'feature-validation')}/checked")
    folder = run_folder(spark, "feature-quarantine")
    write_table(checked.filter(~F.col("valid")), f"{folder}/quarantine")
    return checked


def first_per_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored document of each file name, with how many share it."""
    return FS.first_per_filename(_docs(spark, data_dir))


def dedup_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest extraction per file name and rewrite the store with it.

    Documents without a file name are set aside in their own table.
    """
    docs = _docs(spark, data_dir)
    kept = FS.latest_per_filename(docs)
    folder = run_folder(spark, "feature-dedup")
    kept = write_table(kept, f"{folder}/kept")
    write_table(FS.keep_documents(docs, kept).drop("oid"), f"{folder}/store")
    write_table(docs.filter(F.col("filename").isNull()), f"{folder}/no_filename")
    return kept.select("filename", "oid", "extracted_at", "n_replaced")


def document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's object id as a string, with its file name."""
    return FS.with_oid(_docs(spark, data_dir)).select("oid", "filename")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document id as a 32-bit integer and file name as a double, null where not numbers."""
    return (FS.with_oid(_docs(spark, data_dir))
            .select("oid", oid_as_int("oid").alias("oid_int"),
                    F.col("filename").try_cast("double").alias("filename_double")))


def coerce_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features field coerced to a numeric vector, or null."""
    return FS.coerce_features(_docs(spark, data_dir))


def to_vector(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Model vectors for documents of length ``dim``; null elements are reported as errors."""
    vectors, errors = FS.to_vector(_docs(spark, data_dir), dim)
    write_table(errors, f"{run_folder(spark, 'vector-errors')}/errors")
    return vectors


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store read with the declared two-field schema."""
    return D.scan_features(spark, table_path(data_dir, "track_features"))


def scan_inferred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store read with its inferred schema, nested id kept."""
    return D.scan_inferred(spark, table_path(data_dir, "track_features"))


def write_features(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Append the store twice to an empty location and read it back."""
    docs = _docs(spark, data_dir)
    target = f"{run_folder(spark, 'feature-append')}/store_{fmt}"
    D.write_features(docs, target, fmt=fmt)
    D.write_features(docs, target, fmt=fmt)
    return D.read_documents(spark, target, fmt).select(*[f.name for f in D.DOCUMENT_SCHEMA.fields])
