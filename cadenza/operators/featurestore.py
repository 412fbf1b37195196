"""Operations on the track feature store (one document per extracted track).

A document is ``_id struct<oid>, filename, audio_file, features
array<double>, genre, extracted_at``. Only vectors of exactly ``dim``
non-null, finite values can be scaled and clustered; everything else stays
listable but is set aside by the validation operators here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import (
    FEATURE_DIM,
    all_finite,
    coerce_feature,
    document_id,
    feature_size,
    has_dimension,
    is_valid_vector,
)


def with_oid(docs: DataFrame) -> DataFrame:
    """Add ``oid``, the document id as a string, when it is not there yet."""
    if "oid" in docs.columns:
        return docs
    return docs.withColumn("oid", document_id("_id"))


def list_catalog(docs: DataFrame) -> DataFrame:
    """Every stored file name, once per document, whatever its vector."""
    return (with_oid(docs).filter(F.col("filename").isNotNull())
            .select("oid", "filename"))


def filter_dimension(docs: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Documents whose vector has exactly ``dim`` elements; values are not checked."""
    return with_oid(docs).filter(has_dimension("features", dim)).select("oid", "filename")


def feature_sizes_per_document(docs: DataFrame) -> DataFrame:
    """Length of each stored vector: null for a null array, 0 for an empty one."""
    return with_oid(docs).select("oid", feature_size("features").alias("feature_size"))


def feature_sizes(docs: DataFrame) -> DataFrame:
    """Distinct vector lengths with the number of documents of each length."""
    return (docs.select(feature_size("features").alias("feature_size"))
            .groupBy("feature_size").agg(F.count(F.lit(1)).alias("n")))


def profile_table(docs: DataFrame) -> DataFrame:
    """Schema and row count of a table: one row per top-level column.

    The schema is metadata held by the plan; only the count runs a job, and
    the per-column rows are generated from the one aggregated row.
    """
    cols = [F.struct(F.lit(i + 1).alias("position"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("row_count").alias("row_count"))
            for i, f in enumerate(docs.schema.fields)]
    return (docs.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.inline(F.array(*cols))))


def check_trainable(docs: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """One row: documents, documents of length ``dim``, usable vectors, and
    whether clustering can run (usable vectors are counted after the length
    filter, not before it)."""
    right_len = has_dimension("features", dim)
    return (docs.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(right_len).alias("dim_rows"),
                     F.count_if(right_len & all_finite("features")).alias("valid_rows"))
            .withColumn("trainable", F.col("valid_rows") > 0))


def validation_reason(dim: int = FEATURE_DIM):
    """The first failing check of a document, or null when it is usable."""
    return (F.when(F.col("filename").isNull(), F.lit("no_filename"))
            .when(F.col("features").isNull(), F.lit("no_features"))
            .when(~has_dimension("features", dim), F.lit("wrong_length"))
            .when(F.exists("features", lambda x: x.isNull()), F.lit("null_element"))
            .when(~all_finite("features"), F.lit("not_finite")))


def validate_feature_documents(docs: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Every document with ``valid`` and the first failing check as ``reason``."""
    return (with_oid(docs)
            .select("oid", "filename", validation_reason(dim).alias("reason"))
            .withColumn("valid", F.col("reason").isNull())
            .select("oid", "filename", "valid", "reason"))


def valid_documents(docs: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Documents usable for clustering, with ``oid``; file names may repeat."""
    return with_oid(docs).filter(is_valid_vector("features", dim))


def first_per_filename(docs: DataFrame) -> DataFrame:
    """One document per file name: the earliest extracted, ties to the smaller oid.

    The choice is a plain aggregate over narrow columns, so only names,
    times and ids are shuffled, never vectors.
    """
    first = F.min(F.struct("extracted_at", "oid"))
    return (with_oid(docs).filter(F.col("filename").isNotNull())
            .groupBy("filename")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("n_documents"))
            .select("filename", F.col("f.oid").alias("oid"),
                    F.col("f.extracted_at").alias("extracted_at"), "n_documents"))


def latest_per_filename(docs: DataFrame) -> DataFrame:
    """One document per file name: the latest extracted, ties to the larger oid.

    ``n_replaced`` counts the other documents of that name.
    """
    last = F.max(F.struct("extracted_at", "oid"))
    return (with_oid(docs).filter(F.col("filename").isNotNull())
            .groupBy("filename")
            .agg(last.alias("f"), (F.count(F.lit(1)) - 1).alias("n_replaced"))
            .select("filename", F.col("f.oid").alias("oid"),
                    F.col("f.extracted_at").alias("extracted_at"), "n_replaced"))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The whole documents whose ``oid`` is in ``kept``; vectors are never mixed."""
    return with_oid(docs).join(kept.select("oid"), "oid", "left_semi")


def lookup_track(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored vectors for each distinct requested name, matched exactly.

    Requests are reduced to distinct names before the join, so a name asked
    for by many requests is looked up once.
    """
    names = (requests.select(F.col("music_file")).filter(F.col("music_file").isNotNull())
             .distinct())
    stored = with_oid(docs).filter(F.col("filename").isNotNull()).select("oid", "filename", "features")
    return (names.join(stored, names["music_file"] == stored["filename"], "inner")
            .select("music_file", "oid", "features"))


def to_vector(docs: DataFrame, dim: int = FEATURE_DIM) -> tuple[DataFrame, DataFrame]:
    """Arrays of exactly ``dim`` elements as model vectors, plus conversion errors.

    Returns ``(vectors, errors)``: a document with a null element gives no
    vector (it is never zero-filled) and appears in ``errors`` with its oid.
    NaN and infinite values are kept.
    """
    sized = with_oid(docs).filter(has_dimension("features", dim))
    has_null = F.exists("features", lambda x: x.isNull())
    vectors = sized.filter(~has_null).select("oid", F.col("features").alias("vector"))
    errors = (sized.filter(has_null)
              .select("oid", "filename",
                      F.lit("null element in feature vector").alias("error")))
    return vectors, errors


def coerce_features(docs: DataFrame) -> DataFrame:
    """The ``features`` field coerced to a vector or null, by its stored type."""
    dtype = docs.schema["features"].dataType
    return with_oid(docs).select("oid", coerce_feature("features", dtype).alias("vector"))
