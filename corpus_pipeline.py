"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads the stored result of the one before it. All but the last
return documents with their original columns. Run it with

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import secrets
import sys

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import near_dedup, packing, pseudonyms, quality, suffix_dedup
from cadenza.session import build_session, new_run_folder
from cadenza.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.one_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave 200-byte strings that occur more than once only where they occur first."""
    return suffix_dedup.without_repeated_bytes(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put keyed pseudonyms in place of personal data and secrets.

    Without a key in ``spark.cadenza.pseudonymKey`` a random one is used and
    forgotten, so nobody can undo the pseudonyms or link them to another run's.
    """
    return pseudonyms.with_pseudonyms(docs, spark.conf.get("spark.cadenza.pseudonymKey", None) or secrets.token_hex(32))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", drop_junk),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; intermediate results go to the shared folder."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
