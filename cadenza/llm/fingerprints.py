"""Document fingerprints from the words that follow common words.

Common words ("the", "und", "que") occur throughout running text but hardly in
menus or boilerplate. Each one anchors a chain of the next content words, and
a document's fingerprint is the set of its anchored chains. It survives edits
elsewhere in the text. Likeness is the Jaccard similarity of two sets; sets
whose sizes alone keep it below a floor are never intersected.

All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.quality import STOP_WORDS
from cadenza.sources.tables import read_table

CHAIN_WORDS = 2
# Likeness below this counts as none.
FLOOR = 0.02
DOCUMENTS_PER_BLOCK = 2000


def with_spots(texts: DataFrame, columns: Sequence[str], common: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Add ``<column>_spots``, the sorted distinct hashes of anchored chains, for each text column.

    Words are letters and digits in lower case. A text with words but without
    a complete chain has one hash, of all its words; a text without words has none.
    """
    is_common = lambda w: w.isin(list(common))
    words = {c: F.array_remove(F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+"), "") for c in columns}
    texts = texts.withColumns({f"_{c}_words": w for c, w in words.items()})
    parts = {}
    for c in columns:
        w = F.col(f"_{c}_words")
        found = F.filter(F.transform(w, lambda x, i: F.when(is_common(x), F.struct(x.alias("word"), i.alias("at")))),
                         lambda x: x.isNotNull())
        # An anchor's place less the anchors before it is the number of content words before it.
        parts[f"_{c}_anchors"] = F.transform(found, lambda x, i: F.struct(x["word"].alias("word"), (x["at"] - i).alias("next")))
        parts[f"_{c}_content"] = F.filter(w, lambda x: ~is_common(x))
    texts = texts.withColumns(parts)
    spots = {}
    for c in columns:
        content = F.col(f"_{c}_content")
        chains = F.transform(
            F.filter(f"_{c}_anchors", lambda x: x["next"] + CHAIN_WORDS <= F.size(content)),
            lambda x: F.xxhash64(x["word"], *[F.get(content, x["next"] + k) for k in range(CHAIN_WORDS)]))
        spots[f"{c}_spots"] = F.sort_array(F.array_distinct(chains))
    texts = texts.withColumns(spots)
    whole = {f"{c}_spots": F.when((F.size(f"{c}_spots") == 0) & (F.size(f"_{c}_words") > 0),
                                  F.array(F.xxhash64(f"_{c}_words"))).otherwise(F.col(f"{c}_spots")) for c in columns}
    return texts.withColumns(whole).drop(*[f"_{c}_{x}" for c in columns for x in ("words", "anchors", "content")])


def likeness(a: str, b: str, floor: float = FLOOR) -> Column:
    """Jaccard similarity of two spot sets; 1 for two empty sets, 0 below ``floor``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    similarity = F.get(F.transform(F.array(both), lambda n: n / (small + large - n)), F.lit(0))
    return (F.when(large == 0, 1.0).when(small < floor * large, 0.0)
            .otherwise(F.when(similarity >= floor, similarity).otherwise(0.0)))


def fingerprint(spots: str) -> Column:
    """A spot set as one string, 16 hexadecimal digits per chain."""
    return F.array_join(F.transform(spots, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next``, the text of the next document by ascending id.

    The first document follows the last one. Ids are divided into ranges of
    about ``DOCUMENTS_PER_BLOCK`` documents, each ordered on its own; only the
    last document of a range looks up the first one of the next range.
    """
    stats = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    low, high, count = stats[0] or 0, stats[1] or 0, stats[2]
    width = max(1, (high - low + 1) // max(1, count // DOCUMENTS_PER_BLOCK))
    block = F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1)).cast("long")
    order = Window.partitionBy("block").orderBy("doc_id", F.xxhash64("text"))
    text = F.coalesce("text", F.lit(""))
    rows = (documents.select("doc_id", text.alias("text"), block.alias("block"))
            .withColumns({"next": F.lead("text").over(order), "place": F.row_number().over(order)}))
    heads = rows.filter("place = 1").select(F.col("block").alias("next_block"), F.col("text").alias("next"))
    blocks = documents.select(block.alias("block")).distinct()
    following = blocks.select("block", F.coalesce(
        F.lead("block").over(Window.orderBy("block")),
        F.min("block").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, 0))).alias("next_block"))
    ends = rows.filter("next is null").drop("next").join(following, "block").join(heads, "next_block")
    return rows.filter("next is not null").select("doc_id", "text", "next").unionByName(ends.select("doc_id", "text", "next"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, and compare it with an edited copy and with the next document.

    In the edited copy the last half of the characters is replaced by as many
    from the start of the next document. Returns one row per document:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null texts count as empty; empty texts have an empty fingerprint and are
    like each other. Equal texts have equal fingerprints. Rows that share an
    id follow each other by text; rows without an id come first.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next", F.lit(1), half))
    rows = with_spots(with_next_text(documents).withColumn("edited", edited), ["text", "edited", "next"])
    return rows.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text_spots").alias("fingerprint"), fingerprint("edited_spots").alias("edited_fingerprint"),
        likeness("text_spots", "edited_spots").alias("near_edited"), likeness("text_spots", "next_spots").alias("near_next"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they survive an edit."""
    return compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
