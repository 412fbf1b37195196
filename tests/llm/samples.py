"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use inside their plans; a table may have them too.
CLASHING = ("id", "h", "row", "key", "spans", "copies", "bands", "class_id", "n_links", "shard", "size", "slot", "part",
            "mark", "value", "node", "block", "next", "start", "length", "kept", "n_words", "_words", "letters", "lang_pred",
            "a column with blanks", "dotted.name")

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("r", "ll", "n", "st") for c in ("a", "emo", "i", "ok", "une")]


def sentence(rng: random.Random, n: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and non-ASCII texts."""
    rng = random.Random(5)
    passage = sentence(rng, 80)
    return [None, None, "", "", " \n\t ", "word", "word", "é" * 300, "é" * 300, "\0 zero", "漢字かな交じり文 😀 " * 60, passage, passage,
            f"{sentence(rng, 70)} {passage} {sentence(rng, 9)}", "la " * 500, sentence(rng, 60_000), "<|endoftext|> <s> ▁",
            f"{passage}\n{passage}"]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    full = [(i, t, (None, "en", "de")[k % 3], (None, "web")[k % 2], None if t is None else len(t)) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts with a repeated row, a repeated id, a missing id and columns whose names clash."""
    texts = odd_texts()
    rows = list(enumerate(texts)) + [(11, texts[11]), (13, "another text under a known id"), (None, texts[11]), (None, None)]
    return documents(spark, rows).withColumns({name: F.lit("x") for name in CLASHING})
