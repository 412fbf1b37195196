"""Rules that tell running text from junk, as Spark column expressions.

``counts`` measures each text, ``MEASURES`` turns counts into ratios, and a
table of ``Threshold`` rows says what is allowed. The table compiles into one
projection, so any set of rules costs one scan, no shuffle and no user
function. To change the policy, pass another table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = sorted(set((
    "a and are as at be by for from he in is it not of on or that the this to was with you "
    "au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine für ich im ist mit nicht sich sie und von zu "
    "con del el es las los no por se su y"
).split()))


@dataclass(frozen=True)
class Threshold:
    """A text passes if ``low <= measure <= high``; ``None`` leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value = MEASURES[self.measure]()
        out = F.lit(True)
        if self.low is not None:
            out = out & (value >= self.low)
        if self.high is not None:
            out = out & (value <= self.high)
        return out


def _ratio(part: str, whole: str):
    return lambda: F.col(part) / F.greatest(F.col(whole), F.lit(1))


MEASURES = {
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "outcries_per_word": _ratio("n_outcries", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
}

THRESHOLDS = (
    Threshold("mean_word_length", 2, 20),
    Threshold("symbols_per_word", high=0.1),
    Threshold("outcries_per_word", high=0.1),
    Threshold("stop_word_share", low=0.05),
    Threshold("duplicate_line_share", high=0.5),
)


def counts(documents: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``documents`` with the counts that the measures need.

    A word is a run of characters other than space and tab to carriage
    return. ``n_repeat_words`` counts the words inside any three-word window
    that occurs at least twice in the text. Windows are compared by 64-bit
    hashes. The new columns replace existing ones of the same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (documents
            .withColumns({"_words": F.array_remove(F.split(text, WORD_GAP), ""), "_lines": lines})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                "n_outcries": F.regexp_count(text, F.lit("[!?]{2,}")).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(list(stop_words)))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_windows": F.when(F.size("_words") >= 3, F.transform(
                    F.sequence(F.lit(0), F.size("_words") - 3),
                    lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(3)]))),
            })
            .withColumn("n_repeat_words", _words_in_repeated_windows())
            .drop("_words", "_lines", "_windows"))


def _words_in_repeated_windows() -> Column:
    """Words covered by windows whose hash in ``_windows`` occurs twice or more.

    Sorting the windows by hash puts equal ones side by side. Each repeated
    window then adds the words up to the next repeated one, three at most.
    """
    def let(value: Column, body) -> Column:
        return F.get(F.transform(F.array(value), body), F.lit(0))

    def repeated(windows: Column) -> Column:
        same = lambda w, k: F.get(windows, k)["hash"] == w["hash"]
        return F.sort_array(F.transform(
            F.filter(windows, lambda w, k: same(w, k + 1) | same(w, k - 1)), lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, k: F.coalesce(F.least(F.get(starts, k + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return F.when(some, let(ordered, lambda w: let(repeated(w), covered))).otherwise(0).cast("long")


def judge(documents: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """``documents`` with counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts with more than half
    of their words in repeated three-word windows. ``kept`` holds for the
    others if they pass every threshold. A null or empty text has no words
    and fails. Equal rows get equal verdicts, and no row is dropped.
    """
    passes = F.lit(True)
    for threshold in thresholds:
        passes = passes & threshold.passes()
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return counts(documents).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    judged = judge(documents.select("text", row)).withColumn("_place", F.monotonically_increasing_id())
    # Naming the place keeps Spark from merging the rules into the filter, where it
    # would split a text again for every word of it.
    return judged.filter("kept and _place >= 0").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
