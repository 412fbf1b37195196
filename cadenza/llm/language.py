"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of 128 bytes, each keeps its
strongest response in the window, and a softmax layer turns the responses into
language probabilities. A text's prediction is the mean over all its windows.
The network is trained in NumPy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm import sequences as sq
from cadenza.session import ship_package
from cadenza.sources.tables import read_table

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
# The training sample: texts per language, and windows of each text.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 4
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ByteNetwork:
    """``filters[w][k]`` holds the response of each filter of width ``w`` to each byte at place ``k``."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in each window, and where it is."""
        best, place = [], []
        for table in self.filters:
            length = WINDOW - len(table) + 1
            total = table[0][windows[:, :length]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k:k + length]]
            at = total.argmax(axis=1)
            best.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
            place.append(at)
        return np.maximum(np.concatenate(best, axis=1), 0), np.concatenate(place, axis=1)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """As ``responses``, without the places."""
        out = []
        for table in self.filters:
            length = WINDOW - len(table) + 1
            total = table[0][windows[:, :length]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k:k + length]]
            out.append(total.max(axis=1))
        return np.maximum(np.concatenate(out, axis=1), 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        score = pooled @ self.weights + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12,
          batch: int = 64, rate: float = 0.005, seed: int = 7) -> ByteNetwork:
    """Fit the network by gradient descent with Adam steps on the cross-entropy."""
    rng = np.random.default_rng(seed)
    pooled = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (pooled, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*net.filters, net.weights, net.bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for begin in range(0, len(order), batch):
            x, y = windows[order[begin:begin + batch]], labels[order[begin:begin + batch]]
            h, place = net.responses(x)
            error = net.probabilities(h)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.weights.T) * (h > 0)
            gradients = [np.zeros_like(f) for f in net.filters] + [h.T @ error, error.sum(axis=0)]
            for i, width in enumerate(WIDTHS):
                part = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(width):
                    seen = np.take_along_axis(x, place[:, part] + k, axis=1)
                    np.add.at(gradients[i][k], (seen, np.arange(FILTERS)[None, :]), back[:, part])
            step += 1
            for v, g, m, s in zip(values, gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts as rows of ``WINDOW`` bytes, with the text and the number of bytes of each row."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[text] + WINDOW * sq.ranges(np.zeros(len(counts), np.int64), counts)
    size = np.minimum(offsets[text + 1] - start, WINDOW)
    padded = np.concatenate([_LOWER[data], np.zeros(WINDOW, np.uint8)])
    windows = padded[start[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= size[:, None]] = 0
    return windows, text, size


def fit_language_model(labelled: DataFrame) -> ByteNetwork | None:
    """Train on a bounded sample of ``text`` and ``lang``; null if no text is labelled.

    The sample holds at most ``TEXTS_PER_LANGUAGE`` different texts of each
    language, picked by a hash of the text, and a stretch from anywhere in each.
    Copies of a text count once, however many there are.
    """
    usable = labelled.filter("lang is not null and length(text) > 0")
    distinct = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(distinct).collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, 1.5 * TEXTS_PER_LANGUAGE / count)).otherwise(share)
    length = WINDOW * WINDOWS_PER_TEXT
    begin = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    sample = (usable.filter(F.pmod(F.xxhash64("text"), F.lit(10**9)) < share * 10**9)
              .select("lang", F.substr("text", begin, F.lit(length)).alias("text"), F.xxhash64("text").alias("order"))
              .distinct().collect())
    languages = sorted(counts)
    texts, labels = [], []
    for i, lang in enumerate(languages):
        own = sorted((r["order"], r["text"]) for r in sample if r["lang"] == lang)[:TEXTS_PER_LANGUAGE]
        texts += [t for _, t in own]
        labels += [i] * len(own)
    if not texts:
        return None
    windows, text, size = cut_windows(*sq.text_bytes(pa.array(texts)))
    full = (size == WINDOW) | np.concatenate([[True], text[1:] != text[:-1]])
    return train(windows[full], np.array(labels)[text[full]], languages)


def predict_languages(documents: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``documents`` rows with ``lang_pred`` and its probability ``score``, from whole texts alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there was nothing to learn from. Returns all rows and columns;
    existing columns of the new names are replaced.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("text", "lang_pred", "score")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sq.text_slices(batches, size=256 * 1024):
            data, offsets = sq.text_bytes(batch["text"])
            best, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            if model is not None and len(data):
                windows, text, size = cut_windows(data, offsets)
                parts = [model.strongest(windows[i:i + 1024]) for i in range(0, len(windows), 1024)]
                probability = model.probabilities(np.concatenate(parts)) * size[:, None]
                total = np.zeros((batch.num_rows, len(model.languages)))
                np.add.at(total, text, probability)
                total /= np.maximum(np.diff(offsets), 1)[:, None]
                best[letters] = np.array(model.languages, object)[total.argmax(axis=1)][letters]
                score[letters] = np.minimum(total.max(axis=1), 1.0)[letters]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(best, pa.string()), pa.array(score)],
                                             names=["row", "lang_pred", "score"])

    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema).select("row.*", "lang_pred", "score")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them, chosen by id, is never learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = documents.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit_language_model(documents.filter("not held_out").select("text", "lang"))
    return predict_languages(documents.select("doc_id", "held_out", "text"), model)
