"""Quality counts, fingerprints, language and shards against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadenza.llm import fingerprints, language, quality, sharding
from tests.llm import samples


def _counts(text: str | None) -> tuple:
    words, text = samples.split_words(text), text or ""
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if samples.split_words(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = samples.odd_texts() + ["a b a b a b a", "x\nx\n\n x\nx", "# * $ 😀 <b>|"]
    texts += ["\n".join(samples.sentence(rng, rng.randint(0, 12), samples.WORDS[:6]) for _ in range(rng.randint(1, 30))) for _ in range(80)]
    rows = quality.judge(samples.documents(spark, list(enumerate(texts)))).collect()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == _counts(texts[r["doc_id"]])
        assert not (r["kept"] and r["base_failed"])


def test_a_threshold_table_decides(spark):
    text = " ".join(f"the{i} of" for i in range(60))
    docs = samples.documents(spark, [(1, text), (2, text + " #" * 40)])
    verdict = lambda *rules: {r["doc_id"]: r["kept"] for r in quality.judge(docs, rules).collect()}
    assert verdict() == {1: True, 2: True}
    assert verdict(quality.Threshold("symbols_per_word", high=0.1)) == {1: True, 2: False}
    assert verdict(quality.Threshold("stop_word_share", low=0.9)) == {1: False, 2: False}


def _spots(text: str) -> set:
    """Each common word with the next two content words; a text without such a chain is one spot."""
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    common = set(quality.STOP_WORDS)
    found = set()
    for i, word in enumerate(words):
        chain = [w for w in words[i:] if w not in common][:fingerprints.CHAIN_WORDS]
        if word in common and len(chain) == fingerprints.CHAIN_WORDS:
            found.add((word, *chain))
    return found or ({tuple(words)} if words else set())


def test_fingerprints_compare_like_their_spot_sets(spark):
    rng = random.Random(4)
    vocabulary = samples.WORDS[:30] + ["the", "of", "und", "que"] * 3
    texts = [samples.sentence(rng, rng.randint(0, 120), vocabulary) for _ in range(30)]
    texts[7] = texts[8] = texts[9]
    rows = fingerprints.compare_with_edits(samples.documents(spark, [(10 * i, t) for i, t in enumerate(texts)]).repartition(3)).collect()
    own = {}
    for r in rows:
        i = r["doc_id"] // 10
        text, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        for other, near in ((edited, r["near_edited"]), (following, r["near_next"])):
            a, b = _spots(text), _spots(other)
            expected = len(a & b) / len(a | b) if a | b else 1.0
            assert near == pytest.approx(expected if expected >= fingerprints.FLOOR else 0.0)
        own[i] = r["fingerprint"]
        assert len(own[i]) == 16 * len(_spots(text))
    assert own[7] == own[8] == own[9]


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    endings = {"one": "ing", "two": "ung", "three": "ción"}
    texts = [(lang, " ".join(rng.choice(samples.WORDS) + (end if rng.random() < 0.3 else "") for _ in range(rng.randint(20, 200))))
             for lang, end in endings.items() for _ in range(120)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)] + [(-1, None, "one"), (-2, "123 !", "one")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.filter("doc_id >= 120").select("text", "lang"))
    rows = {r["doc_id"]: r for r in language.predict_languages(docs.drop("lang"), model).filter("doc_id < 120").collect()}
    assert rows[-1]["lang_pred"] == rows[-2]["lang_pred"] == language.UNKNOWN
    right = sum(rows[i]["lang_pred"] == texts[i][0] for i in range(120))
    assert right >= 114
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_copies_do_not_crowd_out_other_texts_of_a_language(spark):
    rng = random.Random(9)
    endings = {"one": "ing", "two": "ung"}
    text = lambda end: " ".join(rng.choice(samples.WORDS) + (end if rng.random() < 0.3 else "") for _ in range(80))
    learned = [(text(end), lang) for lang, end in endings.items() for _ in range(100)]
    copies = [(samples.sentence(rng, 80), lang) for lang in endings]
    docs = spark.createDataFrame(learned + copies * 1500, "text string, lang string")
    model = language.fit_language_model(docs)
    fresh = [(i, text(endings[lang]), lang) for i, lang in enumerate(["one", "two"] * 50)]
    rows = language.predict_languages(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 95


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(8)
    rows = [(i, samples.sentence(rng, int(rng.paretovariate(1.2) * 10) % 3000)) for i in range(3000)]
    rows += [(i, "copies of one text " * 5) for i in range(3000, 4500)]
    placed = sharding.shard_documents(samples.documents(spark, rows).repartition(6), shards=6).collect()
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in placed:
        assert r["size"] == len(rows[r["doc_id"]][1].encode()) + 8
        by_shard[r["shard"]].append(r)
        by_text[r["text_crc32"]].add(r["shard"])
    assert sorted(by_shard) == list(range(6))
    sizes = [sum(r["size"] for r in shard) for shard in by_shard.values()]
    assert max(sizes) <= 1.05 * min(sizes)
    assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in by_shard.values())
    assert sum(len(s) > 1 for s in by_text.values()) <= 1  # only the large group is spread


def test_shards_stay_equal_although_large_groups_of_copies_stay_whole(spark):
    rng = random.Random(9)
    texts = [samples.sentence(rng, rng.randint(5, 60)) for _ in range(4000)]
    for share in (0.9, 0.6, 0.45, 0.3, 0.3, 0.12):  # of a shard of about 130,000 bytes
        text = samples.sentence(rng, 40)
        texts += [text] * int(share * 130_000 / len(text))
    placed = sharding.shard_documents(samples.documents(spark, list(enumerate(texts))), shards=10)
    sizes = [r["bytes"] for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 10 and max(sizes) <= 1.02 * min(sizes)
    assert placed.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).filter("n > 1").isEmpty()


def test_similar_documents_share_shards(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some text "), "id").alias("text"),
        F.when(F.col("id") % 4 == 0, "de").otherwise("en").alias("lang"), F.lit("web").alias("source"))
    placed = sharding.shard_documents(docs, shards=4).join(docs, "doc_id")
    assert placed.groupBy("shard").agg(F.count_distinct("lang").alias("n")).filter("n = 1").count() >= 3
