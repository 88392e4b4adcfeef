"""The language network: slopes, held-out texts and odd ones. All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ridestats.llm import language as L
from ridestats.llm.queries import document_languages

ENDINGS = {"aa": ["ba", "lo", "ki"], "bb": ["str", "ung", "ö"], "cc": ["漢", "字", "語"]}


def text_in(language: str, seed: int, words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ENDINGS[language], k=rng.randint(1, 4))) for _ in range(words))


def test_slopes_equal_differences():
    model = L.LanguageModel(["x", "y", "z"], units=3)
    words = L.Words.of(pa.array(["abcd", "Ba", "", "cab"]))
    chosen, language = np.array([0, 3, 1, 2]), np.array([0, 1, 2, 1])
    _, slopes = model.slopes(words, chosen, language)
    for param, slope in zip(model.params, slopes, strict=True):
        for place in {int(np.abs(slope).argmax()), slope.size // 2}:
            kept = param.flat[place]
            param.flat[place] = kept + 1e-5
            above = model.slopes(words, chosen, language)[0]
            param.flat[place] = kept - 1e-5
            below = model.slopes(words, chosen, language)[0]
            param.flat[place] = kept
            assert abs((above - below) / 2e-5 - slope.flat[place]) < 1e-7


def test_held_out_languages_are_found(spark, scratch_dir):
    languages = {n: "aabbcc"[n % 3 * 2 :][:2] for n in range(600)}
    rows = [(n, text_in(lang, n), lang if n % 10 else None, "own") for n, lang in languages.items()]
    odd = [None, "", "12 34 !", "x" * 200_000, "ba " * 90_000, "BALOKI LOBA"]
    rows += [(1000 + n, text, None, "own") for n, text in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r["doc_id"]: r for r in document_languages(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert np.mean([found[n]["lang_pred"] == lang for n, lang in languages.items()]) > 0.99
    assert [found[1000 + n]["lang_pred"] for n in (0, 1, 2, 4, 5)] == ["und"] * 3 + ["aa"] * 2


def test_every_byte_has_a_language():
    examples = {lang: [w.encode() for n in range(40) for w in text_in(lang, n).split()] for lang in ENDINGS}
    model = L._train(examples, 150)
    first, second = text_in("aa", 900), text_in("bb", 901)
    labels = model.byte_languages(f"{first} {second}")
    assert len(labels) == len(f"{first} {second}".encode())
    assert labels[: len(first)].count("aa") > 0.9 * len(first) and labels[len(first) :].count("bb") > 0.9 * len(second)


def test_scores_do_not_depend_on_the_other_texts():
    model = L.LanguageModel(["x", "y"])
    texts = ["a b", "", "word " * 50, "é" * 100]
    together = model.document_probabilities(pa.array(texts))
    alone = np.concatenate([model.document_probabilities(pa.array([t])) for t in texts])
    assert np.allclose(together, alone)


def test_without_languages_all_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    model = L.train_language_model(docs)
    assert model is None
    assert docs.select(L.language_of(model, F.col("text")).alias("l")).first()["l"]["lang"] == "und"
    assert docs.limit(0).select(L.language_of(L.LanguageModel(["x"]), F.col("text"))).count() == 0
