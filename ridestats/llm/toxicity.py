"""Toxicity by multiple-instance learning.

Only whole documents are labelled, while what makes them toxic is a sentence
or two. Each sentence with evidence has a probability from its words, and a
document is toxic unless all its sentences are clean: 1 - product of (1 - p),
a noisy-or. The word weights are trained through that formula on document
labels, and the same weights then point out the offending sentences.

Evidence is a whole word or the beginning of one, so that inflected forms of
an insult count. Sentences without evidence have the probability 0, which
keeps long clean documents at 0 however many sentences they have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats.llm.common import bound_batches
from ridestats.session import materialize

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

#: Lengths of the word beginnings that count as evidence beside the whole word.
STEM_LENGTHS = (4, 5, 6)

#: Labelled documents used for training at most, taken by a hash of their ids.
MAX_TRAINING_DOCUMENTS = 20_000

#: The least share of toxic training documents that must hold a term.
LEAST_SHARE = 0.004

#: Terms are kept if they are this many times as frequent in toxic documents as in clean ones.
LEAST_RATIO = 8.0

#: Words that a worker remembers the weight of.
CACHE_WORDS = 200_000


def terms_of(word: str) -> set[str]:
    """The terms that a lower-case word shows: itself, and its beginnings marked with ``*``."""
    return {word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)}


@dataclass
class ToxicityModel:
    """Term weights and the bias of a sentence that has evidence."""

    weights: dict[str, float]
    bias: float


class _Weights(dict):
    """Summed weight of a word's terms, remembered by word; None without evidence."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str):
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = [self.weights[t] for t in terms_of(word) if t in self.weights]
        self[word] = value = sum(found) if found else None
        return value


def sentence_scores(text: str, weights: _Weights, bias: float) -> list[tuple[str, float]]:
    """The sentences of a text that hold evidence, with their probabilities."""
    found = []
    for sentence in SENTENCE.findall(text):
        evidence = [w for w in map(weights.__getitem__, set(WORD.findall(sentence.lower()))) if w is not None]
        if evidence:
            found.append((sentence.strip(), 1 / (1 + np.exp(-(bias + sum(evidence))))))
    return found


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; 0 for a null or empty text."""
    terms, bias = model.weights, model.bias

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = _Weights(terms)
        for texts in batches:
            yield pd.Series([1 - np.prod([1 - p for _, p in _evidence_in(t, weights, bias)]) for t in texts], dtype=float)

    return score(text)


def offending_sentences(model: ToxicityModel, text: Column, toxic_from: float, least: float = 0.5) -> Column:
    """Struct of a text's toxicity (score) and, where that reaches ``toxic_from``, the sentences behind it.

    ``offending`` has the sentences whose own probability reaches ``least``,
    in order, with it; it is empty for all other texts.
    """
    terms, bias = model.weights, model.bias

    @F.pandas_udf("score double, offending array<struct<sentence:string,score:double>>")
    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = _Weights(terms)
        for texts in batches:
            scores, offending = np.zeros(len(texts)), []
            for i, value in enumerate(texts):
                found = _evidence_in(value, weights, bias)
                scores[i] = 1 - np.prod([1 - p for _, p in found])
                named = found if scores[i] >= toxic_from else []
                offending.append([{"sentence": s, "score": float(p)} for s, p in named if p >= least])
            yield pd.DataFrame({"score": scores, "offending": pd.Series(offending, dtype=object)})

    return locate(text)


def _evidence_in(text: str | None, weights: _Weights, bias: float) -> list[tuple[str, float]]:
    """``sentence_scores``, after a look at whether the text has any evidence at all."""
    if text and any(weights[w] is not None for w in set(WORD.findall(text.lower()))):
        return sentence_scores(text, weights, bias)
    return []


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS, rounds: int = 300
) -> ToxicityModel:
    """A model from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, label).

    At most ``max_documents`` labelled documents are used; their ids, a list
    of bounded size, are broadcast so that no other text is moved. Without a
    toxic or without a clean document the model finds nothing.
    """
    bound_batches(docs.sparkSession)
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.length("text") > 0).select("text", "label")
    )
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, 0.0)

    in_toxic = _term_counts(sample.filter("label = 1"), None, max(2.0, LEAST_SHARE * toxic))
    in_clean = _term_counts(sample.filter("label = 0"), set(in_toxic), 1.0)
    telling = [t for t, n in in_toxic.items() if n / toxic >= LEAST_RATIO * (in_clean.get(t, 0) + 0.5) / clean]
    kept = sorted(telling, key=lambda t: (-in_toxic[t], t))
    return _fit_noisy_or(_evidence(sample, set(kept)), sorted(kept), rounds)


def _term_counts(sample: DataFrame, wanted: set[str] | None, least: float) -> dict[str, int]:
    """Texts of ``sample`` that show each term, for terms in at least ``least`` texts (of ``wanted``).

    Terms are counted by partition first. As a share of the texts must hold a
    term, what is collected depends on the texts' variety, not their number.
    """

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = set().union(*map(terms_of, set(WORD.findall(text.lower()))))
                found.update(terms if wanted is None else terms & wanted)
        if found:
            yield pd.DataFrame({"term": pd.Series(list(found), dtype=object), "texts": list(found.values())})

    counts = sample.select("text").mapInPandas(count, "term string, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts"))
    return {row["term"]: row["texts"] for row in counts.filter(F.col("texts") >= least).collect()}


def _evidence(sample: DataFrame, candidates: set[str]) -> list[tuple[int, list[list[str]]]]:
    """Label and, by sentence, the candidate terms of each training document."""

    @F.pandas_udf("array<array<string>>")
    def find(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            split = [set().union(*map(terms_of, WORD.findall(s.lower()))) for s in SENTENCE.findall(text)]
            rows.append([sorted(s & candidates) for s in split if s & candidates])
        return pd.Series(rows)

    return [(row["label"], row["found"]) for row in sample.select("label", find("text").alias("found")).collect()]


def _fit_noisy_or(sentences: list, terms: list[str], rounds: int) -> ToxicityModel:
    """Gradient steps on the log-loss of document labels, through the noisy-or."""
    index = {t: i for i, t in enumerate(terms)}
    labels, document, sentence, term = [], [], [], []
    for label, found in sentences:
        known = [ids for ids in ([index[t] for t in s if t in index] for s in found) if ids]
        if not known:
            continue
        for ids in known:
            sentence += [len(document)] * len(ids)
            term += ids
            document.append(len(labels))
        labels.append(label)
    if not labels:
        return ToxicityModel({}, 0.0)
    y, document, sentence, term = (np.array(x) for x in (labels, document, sentence, term))
    weights, bias = np.ones(len(terms)), 0.0
    step_w, step_b = np.zeros(len(terms)), 0.0
    for _ in range(rounds):
        z = bias + np.bincount(sentence, weights[term], len(document))
        p = 1 / (1 + np.exp(-z))
        # -log(1 - p) of a document's sentences adds up to -log of its chance to be clean.
        total = np.bincount(document, np.logaddexp(0, z), len(y))
        pull = np.where(y == 1, -np.exp(-total) / -np.expm1(-np.maximum(total, 1e-12)), 1.0)
        slope = p * pull[document]
        grad_w = np.bincount(term, slope[sentence], len(terms)) + 0.02 * weights
        step_w += grad_w**2
        step_b += slope.sum() ** 2
        weights -= 0.3 * grad_w / np.sqrt(step_w + 1e-9)
        bias -= 0.3 * slope.sum() / np.sqrt(step_b + 1e-9)
    return ToxicityModel({t: float(w) for t, w in zip(terms, weights, strict=True) if w > 0.05}, float(bias))
