"""Languages of texts, by a bidirectional gated recurrent network over bytes.

The network reads each word, with the sign before it, from both ends. At every
byte the two states together give the probabilities of the languages, and a
document's probability is the normalised geometric mean over all its bytes. As
words are read alone, each distinct word among many texts is read once. ASCII
letters are read in lower case, and all other ASCII signs as spaces.

The network is small and trained here, by backpropagation through time, on words
drawn from a bounded number of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats.llm.common import bound_batches

#: Labelled documents of each language used for training (about), and words drawn from each.
DOCUMENTS_PER_LANGUAGE, WORDS_PER_DOCUMENT = 400, 60

#: Units in each direction, and the bytes that are read in one go; longer words are read in parts.
UNITS, WIDEST = 16, 24

#: Training steps, words in a step, and the size of the first steps.
STEPS, STEP_WORDS, RATE = 400, 512, 0.02

#: Bytes of text, and words, that are worked on at a time.
TEXT_BYTES, TOGETHER = 8 << 20, 1024

#: The language of texts without a letter.
UNDETERMINED = "und"

_READ_AS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedReader:
    """One direction of the network. Its weights are the arrays in ``params``."""

    def __init__(self, random: np.random.Generator, units: int = UNITS):
        self.params = [
            random.normal(size=(256, 3 * units)) * 0.3,
            random.normal(size=(units, 3 * units)) / np.sqrt(units),
            np.concatenate([np.ones(units), np.zeros(2 * units)]),
        ]

    def read(self, text: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte, a row of ``text`` for each place; words come longest first.

        ``alive`` is the number of words that reach each place. Later states
        of shorter words are 0. Also returns what ``learn`` needs.
        """
        table, recurrent, bias = self.params
        units = len(recurrent)
        states = np.zeros((len(text), text.shape[1], units), table.dtype)
        before, trace = np.zeros_like(states[0]), []
        for place, n in enumerate(alive):
            before = before[:n]
            own, past = table[text[place, :n]] + bias, before @ recurrent
            gates = _sigmoid(own[:, : 2 * units] + past[:, : 2 * units])
            keep, reset = gates[:, :units], gates[:, units:]
            new = np.tanh(own[:, 2 * units :] + reset * past[:, 2 * units :])
            trace.append((before, keep, reset, new, past[:, 2 * units :]))
            states[place, :n] = before = keep * before + (1 - keep) * new
        return states, trace

    def learn(self, text: np.ndarray, trace: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Slopes of the weights, from the slopes of all states, by going back through the places."""
        table, recurrent, _ = self.params
        d_table, d_recurrent, d_bias = (np.zeros_like(p) for p in self.params)
        later = np.zeros_like(slopes[0])
        for place in range(len(trace) - 1, -1, -1):
            before, keep, reset, new, past_new = trace[place]
            n = len(before)
            slope = slopes[place, :n] + later[:n]
            d_new = slope * (1 - keep) * (1 - new**2)
            d_keep = slope * (before - new) * keep * (1 - keep)
            d_reset = d_new * past_new * reset * (1 - reset)
            d_own = np.concatenate([d_keep, d_reset, d_new], 1)
            d_past = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            np.add.at(d_table, text[place, :n], d_own)
            d_bias += d_own.sum(0)
            d_recurrent += before.T @ d_past
            later[:n] = slope * keep + d_past @ recurrent.T
        return [d_table, d_recurrent, d_bias]


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text as the network reads them: one more than the text has spaces, some of them empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, ends, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_READ_AS) if data else b"")
    return pc.split_pattern(pa.StringArray.from_buffers(len(texts), ends, data, offset=texts.offset), " ")


@dataclass
class Words:
    """Words as runs of ``data``, each with a space before it."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Words:
        words = words.cast(pa.large_binary())
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        starts = ends[:-1] - ends[0] + np.arange(len(words))
        data = np.full(ends[-1] - ends[0] + len(words), 32, np.uint8)
        inside = np.ones(len(data), bool)
        inside[starts] = False
        if words.buffers()[2] is not None:
            data[inside] = np.frombuffer(words.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        return cls(data, starts, np.diff(ends) + 1)


class LanguageModel:
    """The trained network and the names of its languages."""

    def __init__(self, languages: list[str], seed: int = 5, units: int = UNITS):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.readers = GatedReader(random, units), GatedReader(random, units)
        self.out = [random.normal(size=(2 * units, len(languages))) * 0.1, np.zeros(len(languages))]

    @property
    def params(self) -> list[np.ndarray]:
        return [*self.readers[0].params, *self.readers[1].params, *self.out]

    def single(self) -> None:
        """Go over to single precision, which is enough to apply the network."""
        for reader in self.readers:
            reader.params = [p.astype(np.float32) for p in reader.params]
        self.out = [p.astype(np.float32) for p in self.out]

    def _read(self, words: Words, chosen: np.ndarray) -> tuple:
        """Log-probabilities by place, word and language for some words, longest first."""
        sizes = words.sizes[chosen]
        places = np.arange(sizes[0])[:, None]
        alive = (places < sizes).sum(1)
        ahead = words.data[words.starts[chosen] + np.minimum(places, sizes - 1)]
        mirror = np.maximum(sizes - 1 - places, 0)
        behind = np.take_along_axis(ahead, mirror, 0)
        forward, trace_forward = self.readers[0].read(ahead, alive)
        backward, trace_backward = self.readers[1].read(behind, alive)
        states = np.concatenate([forward, np.take_along_axis(backward, mirror[:, :, None], 0)], 2)
        score = states @ self.out[0] + self.out[1]
        score -= score.max(2, keepdims=True)
        score -= np.log(np.exp(score).sum(2, keepdims=True))
        return score, places < sizes, states, mirror, (ahead, trace_forward), (behind, trace_backward)

    def slopes(self, words: Words, chosen: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all places of the words, and its slopes in the order of ``params``."""
        score, real, states, mirror, ahead, behind = self._read(words, chosen)
        every = np.arange(len(chosen))
        loss = -score[:, every, language][real].mean()
        error = np.exp(score)
        error[:, every, language] -= 1
        error *= real[:, :, None] / real.sum()
        d_out = np.einsum("pwu,pwl->ul", states, error), error.sum((0, 1))
        d_states = error @ self.out[0].T
        units = d_states.shape[2] // 2
        d_backward = np.take_along_axis(d_states[:, :, units:], mirror[:, :, None], 0) * real[:, :, None]
        forward = self.readers[0].learn(*ahead, d_states[:, :, :units])
        return loss, [*forward, *self.readers[1].learn(*behind, d_backward), *d_out]

    def _parts(self, words: Words) -> tuple[Words, np.ndarray]:
        """The words in parts of up to WIDEST bytes, and the word that each part belongs to."""
        counts = -(-words.sizes // WIDEST)
        word = np.repeat(np.arange(len(counts)), counts)
        skip = (np.arange(len(word)) - (np.cumsum(counts) - counts)[word]) * WIDEST
        return Words(words.data, words.starts[word] + skip, np.minimum(words.sizes[word] - skip, WIDEST)), word

    def word_scores(self, words: Words) -> np.ndarray:
        """Summed log-probabilities of each word, a row for each language."""
        parts, word = self._parts(words)
        total = np.zeros((len(self.languages), len(words.sizes)))
        order = np.argsort(-parts.sizes, kind="stable")
        for start in range(0, len(order), TOGETHER):
            some = order[start : start + TOGETHER]
            score, real, *_ = self._read(parts, some)
            sums = (score * real[:, :, None]).sum(0)
            for row, column in zip(total, sums.T, strict=True):
                np.add.at(row, word[some], column)
        return total

    def document_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text, a row for each text; none is null."""
        split = split_words(texts)
        coded = split.flatten().dictionary_encode()
        words = Words.of(coded.dictionary)
        of_word, codes = self.word_scores(words), coded.indices.to_numpy()
        counts = split.value_lengths().to_numpy()
        starts = np.cumsum(counts) - counts
        places = np.add.reduceat(words.sizes[codes], starts)
        mean = np.array([np.add.reduceat(row[codes], starts) for row in of_word]).T / places[:, None]
        odds = np.exp(mean - mean.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def byte_languages(self, text: str) -> list[str]:
        """The likeliest language at each byte of a text."""
        words = Words.of(split_words(pa.array([text])).flatten())
        parts, _ = self._parts(words)
        likeliest = np.zeros(len(words.data), np.int64)
        order = np.argsort(-parts.sizes, kind="stable")
        for start in range(0, len(order), TOGETHER):
            some = order[start : start + TOGETHER]
            score, real, *_ = self._read(parts, some)
            at = parts.starts[some] + np.arange(len(score))[:, None]
            likeliest[at[real]] = score.argmax(2)[real]
        # The first word has no space of its own before it.
        return [self.languages[i] for i in likeliest[1:]]


def train_language_model(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, steps: int = STEPS) -> LanguageModel | None:
    """A model of the languages in ``docs`` (doc_id, text, lang); None if there are none.

    Documents without a language or a letter teach nothing. About
    ``per_language`` documents of each language are used, chosen by a hash of
    their ids, all of them where there are fewer; the driver gets
    WORDS_PER_DOCUMENT words of each.
    """
    bound_batches(docs.sparkSession)
    docs = docs.filter(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = []
            for text in batch["text"]:
                words = split_words(pa.array([text.as_py()]))[0].values
                chosen = np.random.default_rng(len(words)).integers(len(words), size=WORDS_PER_DOCUMENT)
                drawn.append([word.encode()[: WIDEST - 1] for word in words.take(chosen).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(drawn, pa.list_(pa.binary()))], ["lang", "words"])

    sample = docs.filter(chosen).select("text", "lang").mapInArrow(draw, "lang string, words array<binary>").collect()
    by_language: dict[str, list[bytes]] = {}
    for row in sample:
        by_language.setdefault(row["lang"], []).extend(map(bytes, row["words"]))
    return _train({lang: sorted(words) for lang, words in sorted(by_language.items())}, steps) if by_language else None


def _train(examples: dict[str, list[bytes]], steps: int) -> LanguageModel:
    """Adam steps on words drawn equally often from each language."""
    model, random = LanguageModel(list(examples)), np.random.default_rng(9)
    words = Words.of(pa.array([w for drawn in examples.values() for w in drawn], pa.binary()))
    counts = np.array([len(drawn) for drawn in examples.values()])
    firsts = np.cumsum(counts) - counts
    slow, fast = [np.zeros_like(p) for p in model.params], [np.zeros_like(p) for p in model.params]
    for step in range(1, steps + 1):
        language = random.integers(len(counts), size=STEP_WORDS)
        chosen = firsts[language] + random.integers(counts[language])
        order = np.argsort(-words.sizes[chosen], kind="stable")
        _, slopes = model.slopes(words, chosen[order], language[order])
        rate = RATE * (1 - (step - 1) / steps)
        for param, slope, mean, square in zip(model.params, slopes, slow, fast, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            param -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.single()
    return model


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """Struct of the likeliest language of a text (lang) and its probability (score).

    Texts that are null or have no letter are UNDETERMINED with score 0, and
    so are all texts without a model.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.fill_null("")
            portion = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // TEXT_BYTES
            borders = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
            found = [model.document_probabilities(texts[a:b]) for a, b in zip(borders, borders[1:]) if b > a]
            odds = np.concatenate([np.zeros((0, len(model.languages))), *found])
            names = pa.array([model.languages[i] for i in odds.argmax(1)], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(odds.max(1, initial=0.0))], ["lang", "score"])

    return F.when(has_letter(text), predict(text)).otherwise(nothing)
