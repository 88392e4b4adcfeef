"""A quality classifier on document statistics.

Each text is reduced to a few statistics of its characters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, so that a
linear ridge fit on them can follow curved borders. The normal equations are
summed by partition; a fit never moves more than one small matrix for each.
Isotonic regression then turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ridestats.llm.common import fold_sums

#: Random features, kernel width in standard deviations, and the ridge penalty per training row.
FEATURES, WIDTH, PENALTY = 384, 3.0, 1e-5

#: Ranges of ridge scores that the calibration counts labels in.
SCORE_BINS = 500

_BYTE = np.arange(256)


def _is(chars: bytes) -> np.ndarray:
    return np.isin(_BYTE, np.frombuffer(chars, np.uint8))


#: Shares of these kinds of bytes are statistics.
BYTE_KINDS = np.array(
    [
        _is(b"abcdefghijklmnopqrstuvwxyz"),
        _is(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _BYTE >= 128,
        _is(b"0123456789"),
        _is(b" \t"),
        _is(b"\n\r"),
        _is(b".,;:?'\"-()"),
        _is(b"!"),
        _is(b"#$%&*@^~+=_<>/\\"),
        _is(b"|"),
        _is(b"{}[]`"),
        _BYTE < 9,
    ],
    dtype=np.float64,
).T

STATISTICS = len(BYTE_KINDS[0]) + 10


def _shape(text: str) -> list[float]:
    """Statistics of a text's words and lines."""
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    seen = Counter(words)
    upper = sum(map(str.isupper, seen))
    plain = sum(map(str.isalpha, seen))
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        len(seen) / n,
        sum(map(eq, words, words[1:])) / n,
        upper / max(1, len(seen)),
        plain / max(1, len(seen)),
        len(set(lines)) / len(lines),
        np.log1p(len(text) / len(lines)),
        max(seen.values(), default=0) / n,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The statistics of each text; a null text counts as empty."""
    for texts in batches:
        rows = []
        for value in texts:
            text = value or ""
            data = np.frombuffer(text.encode(), np.uint8)
            kinds = np.bincount(data, minlength=256) @ BYTE_KINDS / max(1, len(data))
            rows.append(np.concatenate([kinds, _shape(text)]))
        yield pd.Series(rows)


@dataclass
class QualityModel:
    """Scales of the statistics, random directions, ridge weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant, of rows of statistics."""
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])


def fit_quality(examples: DataFrame, seed: int = 7) -> QualityModel | None:
    """A model from ``examples`` (statistics, label); None if there are none.

    All examples count. Three passes: means and deviations, normal
    equations, and counts of labels by ranges of the ridge score.
    """
    examples = examples.select("statistics", F.col("label").cast("double").alias("label"))
    columns = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    n, *moments = examples.agg(F.count("*"), *columns).first()
    if not n:
        return None
    mean, deviation = np.array(moments[:STATISTICS], float), np.array(moments[STATISTICS:], float)
    random = np.random.default_rng(seed)
    model = QualityModel(
        mean,
        np.maximum(deviation, 1e-3),
        random.normal(size=(STATISTICS, FEATURES)) / WIDTH,
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([]),
        np.array([0.5]),
    )

    def normal_equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["statistics"]))
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = fold_sums(examples.mapInPandas(normal_equations, "sums binary"), (FEATURES + 1) * (FEATURES + 2))
    sums = sums.reshape(FEATURES + 1, FEATURES + 2)
    penalty = PENALTY * n * np.eye(FEATURES + 1)
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    scored = examples.select(F.round(_ridge(model, F.col("statistics")) * SCORE_BINS).alias("bin"), "label")
    bins = scored.groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("bin").collect()
    model.steps, model.levels = isotonic([(row["bin"] / SCORE_BINS, row["n"], row["ones"]) for row in bins])
    return model


def isotonic(bins: list[tuple[float, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Rising label rates for rising scores, by merging neighbours that fall.

    ``bins`` holds score, count and count of ones. Returns the scores where a
    new level begins, the first left out, and the levels. Each level counts
    one half of an example of either label in addition, so none is 0 or 1.
    """
    blocks: list[list[float]] = []
    for score, n, ones in bins:
        blocks.append([score, n, ones])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, n, ones = blocks.pop()
            blocks[-1][1] += n
            blocks[-1][2] += ones
    levels = np.maximum.accumulate([(ones + 0.5) / (n + 1) for _, n, ones in blocks])
    return np.array([score for score, _, _ in blocks[1:]]), levels


def _ridge(model: QualityModel, statistics: Column) -> Column:
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(np.clip(model.features(np.stack(rows)) @ model.weights, -1, 2) if len(rows) else [], dtype=float)

    return score(statistics)


def quality_score(model: QualityModel | None, statistics: Column) -> Column:
    """Probability from 0 to 1 of the label 1; 0.5 for all texts without a model."""
    if model is None:
        return F.lit(0.5)
    steps, levels = model.steps - 0.5 / SCORE_BINS, model.levels

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=float)
        ridge = np.clip(model.features(np.stack(rows)) @ model.weights, -1, 2)
        return pd.Series(levels[np.searchsorted(steps, ridge, side="right")])

    return score(statistics)
