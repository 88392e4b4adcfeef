"""Exact top-k search by inner product over norm-sorted vectors.

Candidates are dealt evenly over partitions and processed by descending
length, so that high scores are found early. All vectors are rotated by the
singular vectors of the corpus, which gathers most of an inner product in the
first few coordinates. By Cauchy-Schwarz, the rest adds at most the product
of the two remaining lengths: a candidate whose partial sum and bound stay
below a query's k-th best score so far is out. What is left is scored in full
on the unrotated integers, so the result is exact. Where the bound leaves many
pairs of a block, a product of matrices first tells which are among the k best.

The queries meet the longest candidates first. Their k-th best scores there
tell how long any other candidate must be to matter: shorter ones are never
shuffled, and blocks of them never meet the queries that they can't serve.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.llm.common import fold_sums
from ridestats.session import materialize

#: Rows of a block of queries, and of a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 2048

#: Queries that a task meets its candidates with: for each such group, all candidates are read and packed again.
TASK_QUERIES = 8 * QUERY_BLOCK

#: The longest candidates, which all queries meet first.
FIRST = 256

#: Share of the coordinates that the partial sums cover.
LEADING = 0.25

#: From this share of a block's pairs on, one product of matrices costs less than their scores one by one.
MANY = 0.05


def scaled_vectors(vectors: DataFrame, scale: int = 256, *keep: str) -> DataFrame:
    """vec_id, the columns ``keep``, and vector: floor(scale * x) of each component as double.

    Rows with a null id, a null or empty vector, or a null or non-finite
    component are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    return vectors.filter(usable).select("vec_id", *keep, whole.alias("vector"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors in the order of the partitions: ids, packed components, greatest length."""

    def block(ids, held) -> pd.DataFrame:
        data = np.stack(held)
        return pd.DataFrame({"ids": [ids], "data": [data.tobytes()], "longest": [np.linalg.norm(data, axis=1).max()]})

    def pack(batches):
        ids, held = [], []
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                ids.append(vec_id)
                held.append(vector)
                if len(ids) == rows:
                    yield block(ids, held)
                    ids, held = [], []
        if ids:
            yield block(ids, held)

    return vectors.select("vec_id", "vector").mapInPandas(pack, "ids array<bigint>, data binary, longest double")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, the query's own id left out.

    Both have vec_id and vector, and all vectors of a size. Returns query_id,
    rank (from 1), vec_id and score; equal scores rank by smaller vec_id. The
    queries meet the candidates in packed blocks, and each task sends at most
    ``k`` rows for a query.
    """
    sizes = [row["n"] for row in candidates.select(F.size("vector").alias("n")).distinct().limit(2).collect()]
    if len(sizes) > 1:
        raise ValueError("all vectors need the same number of components")
    size = sizes[0] if sizes else 1

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"])
                total += x.T @ x
        yield pd.DataFrame({"sums": [total.tobytes()]})

    gram = fold_sums(candidates.select("vector").mapInPandas(products, "sums binary"), size * size).reshape(size, size)
    rotation = np.linalg.eigh(gram)[1][:, ::-1]

    length = reduce(lambda a, b: a + b, [F.col("vector")[i] * F.col("vector")[i] for i in range(size)])
    first = candidates.select("vec_id", length.alias("length")).orderBy(F.desc("length"), "vec_id").limit(FIRST)
    first = candidates.join(first.select("vec_id").distinct(), "vec_id", "left_semi").limit(FIRST).coalesce(1)
    gathered = queries.select("vec_id", "vector").repartition(queries.count() // TASK_QUERIES + 1)
    asked = materialize(_with_least_length(_blocks(gathered, QUERY_BLOCK), _blocks(first, FIRST), rotation, k))
    asked = asked.withColumn("query_block", F.monotonically_increasing_id())
    least = asked.agg(F.min("least_length")).first()[0] or 0.0
    dealt = candidates.filter(F.sqrt(length) >= least)
    dealt = dealt.repartition(F.xxhash64("vec_id")).sortWithinPartitions(F.desc(length), "vec_id")
    pairs = _blocks(dealt, CANDIDATE_BLOCK).join(asked, F.col("longest") >= F.col("least_length"))
    pairs = pairs.select("ids", "data", "query_block", "query_ids", "query_data")

    def search(batches):
        best: dict[int, _Best] = {}
        for batch in batches:
            for ids, data, query_block, query_ids, query_data in batch.itertuples(index=False):
                if query_block not in best:
                    best[query_block] = _Best(np.array(query_ids), np.frombuffer(query_data).reshape(-1, size), rotation, k)
                best[query_block].add(np.array(ids), np.frombuffer(data).reshape(-1, size))
        for found in best.values():
            yield found.rows()

    found = pairs.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_least_length(queries: DataFrame, first: DataFrame, rotation: np.ndarray, k: int) -> DataFrame:
    """Blocks of queries (query_ids, query_data) with the length that other candidates need to matter.

    ``first`` is one block of candidates, or none if there are none at all.
    """

    def meet(batches):
        for batch in batches:
            for query_ids, query_data, ids, data in batch.itertuples(index=False):
                best = _Best(np.array(query_ids), np.frombuffer(query_data).reshape(len(query_ids), -1), rotation, k)
                best.add(np.array(ids), np.frombuffer(data).reshape(len(ids), -1))
                yield pd.DataFrame({"query_ids": [query_ids], "query_data": [query_data], "least_length": [best.least_length()]})

    pairs = queries.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data")).crossJoin(first.select("ids", "data"))
    return pairs.mapInPandas(meet, "query_ids array<bigint>, query_data binary, least_length double")


class _Best:
    """The best candidates so far for a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.rotation, self.k = ids, queries, rotation, k
        self.leading = max(1, int(LEADING * queries.shape[1]))
        self.rotated = queries @ rotation
        self.rest = np.linalg.norm(self.rotated[:, self.leading :], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.query, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        # Rounding is far below one half, and scores are whole numbers.
        open_ = np.flatnonzero(self.length * lengths.max() + 0.5 >= self.least)
        if not len(open_):
            return
        query, candidate = self.pairs_that_matter(open_, ids, vectors)
        score = np.concatenate(
            [
                np.einsum("ij,ij->i", self.queries[query[i : i + 65536]], vectors[candidate[i : i + 65536]])
                for i in range(0, len(query), 65536)
            ]
            or [np.zeros(0)]
        ).astype(np.int64)
        good = score >= self.least[query]
        query = np.concatenate([self.query, query[good]])
        found = np.concatenate([self.found, ids[candidate[good]]])
        score = np.concatenate([self.score, score[good]])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.found, self.score = (x[place < self.k] for x in (query, found, score))
        full = place == self.k - 1
        self.least[query[full]] = score[full]

    def pairs_that_matter(self, open_: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of queries, of those in ``open_``, and of candidates that may be among their ``k`` best."""
        rotated = vectors @ self.rotation
        rest = np.linalg.norm(rotated[:, self.leading :], axis=1)
        least = self.least[open_, None] - 0.5
        matters = self.rotated[open_, : self.leading] @ rotated[:, : self.leading].T + np.outer(self.rest[open_], rest) >= least
        if np.count_nonzero(matters) > MANY * matters.size:
            score = self.queries[open_] @ vectors.T
            score[self.ids[open_, None] == ids] = -np.inf
            if len(ids) >= self.k:
                least = np.maximum(least, np.partition(score, -self.k, axis=1)[:, [-self.k]] - 0.5)
            matters = score >= least
        query, candidate = np.nonzero(matters)
        query = open_[query]
        other = self.ids[query] != ids[candidate]
        return query[other], candidate[other]

    def least_length(self) -> float:
        """Shorter candidates can't reach any query's k-th best score so far; 0 if all may."""
        # One less than the score leaves room for rounding. A query of length 0 scores 0 with all.
        return max(0.0, float(((self.least - 1) / np.maximum(self.length, 1e-9)).min()))

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.ids[self.query], "vec_id": self.found, "score": self.score})
