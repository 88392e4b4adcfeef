"""Exact ranked word search with sparse ball trees.

A document's score for an item is an inner product: term weights on one side,
saturated term counts on the other. Only terms of the items matter, so each
document shrinks to a sparse vector over them. Tasks arrange their documents in
balls within balls. No document of a ball scores higher than the ball's centre
by more than the length of the item's vector times the radius. With thousands of
terms most of that radius lies along terms that the item lacks, so each ball also
knows how far it reaches along every single term, and the lower bound counts.
Balls are opened best first, and once the best one left can't reach the k-th
score found so far, all the others are out. Bounds are rounded up and documents
are scored in whole numbers, so the ranking is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.llm.common import bound_batches
from ridestats.session import materialize

#: Bytes of item texts that are searched for in one pass over the documents.
ITEM_BYTES = 128 << 10

#: Documents in a tree, and in a ball that isn't divided further.
TREE, LEAF = 8192, 64

#: Saturation of repeated terms, and per cent of it that depend on the document's length; scores are scaled by SCALE.
SATURATION, LENGTH_PERCENT, SCALE = 8, 90, 1_000_000_000

#: Bytes of a long text that are split into terms at a time.
PORTION = 1 << 20

#: Relative error allowed for in radii and bounds, far above that of double arithmetic.
SAFE = 1e-9

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_portions(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time: runs of ASCII letters, digits and all other characters beyond ASCII.

    Only A-Z are lower-cased. A null text has none.
    """
    data = (text or "").encode().translate(_LOWER)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PORTION)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of the ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def lexical_search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns item_id,
    rank (from 1), doc_id and score; equal scores rank by smaller doc_id. Null
    and empty texts have no terms and find nothing. Documents without an id
    count in the term statistics but aren't returned; rows that share a doc_id
    are ranked each. The texts of rows that share an item_id are one item.

    Items are searched for ITEM_BYTES at a time, so what is broadcast has a
    fixed size; more items take more passes over the documents.
    """
    bound_batches(docs.sparkSession)
    items = items.select("item_id", "text").filter(F.length("text") > 0)
    passes = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / ITEM_BYTES)
    found = None
    for number in range(passes):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        part = _search(docs, [(row["item_id"], row["text"]) for row in some.collect()], k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """The best documents of each task for ``items``."""
    terms_of = defaultdict(set)
    for item, text in items:
        terms_of[item].update(*term_portions(text))
    number = {term: n for n, term in enumerate(sorted(set().union(*terms_of.values())))}
    counted = materialize(_count_terms(docs, number))

    sums = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, words = sums[0], sums[1] or 1
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.array([term_weight(documents, 0)] * len(number), np.int64)
    for row in holders:
        weight[row["term"]] = term_weight(documents, row["count"])
    queries = [(item, np.array(sorted(number[t] for t in terms), np.int64)) for item, terms in terms_of.items() if terms]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        for ids, rows in _trees(batches, documents, words):
            tree = BallTree(rows, weight)
            for (_, terms), found in zip(queries, best, strict=True):
                tree.search(terms, ids, found)
        for (item, _), found in zip(queries, best, strict=True):
            columns = [np.full(len(found.ids), item), found.ids, found.scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    vectors = counted.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return vectors.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms, with repeats), and the numbered terms that a document holds with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = [], [], []
            for text in batch["text"]:
                total, held = 0, Counter()
                for portion in term_portions(text.as_py()):
                    total += len(portion)
                    held.update(number[t] for t in portion if t in number)
                n.append(total)
                terms.append(list(held))
                counts.append(list(held.values()))
            lists = pa.list_(pa.int32())
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(terms, lists), pa.array(counts, lists)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


@dataclass
class SparseRows:
    """Row i has ``values[starts[i]:starts[i + 1]]`` in the columns ``terms`` there; no row is empty."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return SparseRows(starts, self.terms[at], self.values[at])

    def dot(self, column: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector."""
        return np.add.reduceat(self.values * column[self.terms], self.starts[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width)
        span = slice(self.starts[row], self.starts[row + 1])
        out[self.terms[span]] = self.values[span]
        return out


def _trees(batches: Iterator[pa.RecordBatch], documents: int, words: int) -> Iterator[tuple[np.ndarray, SparseRows]]:
    """Ids and saturated term counts of up to TREE documents at a time."""
    held, rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), TREE):
            held.append(batch.slice(start, TREE))
            rows += len(held[-1])
            if rows >= TREE:
                yield _vectors(pa.Table.from_batches(held), documents, words)
                held, rows = [], 0
    if rows:
        yield _vectors(pa.Table.from_batches(held), documents, words)


def _vectors(table: pa.Table, documents: int, words: int) -> tuple[np.ndarray, SparseRows]:
    terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
    starts = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
    spread = 100 - LENGTH_PERCENT + LENGTH_PERCENT * table["n"].to_numpy() * documents // words
    often = counts.flatten().to_numpy().astype(np.int64)
    values = SCALE * often // (1000 * often + SATURATION * np.repeat(spread, np.diff(starts)))
    return table["doc_id"].to_numpy(), SparseRows(starts, terms.flatten().to_numpy(), values)


class _Best:
    """The ``k`` best documents of an item so far."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = self.scores[-1]


class BallTree:
    """Balls of sparse rows, each divided into two down to LEAF rows.

    Values are multiplied by the root of their term's weight, which leaves the
    same root on the item's side: so neither side is long for terms that hardly
    count on the other.
    """

    def __init__(self, rows: SparseRows, weight: np.ndarray):
        self.weight, self.root = weight, np.sqrt(weight)
        scaled = SparseRows(rows.starts, rows.terms, rows.values * self.root[rows.terms])
        squares = np.add.reduceat(scaled.values**2, scaled.starts[:-1])
        self.spans, self.children, self.radii, centres, reach = [], [], [], [], []
        order = np.arange(len(rows))
        waiting = [(0, len(rows), None)]
        while waiting:
            begin, end, parent = waiting.pop()
            if parent is not None:
                self.children[parent].append(len(self.spans))
            some = order[begin:end]
            ball = scaled.take(some)
            centre = np.bincount(ball.terms, ball.values, len(weight)) / len(some)
            length = centre @ centre
            away = squares[some] - 2 * ball.dot(centre) + length
            self.radii.append(math.sqrt(max(0.0, away.max()) + SAFE * (squares[some].max() + length)))
            centres.append(centre)
            reach.append(np.zeros(len(weight)))
            self.spans.append((begin, end))
            self.children.append([])
            if len(some) > LEAF:
                # Divided across the line from the row farthest out to the one farthest from that.
                pole = ball.dense(away.argmax(), len(weight))
                other = ball.dense((squares[some] - 2 * ball.dot(pole)).argmax(), len(weight))
                half = len(some) // 2
                order[begin:end] = some[np.argpartition(ball.dot(pole - other), half)]
                waiting += [(begin, begin + half, len(self.spans) - 1), (begin + half, end, len(self.spans) - 1)]
            else:
                np.maximum.at(reach[-1], ball.terms, ball.values)
        for node in range(len(reach) - 1, -1, -1):
            for child in self.children[node]:
                np.maximum(reach[node], reach[child], out=reach[node])
        self.order, self.rows, self.centres, self.reach = order, rows.take(order), np.array(centres), np.array(reach)

    def search(self, terms: np.ndarray, ids: np.ndarray, best: _Best) -> int:
        """Add the rows that belong among the ``best`` for an item with these terms; returns the number scored."""
        item = self.root[terms]
        ball = self.centres[:, terms] @ item + np.linalg.norm(item) * np.array(self.radii)
        bounds = np.minimum(ball, self.reach[:, terms] @ item) * (1 + SAFE) + 1
        weight = np.zeros(len(self.weight), np.int64)
        weight[terms] = self.weight[terms]
        waiting, scored = [(-bounds[0], 0)], 0
        while waiting and -waiting[0][0] >= best.least:
            bound, node = heapq.heappop(waiting)
            for child in self.children[node]:
                heapq.heappush(waiting, (max(bound, -bounds[child]), child))
            if not self.children[node]:
                begin, end = self.spans[node]
                first, last = self.rows.starts[begin], self.rows.starts[end]
                values = self.rows.values[first:last] * weight[self.rows.terms[first:last]]
                best.add(ids[self.order[begin:end]], np.add.reduceat(values, self.rows.starts[begin:end] - first))
                scored += end - begin
        return scored
