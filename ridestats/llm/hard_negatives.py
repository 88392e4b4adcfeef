"""Hard negatives for contrastive training, by score slots.

An anchor's positives are its best matches with the same label. A hard negative
of a positive has another label and a score from a given share of the
positive's score up to that score itself. These windows overlap, so none is
searched alone: the positives' scores, their upper limits, cut the scores of an
anchor into disjoint slots. Each task keeps the best negatives of every slot,
the tasks' results are merged slot by slot, and each window takes the best
entries of its own slot and of those below it.

Vectors meet in packed blocks. The state of a task is a fixed number of rows
for each anchor in it, and so is what it sends on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.llm.common import bound_batches
from ridestats.session import materialize

#: Vectors in a block, anchors in a block, and blocks of anchors that a task takes.
BLOCK, ANCHOR_BLOCK, BLOCKS_PER_TASK = 2048, 512, 8

#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53

#: Stands for no score; lower than all of them.
NONE = -(2**63) + 1

_BLOCKS = "ids array<bigint>, labels array<bigint>, data binary, limits binary"
_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """The best negatives of each anchor and positive.

    ``vectors`` has vec_id, label and vector, whole numbers as doubles; rows
    with a null in any of them are left out, and a shorter vector counts as
    filled up with zeros. ``anchors`` is true for the rows to mine for. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; equal scores rank by smaller vec_id. A positive without a
    negative in its window gives no row. Rows that share a vec_id are all
    candidates, but never for an anchor of that id, and one of them is the
    anchor. Scores must fit 64 bits.
    """
    bound_batches(vectors.sparkSession)
    usable = vectors.dropna(subset=["vec_id", "label", "vector"]).select("vec_id", F.col("label").cast("long").alias("label"), "vector")
    candidates = materialize(_blocks(usable, BLOCK))
    anchor = F.max(F.struct("label", "vector")).alias("anchor")
    chosen = materialize(usable.filter(anchors).groupBy("vec_id").agg(anchor).select("vec_id", "anchor.*"))
    # A task takes one partition of either side, so many small ones would make very many tasks.
    parts = max(1, math.ceil(chosen.count() / (ANCHOR_BLOCK * BLOCKS_PER_TASK)))

    same = _best(candidates, _blocks(chosen.coalesce(parts), ANCHOR_BLOCK), positives, same_label=True)
    ranked = _ranked(same, ["anchor_id"], positives)
    positive = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), F.col("vec_id").alias("id"))))
    found = materialize(ranked.groupBy("anchor_id").agg(positive.alias("positives")))

    limits = found.select(F.col("anchor_id").alias("vec_id"), F.transform("positives", lambda p: -p["down"]).alias("limits"))
    different = _best(candidates, _blocks(chosen.join(limits, "vec_id").coalesce(parts), ANCHOR_BLOCK), negatives, same_label=False)
    slots = _ranked(different, ["anchor_id", "slot"], negatives)
    # Slots hold ever lower scores, so an anchor's entries by falling score are its slots one after the other.
    entry = F.struct((-F.col("score")).alias("down"), F.col("vec_id").alias("id"), "slot")
    by_anchor = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))

    pairs = found.join(by_anchor, "anchor_id").select("anchor_id", F.explode("positives").alias("p"), "entries")
    window = F.slice(F.filter("entries", lambda e: e["down"] >= F.col("p.down")), 1, negatives)
    pairs = pairs.select("anchor_id", "p", F.posexplode(window).alias("place", "n"))
    hard = 100 * F.col("n.down").cast("decimal(38,0)") <= least_percent * F.col("p.down").cast("decimal(38,0)")
    return pairs.filter(hard).select(
        "anchor_id",
        F.col("p.id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("n.id").alias("negative_id"),
        (-F.col("p.down")).alias("positive_score"),
        (-F.col("n.down")).alias("negative_score"),
    )


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).drop("place")


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` vectors of a partition packed together, with their limits where they have any."""
    limited = "limits" in vectors.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                some = batch.slice(start, rows)
                packed = {
                    "ids": pa.array([some["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "labels": pa.array([some["label"].to_pylist()], pa.list_(pa.int64())),
                    "data": pa.array([_matrix(some["vector"], 0.0).tobytes()], pa.binary()),
                    "limits": pa.array([_matrix(some["limits"], NONE).tobytes() if limited else None], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(packed)

    return vectors.mapInArrow(pack, _BLOCKS)


def _matrix(lists: pa.ListArray, fill: float | int) -> np.ndarray:
    """The lists as rows of numbers, filled up to the longest."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), sizes.max(initial=0)), fill)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; the shorter rows count as filled up with zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0)) < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each task, the ``k`` best candidates of every anchor and slot with the same or another label.

    Slot i ends at the anchor's limit i and begins above the next one. An
    anchor without limits has the single slot 0, and scores above the first
    limit have none.
    """
    pairs = candidates.select("ids", "labels", "data").crossJoin(
        anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "data", "limits")])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Slots] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = np.array(row["anchor_ids"]).tobytes() + row["anchor_data"]
                if key not in best:
                    best[key] = _Slots(row, k, same_label)
                best[key].add(row)
        for slots in best.values():
            yield slots.rows()

    return pairs.mapInArrow(search, _FOUND)


class _Slots:
    """The best candidates so far for every slot of a block of anchors."""

    def __init__(self, row: dict, k: int, same_label: bool):
        self.ids, self.labels = np.array(row["anchor_ids"]), np.array(row["anchor_labels"])
        self.vectors = np.frombuffer(row["anchor_data"]).reshape(len(self.ids), -1)
        limits = row["anchor_limits"]
        self.limits = np.full((len(self.ids), 1), -NONE) if limits is None else np.frombuffer(limits, np.int64).reshape(len(self.ids), -1)
        self.k, self.same_label = k, same_label
        # The k-th best score of each anchor and slot: what is below it can't enter.
        self.least = np.full(self.limits.shape, NONE)
        self.place, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, row: dict) -> None:
        ids = np.array(row["ids"])
        score = inner_products(self.vectors, np.frombuffer(row["data"]).reshape(len(ids), -1))
        fits = (self.labels[:, None] == np.array(row["labels"])) == self.same_label
        fits &= self.ids[:, None] != ids
        slot = np.full(score.shape, -1)
        for limit in self.limits.T:
            slot += score <= limit[:, None]
        fits &= slot >= 0
        fits &= score >= np.take_along_axis(self.least, np.maximum(slot, 0), 1)
        anchor, candidate = np.nonzero(fits)
        slots = self.limits.shape[1]
        place = np.concatenate([self.place, anchor * slots + slot[anchor, candidate]])
        found = np.concatenate([self.found, ids[candidate]])
        score = np.concatenate([self.score, score[anchor, candidate]])
        order = np.lexsort((found, -score, place))
        place, found, score = place[order], found[order], score[order]
        nth = np.arange(len(place)) - np.searchsorted(place, place)
        self.place, self.found, self.score = (x[nth < self.k] for x in (place, found, score))
        full = nth == self.k - 1
        self.least.flat[place[full]] = score[full]

    def rows(self) -> pa.RecordBatch:
        slots = self.limits.shape[1]
        columns = [self.ids[self.place // slots], (self.place % slots).astype(np.int32), self.found, self.score]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "vec_id", "score"])
