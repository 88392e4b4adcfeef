"""Near-duplicate documents by a size-aware join on word shingles.

Two documents link when at least 80 of 100 shingles of either are in both.
How a link is found depends on the size of the sets:

* Small sets list all their subsets of the size that a link with a partner of
  a given size needs. Two sets with an equal subset are linked, so no further
  comparison is needed, but the number of subsets explodes with the size.
* Large sets are found through inverted lists of shingles. A set may lack a
  fifth of its partner's shingles at most, so it is enough to scan the lists
  of its rarest fifth; candidates are then compared exactly.

The boundary is the size at which listing subsets gets dearer than scanning.

What keeps the lists short: equal sets are one set; a set of which over a
fifth occurs nowhere else has no partner and leaves before lists are built;
and rare shingles come first, so passages that many documents share are
scanned only where little else is left. Candidates are compared in blocks of
sets, so a large group of near copies gives block pairs, not pairs of rows.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.llm.common import bound_batches, id_filter
from ridestats.llm.components import connected_components
from ridestats.llm.shingles import mix, shingle_sets
from ridestats.session import materialize

#: Sets above this size are never treated as small, whatever the costs.
MOST_SMALL = 12

#: Sets of a block.
BLOCK = 256


def overlap_needed(a: int, b: int) -> int:
    """Common shingles that sets of ``a`` and ``b`` shingles need to be linked: 0.8 of their union."""
    return -(-4 * (a + b) // 9)


def partner_sizes(n: int) -> range:
    """Sizes that a partner of a set of ``n`` shingles can have."""
    return range(-(-4 * n // 5), 5 * n // 4 + 1)


def subset_count(n: int) -> int:
    """Subsets that a small set of ``n`` shingles lists."""
    return sum(comb(n, overlap_needed(n, b)) for b in partner_sizes(n) if overlap_needed(n, b) <= n)


def small_boundary(sizes: dict[int, int]) -> int:
    """The largest size that counts as small, given the number of sets of each size up to MOST_SMALL.

    Listing costs a row for each subset. Scanning costs a row for each
    shingle twice, once to count it and once to list it.
    """

    def cost(boundary: int) -> int:
        return sum(count * (subset_count(n) if n <= boundary else 2 * n) for n, count in sizes.items())

    return min(range(MOST_SMALL + 1), key=lambda b: (cost(b), b))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _set_hash(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(mix(mix(shingles + np.uint64(1)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_summaries(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash and, for sets of up to MOST_SMALL, the shingles."""

    def summarize(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            rows = [(len(s), _set_hash(s), s.view(np.int64).tolist() if len(s) <= MOST_SMALL else None) for s in shingle_sets(texts)]
            n, hashes, small = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(hashes, pa.int64()), pa.array(small, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "small"],
            )

    schema = "doc_id bigint, n_shingles bigint, set_hash bigint, small array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(summarize, schema)


def small_links(sets: DataFrame, boundary: int) -> DataFrame:
    """Links (a, b) between sets (id, small) of up to ``boundary`` shingles, by equal subsets.

    A subset stands for a pair of sizes. Of the sets that list it, those of
    the smaller size are linked with each other and with all others, so one
    of them stands for all: the result is a star for each subset, not all pairs.
    """

    @F.pandas_udf("array<struct<key:bigint,low:boolean>>")
    def subsets(values: pd.Series) -> pd.Series:
        rows = []
        for shingles in values:
            n, found = len(shingles), {}
            for b in partner_sizes(n):
                need = overlap_needed(n, b)
                for subset in combinations(sorted(map(int, shingles)), need) if b <= boundary and need <= n else ():
                    key = hash((min(n, b), max(n, b), subset))
                    found[key] = found.get(key, False) or n <= b
            rows.append([{"key": k, "low": v} for k, v in found.items()])
        return pd.Series(rows)

    listed = sets.filter(F.col("n").between(1, boundary)).select("id", F.explode(subsets("small")).alias("s"))
    listed = listed.select("id", "s.*")
    stars = listed.groupBy("key").agg(F.min(F.when(F.col("low"), F.col("id"))).alias("a"), F.count("*").alias("members"))
    return listed.join(stars.filter("members > 1 and a is not null"), "key").filter("id != a").select("a", F.col("id").alias("b")).distinct()


def _without_partner(docs: DataFrame) -> DataFrame:
    """set_hash and unique: how many of a set's first shingles occur in no other set.

    The first shingles by hash, three tenths of a set, decide: linked sets
    have most of these in common as well.
    """

    def first_shingles(batches):
        for batch in batches:
            hashes, owners, seen = [], [], set()
            for shingles in shingle_sets(batch.column(0).to_pylist()):
                own = _set_hash(shingles)
                if own not in seen:
                    seen.add(own)
                    hashes.append(shingles[: _first(len(shingles))])
                    owners.append(np.full(len(hashes[-1]), own, np.int64))
            if hashes:
                columns = [_signed(np.concatenate(hashes)), pa.array(np.concatenate(owners))]
                yield pa.RecordBatch.from_arrays(columns, names=["shingle", "set_hash"])

    entries = docs.select("text").mapInArrow(first_shingles, "shingle bigint, set_hash bigint")
    holders = entries.groupBy("shingle").agg(F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("other"))
    return holders.filter("set_hash = other").groupBy("set_hash").agg(F.count("*").alias("unique"))


def _first(n: int) -> int:
    return n // 5 + 1 + n // 10


def _candidate_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """id, n and shingles (packed) of the sets that can have a partner by their first shingles."""
    lacking = F.expr("n div 5 + n div 10 - ceil(0.8 * n) div 10")
    chosen = sets.join(_without_partner(docs), "set_hash", "left").filter(F.coalesce("unique", F.lit(0)) <= lacking)

    def whole_sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(1).to_pylist()))
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()), packed], names=["id", "n", "shingles"]
            )

    chosen = materialize(chosen.select("id"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").filter(id_filter(chosen)("id"))
    texts = texts.join(chosen, "id", "left_semi")
    return materialize(texts.mapInArrow(whole_sets, "id bigint, n bigint, shingles binary"))


def _inverted_lists(candidates: DataFrame) -> DataFrame:
    """shingle and id for the rarest fifth of each set, without sets that have too many shingles of their own.

    Shingles are numbered by how many sets hold them, then by 48 bits of
    their hash, so one number is both the key of a list and its rank.
    """

    def entries(batches):
        for batch in batches:
            sizes = batch.column(1).to_numpy(zero_copy_only=False)
            shingles = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(ids)], names=["shingle", "id"])

    rows = candidates.mapInArrow(entries, "shingle bigint, id bigint")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    ranked = F.shiftleft(F.least("sets", F.lit(32767)), 48) + F.shiftrightunsigned("shingle", 16)
    by_set = rows.join(shared, "shingle").groupBy("id").agg(F.collect_list(ranked).alias("shared"))
    scanned = F.col("n") - F.size("shared")
    listed = by_set.join(candidates.select("id", "n"), "id").filter(scanned <= F.expr("n div 5"))
    rarest = F.slice(F.sort_array("shared"), F.lit(1), (F.expr("n div 5") + 1 - scanned).cast("int"))
    return listed.select("id", F.explode(rarest).alias("shingle"))


def large_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between ``sets`` (id, n, set_hash) that keep all linked sets connected, by inverted lists."""
    candidates = _candidate_sets(docs, sets)
    lists = materialize(_inverted_lists(candidates))

    # Similar sets mostly have the same least shingle, so blocks by it keep groups together.
    members = materialize(lists.groupBy("id").agg(F.min(F.xxhash64("shingle")).alias("place")))
    blocks = max(1, members.count() // BLOCK)
    members = members.withColumn("range", F.pmod("place", F.lit(blocks)))
    crowded = members.groupBy("range").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    block = F.struct("range", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
    placed = members.join(crowded, "range").select("id", F.xxhash64(block).alias("block"))

    entries = lists.join(placed, "id")
    in_blocks = entries.select("shingle", F.col("block").alias("other")).distinct()
    wanted = entries.join(in_blocks, "shingle").select(
        "id", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    tasks = wanted.distinct().join(candidates, "id")

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links(batch["id"].tolist(), batch["shingles"].tolist()), columns=["a", "b"])

    return tasks.groupBy("first", "second").applyInPandas(compare, "a bigint, b bigint")


def _links(ids: list[int], packed: list[bytes]) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a few hundred; pairs already connected are not compared."""
    sets = [np.frombuffer(p, np.uint64) for p in packed]
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    group, links = list(range(len(ids))), []
    members = [[i] for i in group]
    shingles = np.concatenate(sets)
    distinct, codes = np.unique(shingles, return_inverse=True)
    held = np.zeros(len(distinct), bool)
    codes = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
    for at, i in enumerate(order):
        held[codes[i]] = True
        for j in reversed(order[:at]):
            if 5 * len(sets[j]) < 4 * len(sets[i]):
                break
            if group[i] != group[j] and np.count_nonzero(held[codes[j]]) >= overlap_needed(len(sets[i]), len(sets[j])):
                links.append((ids[i], ids[j]))
                small, large = sorted((group[i], group[j]), key=lambda g: len(members[g]))
                for k in members[small]:
                    group[k] = large
                members[large] += members[small]
        held[codes[i]] = False
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, the document's
    own included. Texts without words, null texts among them, have no
    shingles and link with nothing. Rows with a null id link with nothing and
    have a null component. Rows that share an id share a component.
    """
    bound_batches(docs.sparkSession)
    summaries = materialize(shingle_summaries(docs))
    sets = summaries.filter("n_shingles > 0 and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("small").alias("small")
    )
    sets = materialize(sets)
    sizes = {row["n"]: row["count"] for row in sets.filter(F.col("n") <= MOST_SMALL).groupBy("n").count().collect()}
    boundary = small_boundary(sizes)
    # Small sets are scanned too if a large one can be their partner.
    scanned = sets.filter(F.floor(F.col("n") * 5 / 4) > boundary).select("id", "n", "set_hash")
    links = small_links(sets, boundary).union(large_links(docs, scanned))
    # Texts that share an id are one document.
    same_id = summaries.join(sets.select("set_hash", "id"), "set_hash").filter("doc_id != id")
    repeated = same_id.join(same_id.groupBy("doc_id").agg(F.countDistinct("id").alias("texts")).filter("texts > 1"), "doc_id")
    components = connected_components(links.union(repeated.select("id", "doc_id")))
    return (
        summaries.join(sets.select("set_hash", "id"), "set_hash", "left")
        .join(components, "id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id"),
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    If that id is on several rows, the one with the first text stays. Rows
    with a null id all stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text")).filter("doc_id is not null")
    ids = groups.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("dropped"), F.count("*").alias("copies")
    )
    ids = materialize(ids.filter("dropped or copies > 1"))
    dropped = ids.filter("dropped").select("id")
    perhaps = id_filter(ids)(F.col("doc_id").cast("bigint"))
    rest = docs.filter(perhaps).join(dropped, F.col("doc_id") == dropped["id"], "left_anti")
    first = rest.groupBy("doc_id").agg(F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("first"))
    return docs.filter(~perhaps).union(first.select("first.*"))
