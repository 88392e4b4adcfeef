"""Shards, source mixing, vector search and the archive audit."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ridestats.llm import top_k as search
from ridestats.llm.mixing import mix_plan, mixed_documents, source_targets
from ridestats.llm.sharding import assign_shards, jump_hash
from ridestats.llm.top_k import _Best, _blocks, _with_least_length, scaled_vectors, top_k
from ridestats.llm.warc import audit, lay_out, resource_record
from ridestats.session import materialize

from corpus_texts import prose


def test_a_new_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    moved = before != after
    assert set(after[moved]) == {24} and abs(moved.mean() - 1 / 25) < 0.005
    assert np.bincount(before, minlength=24).min() > 0.9 * 50_000 / 24


def test_slots_have_no_gaps(spark, odd_documents):
    for docs in (spark.range(3000).withColumnRenamed("id", "doc_id"), odd_documents):
        slots = defaultdict(list)
        for row in assign_shards(docs, 5).collect():
            slots[row["shard"]].append(row["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(odd_documents.limit(0), 5).count() == 0


def targets_by_hand(sizes: list[int]) -> list[float]:
    weights = [n % 3 + 1 for n in range(len(sizes))]
    targets, full = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(3 * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        for i in range(len(sizes)):
            targets[i] = 3 * sizes[i] if i in full else left * weights[i] / sum(weights[j] for j in free)
        over = {i for i in free if targets[i] > 3 * sizes[i]}
        if not over:
            return targets
        full |= over


def test_targets_share_what_small_sources_leave(spark):
    for sizes in ([1000, 10, 5, 700, 1], [5, 5, 5], [100], [3, 900, 2, 40, 1, 60]):
        rows = spark.createDataFrame([(chr(65 + n), s) for n, s in enumerate(sizes)], "source string, source_size bigint")
        found = [r["target"] for r in source_targets(rows).orderBy("source").collect()]
        assert np.allclose(found, targets_by_hand(sizes))


def test_mix_meets_its_targets(spark, odd_documents):
    rows = [(n, f"src{n % 4}" if n % 4 else None, prose(n, 5 + n % 40)) for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    plan = mix_plan(docs).toPandas()
    assert plan.sort_values("doc_id").equals(mix_plan(docs).toPandas().sort_values("doc_id").set_index(plan.sort_values("doc_id").index))
    for _, group in plan.groupby("source", dropna=False):
        assert abs((group["copies"] * group["size"]).sum() - group["target"].iloc[0]) <= 45
    assert plan["copies"].max() <= 3
    assert mixed_documents(docs).count() == plan["copies"].sum()
    assert mixed_documents(odd_documents).columns == odd_documents.columns
    assert mix_plan(odd_documents).count() == odd_documents.count() and mix_plan(odd_documents.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(2)
    data = np.concatenate([random.normal(size=(400, 8)) * random.gamma(1, 1, (400, 1)), np.ones((30, 8))])
    rows = [(n, v.tolist()) for n, v in enumerate(data)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8)]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = defaultdict(list)
    for row in top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    whole = np.floor(256 * data.astype(np.float32).astype(float)).astype(int)
    for query in range(0, 430, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(430), -scores)) if i != query][:5]
        assert found[query] == [(i, scores[i]) for i in best]
    assert len(found) == 43 and top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_most_short_candidates_are_out_before_they_meet_queries(spark):
    random = np.random.default_rng(3)
    data = random.normal(size=(2000, 8)) * np.where(np.arange(2000) < 200, 1000, 10)[:, None]
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id bigint, vector array<double>")
    first, queries = vectors.filter("vec_id < 200").coalesce(1), vectors.filter("vec_id % 20 = 0").coalesce(1)
    least = _with_least_length(_blocks(queries, 50), _blocks(first, 200), np.eye(8), 5).collect()
    assert len(least) == 2 and min(row["least_length"] for row in least) > np.linalg.norm(data[200:], axis=1).max()


def test_scattered_queries_are_gathered_before_they_meet_candidates(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(search, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    vectors = spark.createDataFrame([(n, [float(n), 1.0]) for n in range(60)], "vec_id bigint, vector array<double>").repartition(6)
    found = top_k(vectors.filter("vec_id % 5 = 0"), vectors, 3).filter("query_id = 55").orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == [59, 58, 57]
    assert [len(row["query_ids"]) for row in kept[0].collect()] == [12]


def test_blocks_of_queries_that_begin_with_equal_ids_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 1)
    queries, candidates = (
        spark.createDataFrame(rows, "vec_id bigint, vector array<double>").coalesce(1)
        for rows in ([(5, [1.0, 0.0]), (5, [0.0, 1.0])], [(1, [10.0, 0.0]), (2, [0.0, 9.0])])
    )
    assert [tuple(row) for row in top_k(queries, candidates, 2).orderBy("rank").collect()] == [(5, 1, 1, 10), (5, 2, 2, 9)]


def test_only_the_best_pairs_of_a_block_are_scored_one_by_one():
    data, ids = np.floor(256 * np.random.default_rng(4).normal(size=(1000, 16))), np.arange(1000)
    best = _Best(ids[:100], data[:100], np.eye(16), 5)
    query, candidate = best.pairs_that_matter(np.arange(100), ids, data)
    assert len(query) < 600 and not (query == candidate).any()
    best.add(ids, data)
    scores = data[:100] @ data.T
    np.fill_diagonal(scores, -np.inf)
    assert (best.found.reshape(100, 5) == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert (np.bincount(query) >= 5).all()


def test_fewer_candidates_than_asked_for_and_equal_ids_are_all_found():
    data, ids = np.array([[3.0, 4.0], [3.0, 4.0], [-1.0, 0.0], [5.0, 0.0]]), np.array([7, 7, 1, 2])
    best = _Best(np.array([1, 9]), np.array([[-1.0, 0.0], [0.0, 0.0]]), np.eye(2), 5)
    best.add(ids, data)
    assert best.rows().values.tolist() == [[1, 7, -3], [1, 7, -3], [1, 2, -5], [9, 1, 0], [9, 2, 0], [9, 7, 0], [9, 7, 0]]


def test_audit_finds_each_damaged_record(spark):
    body = F.concat(F.lit("page "), F.repeat(F.col("id").cast("string"), 300))
    record = resource_record(F.concat(F.lit("http://example.org/"), F.col("id")), "2026-01-01T00:00:00Z", "text/html", body)
    archive = lay_out(spark.range(900).select("id", record.alias("record")), "id", 200_000)
    damaged = F.when(F.col("id") == 7, F.lit(b"gone wrong")).otherwise(F.col("record"))
    copy = archive.filter("id != 70").withColumn("record", damaged)
    found = audit(archive, copy).join(archive, ["file", "offset"]).select("id", "status").collect()
    assert sorted(map(tuple, found)) == [(7, "changed"), (70, "missing")]
    assert [r["status"] for r in audit(copy, archive).orderBy("status").collect()] == ["added", "changed"]
    twice = archive.union(archive.filter("id = 7"))
    assert [r["status"] for r in audit(archive, twice).collect()] == ["changed"]
    assert audit(archive, archive).count() == 0 and audit(archive.limit(0), archive.limit(0)).count() == 0
