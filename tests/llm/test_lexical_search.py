"""Ranked word search against brute force. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from ridestats.llm import lexical_search as L
from ridestats.llm.queries import benchmark_matches

from corpus_texts import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_by_hand(text: str | None) -> Counter:
    return Counter("".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or ""))


def best_by_hand(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(i, terms_by_hand(text)) for i, text in docs]
    total, words = sum(1 for _, t in held if t), sum(t.total() for _, t in held)
    holders = Counter(t for _, terms in held for t in terms)
    wanted, out = defaultdict(set), set()
    for item, text in items:
        wanted[item] |= set(terms_by_hand(text))
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) for t in terms}
        scores = []
        for i, own in held:
            m = 100 - 90 + 90 * own.total() * total // max(1, words)
            score = sum(w * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t, w in weight.items() if own[t])
            if score and i is not None:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return out


def test_ranking_equals_brute_force(spark, scratch_dir, monkeypatch, odd_texts):
    monkeypatch.setattr(L, "ITEM_BYTES", 2000)
    monkeypatch.setattr(L, "PORTION", 300)
    rng, common = random.Random(3), prose(0, 40).split()
    texts = [" ".join(rng.choices(common, k=rng.randint(1, 60))) + " " + prose(n, rng.randint(0, 40)) for n in range(900)]
    texts += texts[:30] + ["İstanbul_naïve-CAFÉ\x7fcafé 12a", *odd_texts]
    docs = [*enumerate(texts), (None, texts[3])]
    items = [(n, prose(n, 12) + " " + " ".join(common[n : n + 4]).upper()) for n in range(40)]
    items += [(50, None), (51, "?! "), (52, "naïve café"), (53, "unheardof"), (3, prose(77, 5)), (54, common[0])]
    spark.createDataFrame([(*d, "own") for d in docs], "doc_id bigint, text string, score string").repartition(3).write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = [tuple(r) for r in benchmark_matches(spark, scratch_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == best_by_hand(docs, items, 10)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert L.lexical_search(docs.limit(0), items, 5).count() == L.lexical_search(docs, items.limit(0), 5).count() == 0


def test_balls_leave_most_documents_unread():
    random_ = np.random.default_rng(6)
    groups = [random_.choice(400, 12, replace=False) for _ in range(40)]
    terms = [np.unique(np.concatenate([groups[n % 40], random_.integers(0, 10, 3)])) for n in range(4000)]
    values = random_.integers(1, 10**6, sum(map(len, terms)))
    rows = L.SparseRows(np.concatenate([[0], np.cumsum([len(t) for t in terms])]), np.concatenate(terms), values)
    weight = random_.integers(1, 9000, 400)
    tree, best = L.BallTree(rows, weight), L._Best(5)
    scored = tree.search(np.sort(groups[7]), np.arange(4000), best)
    wanted = np.zeros(400, np.int64)
    wanted[groups[7]] = weight[groups[7]]
    scores = rows.dot(wanted)
    assert best.ids.tolist() == np.lexsort((np.arange(4000), -scores))[:5].tolist() and best.scores[0] == scores.max()
    assert scored < 1600
