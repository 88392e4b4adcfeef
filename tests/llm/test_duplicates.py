"""The Jaccard join and line removal against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ridestats.llm.jaccard_join import drop_near_duplicates, near_duplicates, overlap_needed, small_boundary, subset_count
from ridestats.llm.line_dedup import LineRuns, dedup_lines
from ridestats.llm.shingles import shingle_sets

from corpus_texts import prose

DOCS = "doc_id bigint, text string"


def edited(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def groups_by_hand(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_equal_brute_force(spark):
    passage = prose(99, 30)
    texts = [prose(n, 6 + n % 9) for n in range(12)] + [prose(n, 100 + n) for n in range(12)]
    texts += [edited(t, e, k) for k, t in enumerate(texts) for e in (1, 3)]
    texts += [passage + " " + prose(500 + n, 60) for n in range(15)] + [t + " tail" for t in texts[:12]] + texts[:5]
    texts += [edited(prose(7, 200), 4, n) for n in range(30)] + [" ", "one two", "ONE two"]
    docs = dict(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(list(docs.items()), DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_hand(docs)
    assert len({r["component_id"] for r in found}) < len(docs)


def test_subset_sizes_and_boundary():
    for a in range(1, 60):
        for b in range(1, 60):
            need = next(o for o in range(200) if 100 * o >= 80 * (a + b - o))
            assert overlap_needed(a, b) == need
    assert subset_count(1) == 1
    assert small_boundary({}) == 0 and 3 <= small_boundary(dict.fromkeys(range(1, 13), 100)) < 12


def test_shingles_ignore_how_texts_are_batched(odd_texts):
    together = list(shingle_sets(odd_texts))
    assert all((a == next(shingle_sets([t]))).all() for a, t in zip(together, odd_texts, strict=True))


def test_odd_documents_have_groups(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r["component_id"] is None for r in rows if r["doc_id"] is None)
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.filter("doc_id = 7").count() == 0
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_one_row_stays_of_repeated_ids(spark):
    texts = {n: prose(n, 60) for n in range(1, 5)}
    rows = [(1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[1]), (3, texts[3]), (4, "b"), (4, "a"), (5, None), (5, None)]
    docs = spark.createDataFrame([*rows, (None, "a"), (None, "a")], DOCS)
    kept = sorted(((r["doc_id"] or 0, r["text"]) for r in drop_near_duplicates(docs).collect()), key=str)
    assert kept == [(0, "a"), (0, "a"), (1, texts[1]), (3, texts[3]), (4, "a"), (5, None)]


def lines_by_hand(texts: dict[int, str]) -> dict[int, str]:
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= 40 else None

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = {k for k, v in holders.items() if k and len(v) >= 5}
    return {i: "\n".join(x for x in t.split("\n") if key(x) not in gone or max(holders[key(x)]) == i) for i, t in texts.items()}


def test_lines_equal_brute_force(spark):
    shared = [prose(n, 14) for n in range(4)]
    rng = random.Random(5)
    texts = {i: "\n".join([prose(100 + i, 12), "short", *rng.sample([*shared, f" {shared[0].upper()}\t"], 2)]) for i in range(25)}
    cleaned = dedup_lines(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    # É is not an ASCII letter, so upper-case copies differ where a line has one.
    assert {r["doc_id"]: r["text"] for r in cleaned} == lines_by_hand(texts)
    assert sum(r["n_dropped"] for r in cleaned) > 0


def test_runs_merge_by_level(spark, scratch_dir):
    line = prose(3, 20)
    runs = LineRuns(spark, scratch_dir)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, line)], DOCS))
    assert [len(level) for level in runs.levels] == [1, 1]
    again = LineRuns(spark, scratch_dir, runs.levels)
    assert [(r["documents"], r["last_doc"]) for r in again.repeated().collect()] == [(5, 4)]


def test_odd_documents_keep_their_columns(odd_documents):
    cleaned = dedup_lines(odd_documents)
    assert cleaned.columns == [*odd_documents.columns, "n_lines", "n_dropped"]
    assert cleaned.filter(F.col("text").isNull()).count() == 1 and cleaned.count() == odd_documents.count()
    assert dedup_lines(odd_documents.limit(0)).count() == 0
