"""The store of decoded pages: equal results, and no body parsed twice."""

from __future__ import annotations

import os

import support
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.operators import pages as P
from ridestats.sources.page_store import PageStore
from ridestats.sources.tables import read_table


def stored(spark, root: str) -> int:
    """Rows written to the store, repeats included."""
    return spark.read.parquet(root).count()


def plain(checks):
    return support.spark_rows(checks.select(*[F.to_json(F.struct(c)) if c in P.ITEM_COLUMNS else F.col(c) for c in checks.columns]))


def test_later_runs_parse_new_bodies_only(spark, data_root, scratch_dir, monkeypatch):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "api_pages")
    root = os.path.join(scratch_dir, "store")
    early = pages.filter(F.xxhash64("user_id") % 2 == 0)
    PageStore(spark, root).check_pages(early)
    before = stored(spark, root)

    store, parsed = PageStore(spark, root), []
    decode = P.decode_bodies

    def counted(rows, *keep):
        parsed.append(rows.count())
        return decode(rows, *keep)

    monkeypatch.setattr(P, "decode_bodies", counted)
    found = store.check_pages(pages)
    assert parsed == [stored(spark, root) - before] and 0 < parsed[0] < pages.count()
    store.check_pages(pages)
    assert parsed[1:] == [0]
    monkeypatch.undo()
    want = P.check_pages(pages)
    assert found.columns == want.columns
    assert plain(found) == plain(want)


def test_odd_bodies_and_repeated_entries(spark, scratch_dir):
    # Responses made up for the test.
    rows = [(u, "reservations", c, 200, b, None) for u, c, b in [(1, 1, None), (1, 2, "[]"), (2, 1, "[]"), (3, 1, "{"), (4, 1, "")]]
    pages = spark.createDataFrame(rows, S.API_PAGES)
    store = PageStore(spark, os.path.join(scratch_dir, "store"))
    usage = {(r["decodes"], r["n_items"], r["pages"]) for r in store.body_usage(pages).collect()}
    assert (True, 0, 2) in usage and sum(n for _, _, n in usage) >= 3
    # Two runs at once may both add a body; it still counts once.
    spark.read.parquet(store.root).withColumn("feed", F.lit("reservations")).write.mode("append").partitionBy("feed").parquet(store.root)
    assert plain(store.check_pages(pages)) == plain(P.check_pages(pages))
    assert store.check_pages(pages.limit(0)).count() == 0
