"""Decoded inputs that several results of a job share."""

from __future__ import annotations

import datetime as dt

import pytest

from ridestats import schemas as S
from ridestats.operators import feeds as FD
from ridestats.plans.inputs import decoded_cache, landed_from
from ridestats.sources.tables import table_path, write_table


@pytest.mark.parametrize(("load", "items"), [(FD.load_invoice_feeds, "invoice_items"), (FD.load_reservation_feeds, "reservation_items")])
def test_a_loader_reads_the_items_of_its_own_feed(spark, load, items):
    # An empty feed of each kind, made up for the test.
    at = dt.datetime(2026, 11, 1, tzinfo=dt.UTC)
    pages = [(1, "reservations", 1, 200, "[]", at), (1, "invoices", 0, 200, "{}", at), (1, "vouchers", 0, 200, "{}", at)]
    src = landed_from(spark.createDataFrame(pages, S.API_PAGES))
    plan = load(src.checks, src.summary)._jdf.queryExecution().executedPlan().toString()
    others = {"user_doc", "reservation_items", "invoice_items", "voucher_edges"} - {items}
    assert items in plan and not any(other in plan for other in others)


def test_documents_in_one_file_are_decoded_by_several_tasks(spark, scratch_dir):
    at = dt.datetime(2026, 11, 1, tzinfo=dt.UTC)
    documents = spark.createDataFrame([(user, "reservations.json", "[]", at) for user in range(50)], S.CACHE_FILES)
    write_table(documents.coalesce(1), table_path(scratch_dir, "cache_files"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # so few documents would be merged into one task
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        decoded = decoded_cache(spark, scratch_dir)
    finally:
        spark.conf.set(merging, before)
    assert len(decoded.inputFiles()) > 1 and decoded.count() == 50
