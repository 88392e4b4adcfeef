"""Jobs that run again on what the run before them wrote."""

from __future__ import annotations

import os

import support
from pyspark.sql import functions as F

from ridestats.plans import cache, nightly, typed


def test_second_cache_first_run_needs_no_feed(spark, data_root, scratch_dir):
    data_dir, kept = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "cache")
    sources, reports = [], []
    for run in ("first", "second"):
        out = os.path.join(scratch_dir, run)
        reports.append(support.spark_rows(cache.usage_report_cache_first(spark, data_dir, out, kept)))
        status = spark.read.parquet(os.path.join(out, "status"))
        by_source = status.select(F.explode(F.array("reservations_source", "financials_source")).alias("s"))
        sources.append({r["s"]: r["count"] for r in by_source.groupBy("s").count().collect()})
    assert sources[0]["feed"] > 0 and "feed" not in sources[1]
    assert sources[1]["cache"] == sources[0]["cache"] + sources[0]["feed"]
    assert reports[0] == reports[1] and reports[0]


def test_refreshed_tables_are_the_next_nights_input(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    nights = [os.path.join(scratch_dir, n) for n in ("monday", "tuesday")]
    first = support.spark_rows(nightly.usage_report_after_refresh(spark, data_dir, nights[0]))
    second = support.spark_rows(nightly.usage_report_after_refresh(spark, nights[0], nights[1], pages_dir=data_dir))
    assert first == second == support.spark_rows(typed.usage_report(spark, nights[1]))
