"""Jobs over landed API responses (``api_pages``).

The loading jobs validate every feed first, set the rows of incomplete
feeds aside in a quarantine table for refetching, write the typed table and
return it as written. Writes replace their target as one committed job, so
a rerun after a stop gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.operators import feeds as FD
from ridestats.operators import pages as P
from ridestats.plans.inputs import landed, landed_from
from ridestats.session import work_dir
from ridestats.sources.page_store import PageStore
from ridestats.sources.tables import read_table, write_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feed_status(landed(spark, data_dir, items=False).checks)


def feed_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feed_resume_points(landed(spark, data_dir, items=False).checks)


def feed_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a fetcher requests again to repair each incomplete feed."""
    return P.feed_refetch_plan(landed(spark, data_dir, items=False).checks)


def cut_at_first_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    src = landed(spark, data_dir, items=False)
    return P.cut_at_first_empty_page(src.pages, src.checks)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.classify_pages(landed(spark, data_dir, items=False).checks)


def latest_page_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_page_attempts(_pages(spark, data_dir))


def feed_landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    src = landed(spark, data_dir, items=False)
    return P.feed_landing_summary(src.checks, src.summary)


def distinct_page_bodies(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """What each different response body decodes to, and how many landed pages have it as their latest.

    ``store_dir`` keeps the decoded bodies for the next run, which parses new ones only.
    """
    store = PageStore(spark, store_dir or work_dir(spark, "decoded_pages"))
    return store.body_usage(_pages(spark, data_dir))


def repeated_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    src = landed(spark, data_dir)
    return FD.repeated_feed_items(src.pages, src.checks, src.summary)


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    src = landed_from(_pages(spark, data_dir).filter(F.col("feed") == "user"))
    return FD.profile_changes(read_table(spark, data_dir, "users"), src.checks, src.summary)


def quarantine_failed_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows of every incomplete feed to a quarantine table and return it."""
    out = out_dir or work_dir(spark, "quarantine_failed_feeds")
    path = os.path.join(out, "quarantine")
    src = landed(spark, data_dir, items=False)
    write_table(P.quarantine_failed_feeds(src.pages, src.summary), path)
    return spark.read.parquet(path)


_LOADERS = {
    "user": FD.load_user_profiles,
    "reservations": FD.load_reservation_feeds,
    "invoices": FD.load_invoice_feeds,
    "vouchers": FD.load_voucher_feeds,
}


def load_feed(pages: DataFrame, feed: str, out_dir: str) -> tuple[str, str]:
    """Quarantine the incomplete ``feed`` feeds and write the typed table.

    Returns the paths of the typed table and of the quarantine table.
    """
    src = landed_from(pages.filter(F.col("feed") == feed))
    quarantine = os.path.join(out_dir, f"quarantine_{feed}")
    typed = os.path.join(out_dir, feed)
    write_table(P.quarantine_failed_feeds(src.pages, src.summary), quarantine)
    write_table(_LOADERS[feed](src.checks, src.summary), typed)
    return typed, quarantine


def _load(spark: SparkSession, data_dir: str, feed: str, out_dir: str | None) -> DataFrame:
    out = out_dir or work_dir(spark, f"load_{feed}")
    typed, _ = load_feed(_pages(spark, data_dir), feed, out)
    return spark.read.parquet(typed)


def load_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "user", out_dir)


def load_reservation_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "reservations", out_dir)


def load_invoice_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "invoices", out_dir)


def load_voucher_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "vouchers", out_dir)
