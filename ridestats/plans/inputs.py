"""Decoded inputs shared by the jobs over landed pages and cached documents.

A job that derives several results from landed pages decodes every page
once and stores the decoded table as Parquet in the shared folder, so each
loader reads its own feed's items only; the per-feed summary, which every
loader joins to, is stored likewise, on first use, so jobs that never read it
do not pay for it. The bodies themselves are not kept.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridestats.operators import cache as C
from ridestats.operators import pages as P
from ridestats.session import stored
from ridestats.sources.page_store import PageStore
from ridestats.sources.tables import read_table


class Landed:
    """Landed pages, their decoded checks, and the per-feed summary."""

    def __init__(self, pages: DataFrame, checks: DataFrame):
        self.pages = pages
        self.checks = checks

    @cached_property
    def summary(self) -> DataFrame:
        return stored(P.feed_summary(self.checks))


def landed_from(pages: DataFrame, items: bool = True) -> Landed:
    """Decoded pages and feed summary of ``pages``, each computed once."""
    return Landed(pages, stored(P.check_pages(pages, items=items)))


def landed(spark: SparkSession, data_dir: str, items: bool = True) -> Landed:
    """The api_pages table with its decoded pages and feed summary."""
    return landed_from(read_table(spark, data_dir, "api_pages"), items)


def landed_with_store(pages: DataFrame, store: PageStore) -> Landed:
    """As ``landed_from``, but only bodies that ``store`` doesn't hold yet are parsed, and added to it."""
    return Landed(pages, stored(store.check_pages(pages)))


def cached_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache_files table, dealt out by account.

    Documents are small on disk and take long to decode: read as they lie, a
    table in few files or row groups would keep as few tasks busy.
    """
    return read_table(spark, data_dir, "cache_files").repartition("user_id")


def decoded_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache_files table, every document decoded once."""
    return stored(C.decode_cache_files(cached_documents(spark, data_dir)))
