"""Decoded response bodies, kept so that no later run parses them again.

Nightly jobs see mostly pages that earlier ones have seen, and many pages
share a body (every feed ends with an empty page). A body is stored under its
feed and SHA-256 digest, with what it decodes to, whatever account or page it
came from::

    <root>/feed=<feed>/...    digest, decodes, api_error, n_items and the typed items

A run adds the bodies that the store lacks in one write. If it stops before
the end, the next run adds what is missing; if two runs add the same body, it
is read once. Begin a new store when the decoding rules change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.operators import pages as P
from ridestats.session import materialize

_KEY = ["feed", "digest"]


class PageStore:
    """Decoded bodies under the folder ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        nothing = spark.createDataFrame([], f"{S.API_PAGES}, digest string")
        self._schema = P.decode_bodies(nothing, *_KEY).schema

    def read(self) -> DataFrame:
        """One row for each body: feed, digest and the columns of ``decode_bodies``."""
        try:
            rows = self.spark.read.schema(self._schema).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self._schema)
        return rows.select(*self._schema.names).dropDuplicates(_KEY)

    def add(self, latest: DataFrame) -> None:
        """Parse and store the bodies of ``latest`` (feed, digest, body) that the store lacks."""
        unseen = latest.join(self.read().select(*_KEY), _KEY, "left_anti").groupBy(*_KEY).agg(F.max("body").alias("body"))
        P.decode_bodies(unseen, *_KEY).write.mode("append").partitionBy("feed").parquet(self.root)

    def check_pages(self, pages: DataFrame) -> DataFrame:
        """The same rows as ``operators.pages.check_pages`` gives, with only new bodies parsed.

        Very many pages share the body of an empty page. The store has one row
        for it, so adaptive execution can split those pages over many tasks.
        """
        latest = self._latest(pages)
        self.add(latest)
        return P.judge_pages(latest.drop("body").join(self.read(), _KEY))

    def body_usage(self, pages: DataFrame) -> DataFrame:
        """feed, digest, decodes, api_error, n_items and the number of ``pages`` whose latest attempt has the body."""
        latest = self._latest(pages)
        self.add(latest)
        used = latest.groupBy(*_KEY).agg(F.count("*").alias("pages"))
        return used.join(self.read().drop(*P.ITEM_COLUMNS), _KEY).select(*_KEY, "decodes", "api_error", "n_items", "pages")

    @staticmethod
    def _latest(pages: DataFrame) -> DataFrame:
        """The latest attempts; a page without a body has an empty digest."""
        return materialize(P.latest_pages(pages).withColumn("digest", F.coalesce("digest", F.lit(""))))
