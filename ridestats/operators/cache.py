"""Cached JSON documents: validation, conversion and cache-first loading.

``cache_files`` holds one row per cached document: ``reservations.json``
(an array of reservations) or ``financials.json`` (an object with lists
``bills`` and ``vouchers``; bill amounts already in whole currency). The
loader prefers a cache document that decodes and otherwise loads the
account's complete landed feeds; the two sources never mix for an account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.functions import json_docs as J
from ridestats.operators import feeds as FD
from ridestats.operators import pages as P

RESERVATIONS_FILE = "reservations.json"
FINANCIALS_FILE = "financials.json"


def _size(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _all(arr: Column, pred) -> Column:
    return F.coalesce(F.forall(arr, pred), F.lit(True))


def decode_cache_files(cache_files: DataFrame) -> DataFrame:
    """Decode every cached document once.

    Adds ``outcome`` ('unknown', 'undecodable', 'null', 'empty' or
    'items'), the item counts and the typed items (``reservation_items``,
    ``bills``, ``vouchers``). Each document is parsed by one guarded
    ``from_json`` matching its file name, in a single projection.
    """
    name = F.col("file_name")
    parsed = cache_files.select(
        "*",
        F.when(name == RESERVATIONS_FILE, J.decode(F.col("doc"), S.RESERVATIONS_DOC, S.RESERVATION_KEYS)).alias("_p_res"),
        F.when(name == FINANCIALS_FILE, J.decode(F.col("doc"), S.FINANCIALS_DOC, S.FINANCIAL_KEYS)).alias("_p_fin"),
    )
    pr, pf = F.col("_p_res"), F.col("_p_fin")
    bills, vouchers = pf["d"]["bills"], pf["d"]["vouchers"]
    fin_fields_ok = _all(bills, lambda b: J.instant_ok(b["date"]) & J.number_ok(b["amount"], 4, 20)) & _all(
        vouchers, lambda v: J.instant_ok(v["grantedAt"]) & J.number_ok(v["value"], 4, 20)
    )
    is_res, is_fin = name == RESERVATIONS_FILE, name == FINANCIALS_FILE
    ok = F.when(is_res, J.decoded_ok(pr)).when(is_fin, J.decoded_ok(pf) & fin_fields_ok)
    is_null = F.when(is_res, pr["d"].isNull()).when(is_fin, pf["d"].isNull())
    n_res, n_bills, n_vouchers = _size(pr["d"]), _size(bills), _size(vouchers)
    n_total = F.when(is_res, n_res).when(is_fin, n_bills + n_vouchers)
    outcome = (
        F.when(~(is_res | is_fin), "unknown")
        .when(~ok, "undecodable")
        .when(is_null, "null")
        .when(n_total == 0, "empty")
        .otherwise("items")
    )
    return parsed.select(
        *cache_files.columns,
        outcome.alias("outcome"),
        F.when(is_res & ok, n_res).cast("int").alias("reservations"),
        F.when(is_fin & ok, n_bills).cast("int").alias("bill_count"),
        F.when(is_fin & ok, n_vouchers).cast("int").alias("voucher_count"),
        F.when(is_res & ok, pr["d"]).alias("reservation_items"),
        F.when(is_fin & ok, bills).alias("bills"),
        F.when(is_fin & ok, vouchers).alias("vouchers"),
    )


DECODED = ("null", "empty", "items")


def classify_cache_files(decoded: DataFrame) -> DataFrame:
    """Whether each cached document decodes, and how many items it holds."""
    return decoded.select(
        "user_id",
        "file_name",
        "outcome",
        "reservations",
        F.col("bill_count").alias("bills"),
        F.col("voucher_count").alias("vouchers"),
        "modified_at",
    )


def undecodable_cache_files(decoded: DataFrame) -> DataFrame:
    """Cached documents of a known kind that do not decode, for refetching."""
    return decoded.filter(F.col("outcome") == "undecodable").select("user_id", "file_name", "doc", "modified_at")


def convert_reservation_cache(decoded: DataFrame) -> DataFrame:
    """One reservation per element of each decodable reservations.json."""
    items = decoded.select("user_id", F.explode("reservation_items").alias("item"))
    return items.select(
        "user_id",
        F.coalesce(F.col("item.licencePlate"), F.lit("")).alias("plate"),
        F.coalesce(F.col("item.openCallSuccessfulTime"), F.lit(0).cast("bigint")).alias("start_s"),
        F.coalesce(F.col("item.closeCallSuccessfulTime"), F.lit(0).cast("bigint")).alias("end_s"),
    )


def convert_bill_cache(decoded: DataFrame) -> DataFrame:
    """One bill per element of ``bills``; amounts are whole currency already."""
    items = decoded.select("user_id", F.explode("bills").alias("b"))
    return items.select(
        "user_id",
        J.instant_or_zero(F.col("b.date")).alias("billed_at"),
        J.exact_number(F.col("b.amount"), 4, 20).alias("amount"),
    )


def convert_voucher_cache(decoded: DataFrame) -> DataFrame:
    """One voucher per element of ``vouchers``; identical elements all count."""
    items = decoded.select("user_id", F.explode("vouchers").alias("v"))
    return items.select(
        "user_id",
        J.instant_or_zero(F.col("v.grantedAt")).alias("granted_at"),
        J.exact_number(F.col("v.value"), 4, 20).alias("value"),
    )


def account_load_status(decoded: DataFrame, summary: DataFrame) -> DataFrame:
    """Per account: where its reservations and its financials load from.

    'cache' when the document decodes (the JSON null is a hit without rows),
    else 'feed' when the needed landed feeds are all complete, else 'failed'.
    Inputs are the decoded cache files and the feed summary of the pages.
    """
    # A filter on the outcome would be pushed into the decoding and parse each document again.
    hit = F.col("outcome").isin(*DECODED)
    cached = decoded.groupBy("user_id").agg(
        F.max(hit & (F.col("file_name") == RESERVATIONS_FILE)).alias("res_cached"),
        F.max(hit & (F.col("file_name") == FINANCIALS_FILE)).alias("fin_cached"),
    )
    feeds = summary.groupBy("user_id").agg(
        *[F.max(F.when(F.col("feed") == f, F.col("complete"))).alias(f"{f}_ok") for f in P.FEEDS]
    )
    accounts = decoded.select("user_id").unionByName(summary.select("user_id")).distinct()
    j = accounts.join(cached, "user_id", "left").join(feeds, "user_id", "left")

    def ok_(name):
        return F.coalesce(F.col(f"{name}_ok"), F.lit(False))

    res_feed = ok_("user") & ok_("reservations")
    fin_feed = ok_("user") & ok_("invoices") & ok_("vouchers")
    return j.select(
        "user_id",
        F.when(F.coalesce(F.col("res_cached"), F.lit(False)), "cache")
        .when(res_feed, "feed")
        .otherwise("failed")
        .alias("reservations_source"),
        F.when(F.coalesce(F.col("fin_cached"), F.lit(False)), "cache")
        .when(fin_feed, "feed")
        .otherwise("failed")
        .alias("financials_source"),
    )


def upsert_cache_files(cache_files: DataFrame, fresh: DataFrame, status: DataFrame) -> DataFrame:
    """The document cache with the ``fresh`` documents of accounts loaded from feeds.

    A fresh document replaces the account's broken one of that name, or is
    added. Every other document stays to the character. ``written`` tells
    them apart.
    """
    replaced = status.select(
        "user_id",
        F.explode(
            F.array(
                F.when(F.col("reservations_source") == "feed", F.lit(RESERVATIONS_FILE)),
                F.when(F.col("financials_source") == "feed", F.lit(FINANCIALS_FILE)),
            )
        ).alias("file_name"),
    ).filter(F.col("file_name").isNotNull())
    kept = cache_files.join(replaced, ["user_id", "file_name"], "left_anti")
    columns = ("user_id", "file_name", "doc", "modified_at")
    return kept.select(*columns, F.lit(False).alias("written")).unionByName(
        fresh.withColumn("modified_at", F.current_timestamp()).select(*columns, F.lit(True).alias("written"))
    )


def _by_source(status: DataFrame, column: str, source: str) -> DataFrame:
    return status.filter(F.col(column) == source).select("user_id")


def _cache_first(cached: DataFrame, landed: DataFrame, status: DataFrame, column: str) -> DataFrame:
    from_cache = cached.join(_by_source(status, column, "cache"), "user_id", "left_semi")
    from_feed = landed.join(_by_source(status, column, "feed"), "user_id", "left_semi")
    return from_cache.unionByName(from_feed)


def load_reservations_cache_first(decoded: DataFrame, checks: DataFrame, summary: DataFrame, status: DataFrame) -> DataFrame:
    """Reservations from the cache when it decodes, else from the complete feed."""
    return _cache_first(
        convert_reservation_cache(decoded), FD.load_reservation_feeds(checks, summary), status, "reservations_source"
    )


def load_bills_cache_first(decoded: DataFrame, checks: DataFrame, summary: DataFrame, status: DataFrame) -> DataFrame:
    """Bills from cached financials when they decode, else landed invoices / 100."""
    return _cache_first(convert_bill_cache(decoded), FD.load_invoice_feeds(checks, summary), status, "financials_source")


def load_vouchers_cache_first(decoded: DataFrame, checks: DataFrame, summary: DataFrame, status: DataFrame) -> DataFrame:
    """Vouchers from cached financials when they decode, else landed voucher pages."""
    return _cache_first(convert_voucher_cache(decoded), FD.load_voucher_feeds(checks, summary), status, "financials_source")


def cache_vs_feed_counts(decoded: DataFrame, checks: DataFrame, summary: DataFrame) -> DataFrame:
    """Multiset comparison of each account's cached and landed reservations.

    Rows are counted per (account, plate, start, end) on each side, so the
    comparison is an aggregation over small keyed rows, never a row join.
    """
    cache_ok = decoded.filter(
        (F.col("file_name") == RESERVATIONS_FILE) & F.col("outcome").isin(*DECODED)
    ).select("user_id")
    feed_ok = summary.filter((F.col("feed") == "reservations") & F.col("complete")).select("user_id")
    both = cache_ok.join(feed_ok, "user_id")
    cached = convert_reservation_cache(decoded).select(
        "user_id", "plate", "start_s", "end_s", F.lit(1).alias("c"), F.lit(0).alias("f")
    )
    landed = FD.load_reservation_feeds(checks, summary).select(
        "user_id", "plate", "start_s", "end_s", F.lit(0).alias("c"), F.lit(1).alias("f")
    )
    per_row = (
        cached.unionByName(landed)
        .join(both, "user_id", "left_semi")
        .groupBy("user_id", "plate", "start_s", "end_s")
        .agg(F.sum("c").alias("c"), F.sum("f").alias("f"))
    )
    per_account = per_row.groupBy("user_id").agg(
        F.sum("c").cast("bigint").alias("cached_rows"),
        F.sum("f").cast("bigint").alias("feed_rows"),
        F.sum(F.greatest(F.col("f") - F.col("c"), F.lit(0))).cast("bigint").alias("only_in_feed"),
        F.sum(F.greatest(F.col("c") - F.col("f"), F.lit(0))).cast("bigint").alias("only_in_cache"),
    )
    zero = F.lit(0).cast("bigint")
    return both.join(per_account, "user_id", "left").select(
        "user_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("cached_rows", "feed_rows", "only_in_feed", "only_in_cache")],
    )
