"""Jobs over cached documents (``cache_files``) and cache-first loading.

Cache-first loading is the single-account run done for every account at
once: an account's reservations (and, separately, its financials) come from
its cached document when that decodes, else from its complete landed feeds;
accounts with neither are listed as failed. Accounts loaded from pages get
fresh cache documents written, and the loaded rows are written as typed
Parquet tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.operators import cache as C
from ridestats.operators import reports as R
from ridestats.operators import snapshots as SN
from ridestats.plans.inputs import cached_documents, decoded_cache, landed
from ridestats.session import materialize, stored, work_dir
from ridestats.sources.snapshots import open_snapshots, scan_snapshots, write_snapshots
from ridestats.sources.tables import read_table, table_path, write_table


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.decode_cache_files(cached_documents(spark, data_dir))


def classify_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_cache_files(_decoded(spark, data_dir))


def account_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.account_load_status(_decoded(spark, data_dir), landed(spark, data_dir, items=False).summary)


def cache_vs_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = landed(spark, data_dir)
    return C.cache_vs_feed_counts(decoded_cache(spark, data_dir), src.checks, src.summary)


def _convert(spark: SparkSession, data_dir: str, name: str, convert, out_dir: str | None) -> DataFrame:
    decoded = decoded_cache(spark, data_dir)
    out = out_dir or work_dir(spark, name)
    write_table(C.undecodable_cache_files(decoded), os.path.join(out, "quarantine"))
    typed = os.path.join(out, "typed")
    write_table(convert(decoded), typed)
    return spark.read.parquet(typed)


def convert_reservation_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine undecodable documents; write and return the typed reservations."""
    return _convert(spark, data_dir, "convert_reservation_cache", C.convert_reservation_cache, out_dir)


def convert_bill_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _convert(spark, data_dir, "convert_bill_cache", C.convert_bill_cache, out_dir)


def convert_voucher_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _convert(spark, data_dir, "convert_voucher_cache", C.convert_voucher_cache, out_dir)


def _refresh(spark, data_dir, name, build, file_name, out_dir):
    """Write the documents of accounts loaded from pages, and return these alone.

    ``out_dir`` may hold the documents of other accounts; they stay as they are.
    """
    out = out_dir or work_dir(spark, name)
    src = landed(spark, data_dir)
    status = materialize(C.account_load_status(_decoded(spark, data_dir), src.summary))
    write_snapshots(build(status, src.checks, src.summary), out, file_name)
    source = "reservations_source" if file_name == C.RESERVATIONS_FILE else "financials_source"
    refreshed = status.filter(F.col(source) == "feed").select("user_id")
    documents = scan_snapshots(spark, out, file_name).join(refreshed, "user_id", "left_semi")
    return documents.select("user_id", "file_name", "doc")


def refresh_reservation_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write new reservations.json files for accounts loaded from landed pages."""
    return _refresh(spark, data_dir, "refresh_reservation_cache", SN.refresh_reservation_cache, "reservations.json", out_dir)


def refresh_financial_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write new financials.json files for accounts loaded from landed pages."""
    return _refresh(spark, data_dir, "refresh_financial_cache", SN.refresh_financial_cache, "financials.json", out_dir)


def _cached_documents(spark: SparkSession, data_dir: str, cache_dir: str) -> DataFrame:
    """The documents in ``cache_dir``, and the cached table's for accounts that have none there."""
    kept = open_snapshots(spark, cache_dir)
    older = read_table(spark, data_dir, "cache_files").join(
        kept.select("user_id", "file_name"), ["user_id", "file_name"], "left_anti"
    )
    return kept.unionByName(older)


def _failed(status: DataFrame) -> DataFrame:
    return status.filter((F.col("reservations_source") == "failed") | (F.col("financials_source") == "failed"))


def upsert_cache_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole document cache as a cache-first run leaves it, and return it.

    ``out_dir``, a new folder, gets the ``cache_files`` table that the next
    cache-first run reads, and ``failed``, the accounts that cannot be loaded.
    """
    out = out_dir or work_dir(spark, "upsert_cache_files")
    src = landed(spark, data_dir)
    cache_files = read_table(spark, data_dir, "cache_files")
    status = materialize(C.account_load_status(_decoded(spark, data_dir), src.summary))
    write_table(_failed(status), os.path.join(out, "failed"))
    fresh = SN.refresh_reservation_cache(status, src.checks, src.summary).unionByName(
        SN.refresh_financial_cache(status, src.checks, src.summary)
    )
    path = table_path(out, "cache_files")
    write_table(C.upsert_cache_files(cache_files, fresh, status), path)
    return spark.read.parquet(path).select("user_id", "file_name", "doc", "written")


#: Each table of a cache-first run: how it loads, the documents it comes from and how they are built anew.
CACHE_FIRST = {
    "reservations": (C.load_reservations_cache_first, C.RESERVATIONS_FILE),
    "bills": (C.load_bills_cache_first, C.FINANCIALS_FILE),
    "vouchers": (C.load_vouchers_cache_first, C.FINANCIALS_FILE),
}
FRESH_DOCUMENTS = {
    C.RESERVATIONS_FILE: SN.refresh_reservation_cache,
    C.FINANCIALS_FILE: SN.refresh_financial_cache,
}


def run_cache_first(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cache_dir: str | None = None,
    tables: Sequence[str] = tuple(CACHE_FIRST),
) -> dict[str, str]:
    """The cache-first load of ``tables``: status, typed tables and refreshed documents.

    Writes under ``out_dir``: ``status`` (account_load_status), ``failed``
    (accounts that cannot be loaded and why), the typed tables, and then
    snapshot folders with the tables' documents for accounts loaded from
    pages. Returns the table paths.

    With ``cache_dir``, refreshed documents go to that folder instead, and
    the next run that names it loads those accounts from the cache.
    """
    src = landed(spark, data_dir)
    if cache_dir:
        decoded = stored(C.decode_cache_files(_cached_documents(spark, data_dir, cache_dir)))
    else:
        decoded = decoded_cache(spark, data_dir)
    paths = {k: os.path.join(out_dir, k) for k in ("status", "failed", *tables)}
    write_table(C.account_load_status(decoded, src.summary), paths["status"])
    status = spark.read.parquet(paths["status"])
    write_table(_failed(status), paths["failed"])
    for name in tables:
        write_table(CACHE_FIRST[name][0](decoded, src.checks, src.summary, status), paths[name])
    snapshots = cache_dir or os.path.join(out_dir, "snapshots")
    for file_name in sorted({CACHE_FIRST[name][1] for name in tables}):
        write_snapshots(FRESH_DOCUMENTS[file_name](status, src.checks, src.summary), snapshots, file_name)
    return paths


def _cache_first_table(spark, data_dir, name, out_dir):
    out = out_dir or work_dir(spark, f"cache_first_{name}")
    return spark.read.parquet(run_cache_first(spark, data_dir, out, tables=(name,))[name])


def load_reservations_cache_first(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _cache_first_table(spark, data_dir, "reservations", out_dir)


def load_bills_cache_first(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _cache_first_table(spark, data_dir, "bills", out_dir)


def load_vouchers_cache_first(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _cache_first_table(spark, data_dir, "vouchers", out_dir)


def usage_report_cache_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """The whole run for every account that loads: cache, else pages, then the report.

    ``cache_dir`` keeps refreshed documents from one run to the next.
    """
    out = out_dir or work_dir(spark, "usage_report_cache_first")
    paths = run_cache_first(spark, data_dir, out, cache_dir)
    status = spark.read.parquet(paths["status"])
    loaded = status.filter(
        (F.col("reservations_source") != "failed") & (F.col("financials_source") != "failed")
    ).select("user_id")
    return R.usage_report(
        loaded,
        spark.read.parquet(paths["reservations"]),
        spark.read.parquet(paths["bills"]),
        spark.read.parquet(paths["vouchers"]),
    )


def usage_report_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten metrics from cached documents alone (a warm-cache run)."""
    decoded = decoded_cache(spark, data_dir)
    accounts = (
        decoded.filter(F.col("outcome").isin(*C.DECODED))
        .groupBy("user_id")
        .agg(F.count_distinct("file_name").alias("n"))
        .filter(F.col("n") == 2)
        .select("user_id")
    )
    return R.usage_report(
        accounts,
        C.convert_reservation_cache(decoded),
        C.convert_bill_cache(decoded),
        C.convert_voucher_cache(decoded),
    )
