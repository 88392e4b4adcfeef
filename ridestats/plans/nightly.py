"""The refresh jobs: typed tables from landed feeds, then the report.

Each upsert validates the landed feeds, writes the new table in one job
(replacing the accounts with complete feeds, keeping every other row) and
returns it as written; a rerun on the same inputs writes the same table.
The nightly job chains the four upserts, quarantines the rows of
incomplete feeds, and writes the report.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.operators import pages as P
from ridestats.operators import reports as R
from ridestats.operators import transforms as T
from ridestats.operators import snapshots as SN
from ridestats.operators import upserts as U
from ridestats.plans import typed
from ridestats.plans.inputs import Landed, landed, landed_from, landed_with_store
from ridestats.session import stored, work_dir
from ridestats.sources.buckets import BucketedTables
from ridestats.sources.page_store import PageStore
from ridestats.sources.snapshots import (
    read_financial_snapshots,
    read_reservation_snapshots,
    scan_snapshots,
    write_snapshot_lines,
)
from ridestats.sources.tables import read_table, table_path, write_table

def _upsert(spark: SparkSession, data_dir: str, table: str, out_dir: str | None) -> DataFrame:
    out = out_dir or work_dir(spark, f"upsert_{table}")
    path = table_path(out, table)
    feed = {"users": "user"}.get(table, table)
    src = landed_from(read_table(spark, data_dir, "api_pages").filter(F.col("feed") == feed))
    write_table(U.upsert(table, read_table(spark, data_dir, table), src.checks, src.summary), path)
    return spark.read.parquet(path)


def upsert_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upsert(spark, data_dir, "users", out_dir)


def upsert_reservations_from_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upsert(spark, data_dir, "reservations", out_dir)


def upsert_invoices_from_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upsert(spark, data_dir, "invoices", out_dir)


def upsert_vouchers_from_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upsert(spark, data_dir, "vouchers", out_dir)


def usage_report_after_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pages_dir: str | None = None
) -> DataFrame:
    """Refresh the four typed tables from landed feeds, then report every account.

    ``out_dir`` gets a whole data folder of typed tables. The next night reads
    it as ``data_dir``, with the folder of newly landed pages as
    ``pages_dir`` (by default, pages are in ``data_dir``), and writes another.
    """
    out = out_dir or work_dir(spark, "nightly")
    src = landed(spark, pages_dir or data_dir)
    write_table(P.quarantine_failed_feeds(src.pages, src.summary), os.path.join(out, "quarantine"))
    tables = {}
    for name in U.REFRESHES:
        path = table_path(out, name)
        write_table(U.upsert(name, read_table(spark, data_dir, name), src.checks, src.summary), path)
        tables[name] = spark.read.parquet(path)
    report = R.usage_report_from_invoices(
        tables["users"], tables["reservations"], tables["invoices"], tables["vouchers"]
    )
    report_path = os.path.join(out, "usage_report")
    write_table(report, report_path)
    return spark.read.parquet(report_path)


def create_published_tables(spark: SparkSession, root: str, data_dir: str) -> BucketedTables:
    """Publish the typed tables of ``data_dir`` and their usage report under ``root``, in buckets of accounts."""
    tables = {name: read_table(spark, data_dir, name) for name in U.REFRESHES}
    version = BucketedTables.create(spark, root, tables | {"usage_report": typed.usage_report(spark, data_dir)})
    version.publish()
    return version


def refresh_tables(tables: BucketedTables, src: Landed) -> BucketedTables:
    """The next version: accounts of complete feeds replaced, and their usage report kept up to date.

    Of all other accounts, only those that share a bucket with a refreshed
    one are copied; none is reported again.
    """
    tables = tables.replace_each({name: U.refreshed_rows(name, src.checks, src.summary) for name in U.REFRESHES})
    accounts = src.summary.filter("complete").select("user_id").distinct()
    report = R.usage_report_from_invoices(*[tables.read(name, accounts) for name in U.REFRESHES])
    return tables.replace("usage_report", accounts, report)


def refresh_published_tables(
    spark: SparkSession, root: str, pages_dir: str, decoded_dir: str | None = None
) -> DataFrame:
    """One night over the tables published under ``root``; returns the usage report of all accounts.

    The new version is published when all of it is written. A night that
    stops earlier leaves the tables as they were, and can simply run again.
    ``decoded_dir`` keeps decoded pages from night to night; with it, pages
    that earlier nights have seen are not parsed again.
    """
    pages = read_table(spark, pages_dir, "api_pages")
    src = landed_with_store(pages, PageStore(spark, decoded_dir)) if decoded_dir else landed_from(pages)
    write_table(P.quarantine_failed_feeds(src.pages, src.summary), os.path.join(root, "quarantine", uuid.uuid4().hex))
    tables = refresh_tables(BucketedTables.open(spark, root), src)
    tables.publish()
    return tables.read("usage_report")


def usage_report_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which metrics the nightly refresh would change for each account.

    The refreshed tables go to a folder of their own, so a reviewer sees the
    changes before the refresh is published.
    """
    after = usage_report_after_refresh(spark, data_dir, out_dir)
    return R.usage_report_changes(typed.usage_report(spark, data_dir), after)


def refresh_nights(tables: BucketedTables, src: Landed, moments: DataFrame) -> BucketedTables:
    """``refresh_tables`` for many nights at once: each night's accounts and their reports are a layer.

    ``moments`` (id, user_id, layer) are the nights on which an account got
    pages. ``src`` has all that had landed for it by then, with the id in
    place of the account.
    """

    def of_accounts(rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("user_id", "id").join(moments, "id").drop("id")

    for name in U.REFRESHES:
        accounts, rows = U.refreshed_rows(name, src.checks, src.summary)
        tables = tables.add_layers(name, of_accounts(accounts), of_accounts(rows))
    refreshed = src.summary.filter("complete").select(F.col("user_id").alias("id")).distinct()
    reported = stored(moments.join(refreshed, "id", "left_semi"))
    then = [tables.read_moments(name, reported).drop("user_id").withColumnRenamed("id", "user_id") for name in U.REFRESHES]
    return tables.add_layers("usage_report", reported, of_accounts(R.usage_report_from_invoices(*then)))


def usage_report_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh night after night, and give each account's report of each night that changed it.

    A night is a UTC date on which pages landed. It takes all pages so far of
    the accounts that got new ones; the others would only load the same rows
    again. What an account's feeds give on a night depends on its own pages
    alone, so the pages of all nights are validated together. ``out_dir`` gets
    the published tables, a version for each night, and the quarantined rows of
    each night's accounts.
    """
    out = out_dir or work_dir(spark, "usage_report_history")
    day = F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int")
    pages = read_table(spark, data_dir, "api_pages").withColumn("day", day)
    tables = create_published_tables(spark, out, data_dir)
    landings = pages.select("user_id", F.col("day").alias("layer")).distinct()
    moments = stored(landings.withColumn("id", F.monotonically_increasing_id()))
    so_far = pages.join(moments, "user_id").filter("day <= layer").drop("user_id", "day").withColumnRenamed("id", "user_id")
    src = landed_from(so_far.drop("layer"))
    failed = P.quarantine_failed_feeds(so_far, src.summary).withColumnRenamed("user_id", "id").drop("layer").join(moments, "id")
    night = F.date_from_unix_date("layer").alias("night")
    write_table(failed.select(*read_table(spark, data_dir, "api_pages").columns, night), os.path.join(out, "quarantine"), ("night",))
    refreshed = refresh_nights(tables, src, moments)
    changes = stored(refreshed.changed_rows("usage_report").select(night, *tables.columns["usage_report"].names))
    history = changes.limit(0)
    for layer in sorted(row["layer"] for row in moments.select("layer").distinct().collect()):
        refreshed.up_to(layer).publish()
        date = dt.date(1970, 1, 1) + dt.timedelta(layer)
        path = os.path.join(out, "changes", str(date))
        write_table(changes.filter(F.col("night") == date).coalesce(1), path)
        history = history.unionByName(spark.read.schema(changes.schema).parquet(path))
    return history


def usage_report_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten metrics straight from landed responses, for fully loaded accounts.

    Accounts left out (some feed not complete) are written to ``left_out``
    with the completeness of each feed.
    """
    out = out_dir or work_dir(spark, "usage_report_from_pages")
    src = landed(spark, data_dir)
    status = src.summary.select("user_id", "feed", "complete")
    accounts = U.fully_loaded_accounts(src.summary)
    write_table(status.join(accounts, "user_id", "left_anti"), os.path.join(out, "left_out"))
    return U.usage_report_from_pages(src.checks, src.summary)


def _write_reservations(spark: SparkSession, data_dir: str, out: str) -> None:
    lines = SN.reservation_snapshot_lines(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "reservations"))
    write_snapshot_lines(lines, out, "reservations.json")


def _write_financials(spark: SparkSession, data_dir: str, out: str) -> None:
    lines = SN.financial_snapshot_lines(
        read_table(spark, data_dir, "users"),
        T.invoices_to_bills(read_table(spark, data_dir, "invoices")),
        read_table(spark, data_dir, "vouchers"),
    )
    write_snapshot_lines(lines, out, "financials.json")


def write_reservation_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each account's reservations as one reservations.json file; return them."""
    out = out_dir or work_dir(spark, "reservation_snapshots")
    _write_reservations(spark, data_dir, out)
    return scan_snapshots(spark, out, "reservations.json").select("user_id", "file_name", "doc")


def write_financial_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each account's bills and vouchers as one financials.json file; return them."""
    out = out_dir or work_dir(spark, "financial_snapshots")
    _write_financials(spark, data_dir, out)
    return scan_snapshots(spark, out, "financials.json").select("user_id", "file_name", "doc")


def scan_reservation_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reservations read back from the reservations.json snapshots of every account.

    Writes the snapshots from the reservations table (as
    ``write_reservation_snapshots``), then reads and decodes the folder.
    """
    out = out_dir or work_dir(spark, "scan_reservation_snapshots")
    _write_reservations(spark, data_dir, out)
    return read_reservation_snapshots(spark, out)


def scan_bill_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bills read back from the financials.json snapshots of every account."""
    out = out_dir or work_dir(spark, "scan_bill_snapshots")
    _write_financials(spark, data_dir, out)
    return read_financial_snapshots(spark, out)[0]


def scan_voucher_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vouchers read back from the financials.json snapshots of every account."""
    out = out_dir or work_dir(spark, "scan_voucher_snapshots")
    _write_financials(spark, data_dir, out)
    return read_financial_snapshots(spark, out)[1]
