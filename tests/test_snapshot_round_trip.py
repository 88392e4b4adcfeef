"""Snapshots written from the typed tables read back to the same rows."""

from __future__ import annotations

import os

import pytest
import support
from pyspark.sql import functions as F

from ridestats.functions import values as V
from ridestats.operators import transforms as T
from ridestats.plans import cache, nightly
from ridestats.sources import snapshots
from ridestats.sources.tables import read_table


def _listed(spark, path, name):
    users = read_table(spark, path, "users").select("user_id")
    return read_table(spark, path, name).join(users, "user_id", "left_semi")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reservations_round_trip(spark, data_root, scratch_dir, folder):
    path = os.path.join(data_root, folder)
    got = nightly.scan_reservation_snapshots(spark, path, scratch_dir)
    expected = T.fill_zero_values(_listed(spark, path, "reservations"))
    assert got.columns == expected.columns
    a, b = support.spark_rows(got), support.spark_rows(expected)
    assert a == b, support.diff(a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bills_round_trip(spark, data_root, scratch_dir, folder):
    path = os.path.join(data_root, folder)
    got = nightly.scan_bill_snapshots(spark, path, scratch_dir)
    bills = T.invoices_to_bills(_listed(spark, path, "invoices"))
    expected = bills.select(
        "user_id",
        V.or_zero_instant(F.col("billed_at")).alias("billed_at"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(20,4)").alias("amount"),
    )
    assert got.columns == expected.columns
    a, b = support.spark_rows(got), support.spark_rows(expected)
    assert a == b, support.diff(a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vouchers_round_trip(spark, data_root, scratch_dir, folder):
    path = os.path.join(data_root, folder)
    got = nightly.scan_voucher_snapshots(spark, path, scratch_dir)
    expected = _listed(spark, path, "vouchers").select(
        "user_id",
        V.or_zero_instant(F.col("granted_at")).alias("granted_at"),
        F.coalesce(F.col("value"), F.lit(0)).cast("decimal(20,4)").alias("value"),
    )
    assert got.columns == expected.columns
    a, b = support.spark_rows(got), support.spark_rows(expected)
    assert a == b, support.diff(a, b)


@pytest.mark.parametrize("scan", ["scan_reservation_snapshots", "scan_bill_snapshots", "scan_voucher_snapshots"])
def test_scans_list_the_folder_once(spark, data_root, scratch_dir, monkeypatch, scan):
    """Listing takes a while with a folder for each account, so only the reader does it."""
    listed = []
    list_once = snapshots.scan_snapshots
    for module in (nightly, snapshots):
        monkeypatch.setattr(module, "scan_snapshots", lambda *args: listed.append(args) or list_once(*args))
    assert getattr(nightly, scan)(spark, os.path.join(data_root, "sf0.001"), scratch_dir).count() > 0
    assert len(listed) == 1


def test_financial_documents_are_the_only_files(spark, data_root, scratch_dir):
    nightly.write_financial_snapshots(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    folder = os.path.join(scratch_dir, "financials")
    accounts = os.listdir(folder)
    assert accounts and all(len(os.listdir(os.path.join(folder, account))) == 1 for account in accounts)


@pytest.mark.parametrize("refresh", [cache.refresh_financial_cache, cache.refresh_reservation_cache])
def test_a_refresh_decodes_old_documents_before_it_returns(spark, data_root, scratch_dir, refresh):
    """Its rows come from the new files; reading them doesn't decode the cached table again."""
    files = refresh(spark, os.path.join(data_root, "sf0.01"), scratch_dir).inputFiles()
    assert files and not any("cache_files.parquet" in file for file in files)


def test_loading_bills_writes_only_documents(spark, data_root, scratch_dir):
    cache.load_bills_cache_first(spark, os.path.join(data_root, "sf0.01"), scratch_dir)
    folder = os.path.join(scratch_dir, "snapshots", "financials")
    accounts = os.listdir(folder)
    assert accounts and all(len(os.listdir(os.path.join(folder, account))) == 1 for account in accounts)


def test_reading_is_planned_without_every_file(spark, scratch_dir):
    """With a file for each of very many accounts, tasks find the files; the plan names a short list only."""
    docs = spark.range(50).select(F.col("id").alias("user_id"), F.lit("[]").alias("doc"))
    snapshots.write_snapshots(docs, scratch_dir, "reservations.json")
    documents = snapshots.scan_snapshots(spark, scratch_dir, "reservations.json")
    assert len(documents.inputFiles()) < 5 and documents.count() == 50


def test_hidden_and_empty_files_are_no_documents(spark, scratch_dir):
    docs = spark.createDataFrame([(-5, "[1]"), (7, "[\u00e6]"), (8, "[]")], "user_id bigint, doc string")
    folder = snapshots.write_snapshots(docs, scratch_dir, "reservations.json")
    for name in (".hidden", "_marker", "empty"):
        with open(os.path.join(folder, "user_id=7", name), "w") as file:
            file.write("" if name == "empty" else "[2]")
    found = snapshots.scan_snapshots(spark, scratch_dir, "reservations.json")
    assert support.spark_rows(found.select("user_id", "doc")) == support.spark_rows(docs)
