"""Snapshot folders: one JSON document per account and kind.

Layout: ``<root>/<kind>/user_id=<n>/<file>``, where ``kind`` is
``reservations`` or ``financials``. Writing replaces only the accounts
written, so refreshing a broken document leaves every other account's file
alone. Reading takes each file whole.

On disks and mounts, Python tasks write and read the files: Hadoop's local file
system starts several processes for each file and folder to set their rights,
which takes a hundred times as long as writing a small document, and Spark's
reader lists every account's folder before it plans a task for each few files.
Elsewhere Spark's own writer and reader do it.

Snapshots are the interchange format of the cache; large tables belong in
Parquet, converted once (see ``convert_*`` jobs).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestats.operators import cache as C
from ridestats.session import stored

KINDS = {"reservations.json": "reservations", "financials.json": "financials"}

#: Documents go from a reading task to Spark when they have so many bytes together.
BATCH_BYTES = 8_000_000


def kind_path(root: str, file_name: str) -> str:
    return os.path.join(root, KINDS[file_name])


def _spread_over_writers(docs: DataFrame) -> DataFrame:
    """Hash accounts over ``spark.sql.shuffle.partitions`` write tasks.

    Writing costs about one file per account, so the tasks must share the
    accounts even when the documents are few bytes in total. Documents
    arrive hash-partitioned by user_id already, and a repartition on that
    same key would be dropped and the partitions coalesced into one task;
    hashing a hash of the key keeps this shuffle.
    """
    writers = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(writers, F.xxhash64("user_id"))


def _local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a disk or mount, None on any other file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = files.makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_accounts(rows: DataFrame, path: str) -> str:
    """Write lines (user_id, value) as one file per account, in place of the account's earlier file.

    All lines of an account are in one partition, one after another.
    """
    folder = _local_path(rows.sparkSession, path)
    if folder:
        os.makedirs(folder, exist_ok=True)
        _write_local_files(rows, folder)
    else:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("user_id")
            .text(path)
        )
    return path


def _write_local_files(rows: DataFrame, folder: str) -> None:
    """``_write_accounts`` on a disk or mount that all tasks share.

    A file appears when it is whole. A task that runs again replaces its own
    files; an account's file of an earlier write is kept under a hidden name,
    which readers pass over. A file is begun in its account's own folder: tasks
    that add names to one folder, or move files between folders, wait for each other.
    """
    name = f"part-{uuid.uuid4().hex}.txt"

    def publish(hidden: str) -> None:
        home = os.path.dirname(hidden)
        for earlier in os.listdir(home):
            if earlier != name and not earlier.startswith((".", "_")):
                os.replace(os.path.join(home, earlier), os.path.join(home, f".{earlier}.replaced"))
        os.replace(hidden, os.path.join(home, name))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = f".{uuid.uuid4().hex}"
        account, file, written = None, None, 0
        for batch in batches:
            accounts = batch.column("user_id").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(accounts)) + 1).tolist(), len(accounts)]
            for start, end in zip(starts[:-1], starts[1:]):
                if start == end:
                    continue
                if file is None or accounts[start] != account:
                    if file is not None:
                        file.close()
                        publish(file.name)
                    account, written = int(accounts[start]), written + 1
                    home = os.path.join(folder, f"user_id={account}")
                    os.makedirs(home, exist_ok=True)
                    file = open(os.path.join(home, attempt), "wb")
                for line in batch.column("value").slice(start, end - start).cast(pa.binary()).to_pylist():
                    file.write(line + b"\n")
        if file is not None:
            file.close()
            publish(file.name)
        yield pa.RecordBatch.from_pydict({"files": [written]})

    rows.select("user_id", "value").mapInArrow(write, "files bigint").agg(F.sum("files")).collect()


def write_snapshots(docs: DataFrame, root: str, file_name: str) -> str:
    """Write ``docs`` (user_id, doc) as one file per account; returns the folder."""
    rows = _spread_over_writers(docs.select("user_id", F.col("doc").alias("value")))
    return _write_accounts(rows.sortWithinPartitions("user_id"), kind_path(root, file_name))


def write_snapshot_lines(lines: DataFrame, root: str, file_name: str) -> str:
    """Write documents given as lines (user_id, part, line), one file per account; returns the folder.

    Lines go to the file in the order of their parts, and lines of the same
    part are items of a list, parted by commas. Part 0 begins a document;
    accounts without it get none. A task sorts its lines, spilling where
    needed, and streams them to the files, so no document is held as a whole.
    """
    path = kind_path(root, file_name)
    writers = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy("user_id").orderBy("part")
    comma = F.when(F.lag("part").over(in_order) == F.col("part"), ",").otherwise("")
    whole = F.first("part").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) == 0
    # With this number of partitions by user_id, accounts are spread over all writers.
    placed = lines.repartition(writers, "user_id").select("user_id", "part", F.concat(comma, "line").alias("value"), whole.alias("whole"))
    # The order that the files need, the item without a comma first; Spark keeps it when it writes.
    in_files = placed.filter("whole").sortWithinPartitions("user_id", "part", F.col("value").startswith(","))
    return _write_accounts(in_files.select("user_id", "value"), path)


def _read_local_files(spark: SparkSession, folder: str) -> DataFrame:
    """user_id, value and modified_at of every account's file under ``folder``, on a disk or mount that all tasks share.

    One task lists the names of the account folders, and all tasks share the
    reading. Hidden and empty files are passed over, as Spark's reader does.
    """

    def names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(folder) as entries:
            accounts = (int(found[1]) for e in entries if (found := re.fullmatch(r"user_id=(-?\d+)", e.name)))
            for some in batched(accounts, 10_000):
                yield pa.RecordBatch.from_pydict({"user_id": some})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("user_id", pa.int64()), ("value", pa.binary()), ("modified", pa.int64())])
        rows, size = [], 0
        for account in (a for batch in batches for a in batch.column("user_id").to_pylist()):
            with os.scandir(os.path.join(folder, f"user_id={account}")) as entries:
                files = [(e.path, e.stat()) for e in entries if not e.name.startswith((".", "_"))]
            for path, about in files:
                if about.st_size:
                    with open(path, "rb") as file:
                        rows.append({"user_id": account, "value": file.read(), "modified": about.st_mtime_ns // 1_000_000})
                    size += about.st_size
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    readers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    accounts = stored(spark.range(1, numPartitions=1).mapInArrow(names, "user_id bigint"))
    files = accounts.repartition(readers, "user_id").mapInArrow(read, "user_id bigint, value binary, modified bigint")
    return files.select("user_id", F.col("value").cast("string"), F.timestamp_millis("modified").alias("modified_at"))


def scan_snapshots(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """Read a snapshot folder back as cache rows: user_id, file_name, doc, modified_at.

    The account comes from each file's path, so a folder without accounts
    gives no rows.
    """
    path = kind_path(root, file_name)
    folder = _local_path(spark, path)
    if folder and os.path.isdir(folder):
        files = _read_local_files(spark, folder)
    else:
        files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True).select(
            F.regexp_extract("_metadata.file_path", r"/user_id=(-?\d+)/[^/]*$", 1).cast("bigint").alias("user_id"),
            "value",
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    doc = F.regexp_replace("value", r"\n$", "")
    return files.select("user_id", F.lit(file_name).alias("file_name"), doc.alias("doc"), "modified_at")


def open_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a snapshot folder, both kinds; a folder that is not there yet is made."""
    nothing = spark.createDataFrame([], "user_id bigint, doc string")
    for file_name in KINDS:
        nothing.write.mode("append").partitionBy("user_id").text(kind_path(root, file_name))
    reservations, financials = (scan_snapshots(spark, root, file_name) for file_name in KINDS)
    return reservations.unionByName(financials)


def read_reservation_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed reservations (user_id, plate, start_s, end_s) from a snapshot folder.

    Every file is decoded with the cache's strict rules; a document that
    does not decode gives no rows (``classify_cache_files`` over
    ``scan_snapshots`` tells which).
    """
    decoded = C.decode_cache_files(scan_snapshots(spark, root, C.RESERVATIONS_FILE))
    return C.convert_reservation_cache(decoded)


def read_financial_snapshots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Bills (user_id, billed_at, amount) and vouchers (user_id, granted_at, value)."""
    decoded = C.decode_cache_files(scan_snapshots(spark, root, C.FINANCIALS_FILE))
    return C.convert_bill_cache(decoded), C.convert_voucher_cache(decoded)
