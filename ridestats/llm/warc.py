"""WARC records and a Merkle audit of archive replicas.

An archive is a table of records with the file and the byte offset of each.
For an audit, every record is hashed, the records of a fixed range of offsets
are hashed together, and FANOUT neighbouring ranges at a time up to the root
of each file. Replicas compare roots first and go on only below nodes that
differ, so an intact file costs one comparison, and a damaged one leads to
the records that are missing, added or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.session import materialize

#: Bytes of an offset range, ranges of a node, and levels above the ranges.
RANGE_BYTES, FANOUT, LEVELS = 1 << 16, 16, 4

#: Bytes that a file is meant to have.
FILE_BYTES = 1 << 26


def resource_record(url: Column, date: str, content_type: str, body: Column) -> Column:
    """A WARC/1.1 resource record as binary; a null url or body counts as empty."""
    body = F.coalesce(body, F.lit(""))
    digest = F.md5(F.concat_ws("\n", url, body).cast("binary"))
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    lines = [
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        F.concat_ws("-", *parts),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
        body,
        F.lit("\r\n\r\n"),
    ]
    return F.concat(*lines).cast("binary")


def lay_out(records: DataFrame, key: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """``records`` with file and offset: files of about ``file_bytes``, filled in the order of ``key``."""
    total = records.agg(F.sum(F.octet_length("record"))).first()[0] or 0
    files = max(1, round(total / file_bytes))
    in_file = Window.partitionBy("file").orderBy(key, F.xxhash64("record"))
    before = F.sum(F.octet_length("record").cast("bigint")).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    placed = records.withColumn("file", F.pmod(F.xxhash64(key), F.lit(files)))
    return placed.withColumn("offset", F.coalesce(before, F.lit(0)))


def record_hashes(records: DataFrame) -> DataFrame:
    """file, offset and hash of each record; all that is listed at an offset is hashed together, copies counted."""
    hashed = records.select("file", "offset", F.sha2("record", 256).alias("hash")).groupBy("file", "offset", "hash").count()
    listed = F.concat_ws(":", F.col("count").cast("string"), "hash")
    return hashed.groupBy("file", "offset").agg(F.sha2(_joined(F.collect_set(listed)), 256).alias("hash"))


def _joined(hashes: Column) -> Column:
    return F.array_join(F.sort_array(hashes), "").cast("binary")


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """The levels of the trees over record hashes, ranges first: file, node and hash.

    Empty ranges have no node. The last level has one node for each file of
    up to RANGE_BYTES * FANOUT ** LEVELS bytes, and more for a longer one.
    """
    entries = hashes.select("file", F.expr(f"offset div {RANGE_BYTES}").alias("node"), F.col("offset").alias("place"), "hash")
    levels = []
    for _ in range(LEVELS + 1):
        ordered = F.sort_array(F.collect_list(F.struct("place", "hash")))
        together = F.array_join(F.transform(ordered, lambda e: F.concat_ws(":", e["place"].cast("string"), e["hash"])), "\n")
        level = materialize(entries.groupBy("file", "node").agg(F.sha2(together.cast("binary"), 256).alias("hash")))
        levels.append(level)
        entries = level.select("file", F.expr(f"node div {FANOUT}").alias("node"), F.col("node").alias("place"), "hash")
    return levels


def _different(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that only one side has or whose hashes differ, with both hashes."""
    ours, theirs = ours.withColumnRenamed("hash", "ours"), theirs.withColumnRenamed("hash", "theirs")
    return ours.join(theirs, keys, "full_outer").filter(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which ``replica`` differs from ``primary``: file, offset and status.

    Both have file, offset and record. status is 'missing' (only in the
    primary), 'added' (only in the replica) or 'changed', which includes a
    record that is listed another number of times. Equal archives,
    empty ones too, give no rows; rows with a null file or offset are in no
    archive and are left out.
    """
    sides = [materialize(record_hashes(side.filter("file is not null and offset is not null"))) for side in (primary, replica)]
    trees = [hash_tree(side) for side in sides]
    wrong = _different(trees[0][-1], trees[1][-1], ["file", "node"]).select("file", "node")
    for level in range(LEVELS - 1, -1, -1):
        parent = F.expr(f"node div {FANOUT}")
        below = [
            tree[level].withColumn("parent", parent).join(wrong.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi")
            for tree in trees
        ]
        wrong = _different(*[side.select("file", "node", "hash") for side in below], ["file", "node"])
        wrong = materialize(wrong.select("file", "node"))
    ranges = [side.withColumn("node", F.expr(f"offset div {RANGE_BYTES}")) for side in sides]
    suspects = [side.join(wrong, ["file", "node"], "left_semi").select("file", "offset", "hash") for side in ranges]
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return _different(*suspects, ["file", "offset"]).select("file", "offset", status.alias("status"))
