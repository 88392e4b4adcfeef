"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Each batch of documents adds a run: one row for each long line, by its hash,
with the number of documents that hold it and the largest id among them. When
a level has FAN_IN runs, they are merged into one run of the next level, so a
line is rewritten only as often as there are levels. Which lines go, and which
document keeps one, is known only when all batches are counted. So documents
are cleaned after that, by joining them with the repeated lines of all runs.

Only hashes and ids are stored and shuffled for the runs, and counts are added
up before the shuffle, so a line that a third of all documents hold is one row
of each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from ridestats.llm.common import bound_batches, unused
from ridestats.session import work_dir

#: Shorter lines, in code points without the white space around them, are never removed.
LEAST_LENGTH = 40

#: Documents that must hold a line before it is removed.
LEAST_DOCUMENTS = 5

#: Runs of a level that are merged into one of the next.
FAN_IN = 4

#: Batches that a whole corpus is added in.
BATCHES = 4

WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: str) -> bytes | None:
    """128-bit hash of a line without outer white space and ASCII case; None for a short line."""
    line = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= LEAST_LENGTH else None


@F.pandas_udf(ArrayType(BinaryType()))
def line_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct keys of a text's long lines."""
    for texts in batches:
        yield pd.Series([list({line_key(x) for x in (text or "").split("\n")} - {None}) for text in texts], dtype=object)


class LineRuns:
    """Runs of line hashes under the folder ``root``, by level.

    ``levels`` holds the paths of the current runs; pass it on to go on with
    the runs of an earlier job. Merged runs stay on disk.
    """

    def __init__(self, spark: SparkSession, root: str, levels: list[list[str]] | None = None):
        self.spark, self.root = spark, root
        self.levels = [list(runs) for runs in levels or [[]]]
        self._written = sum(map(len, self.levels))

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch (doc_id, text) as a run, and merge levels that are full.

        Each row counts as a document, so a document must be in one batch only.
        """
        lines = batch.select("doc_id", F.explode(line_keys("text")).alias("key"))
        self._write(0, lines.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc")))
        level = 0
        while len(self.levels[level]) >= FAN_IN:
            merged, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._merged(merged))
            level += 1

    def _write(self, level: int, run: DataFrame) -> None:
        path = f"{self.root}/level-{level}/run-{self._written}"
        self._written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("key binary, documents bigint, last_doc bigint").parquet(*paths)
        return runs.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))

    def repeated(self, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
        """The lines that at least so many documents hold: key, documents, last_doc."""
        return self._merged([path for runs in self.levels for path in runs]).filter(
            F.col("documents") >= least_documents
        )


def remove_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``repeated``, except in the last document that holds each.

    Adds n_lines (before removal) and n_dropped, replacing columns of these
    names. A null or empty text is one empty line and stays as it is. A null
    doc_id comes before all others; rows with equal ids are treated alike.
    """
    docs = docs.drop("n_lines", "n_dropped")
    owner, gone, result = unused(docs, "owner"), unused(docs, "gone"), unused(docs, "result")
    earlier = F.col("last_doc").isNotNull() & (F.col(owner).isNull() | (F.col(owner) < F.col("last_doc")))
    lines = docs.select(F.col("doc_id").alias(owner), F.explode(line_keys("text")).alias("line"))
    found = lines.join(repeated, (F.col("line") == F.col("key")) & earlier, "left_semi")
    found = found.groupBy(owner).agg(F.collect_set("line").alias(gone))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, dropped in zip(texts, keys, strict=True):
            lines = (text or "").split("\n")
            if dropped is None or not len(dropped):
                rows.append((text, len(lines), 0))
                continue
            unwanted = set(map(bytes, dropped))
            kept = [line for line in lines if line_key(line) not in unwanted]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    cleaned = docs.join(found, F.col("doc_id").eqNullSafe(F.col(owner)), "left").withColumn(result, without("text", gone))
    return cleaned.select(
        *[F.col(f"{result}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        f"{result}.n_lines",
        f"{result}.n_dropped",
    )


def dedup_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """A whole corpus without its repeated lines: all batches are added, then all documents cleaned."""
    bound_batches(docs.sparkSession)
    runs = LineRuns(docs.sparkSession, work_dir(docs.sparkSession, "line-runs"))
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for number in range(batches):
        runs.add(docs.select("doc_id", "text").filter(batch == number))
    return remove_lines(docs, runs.repeated())
