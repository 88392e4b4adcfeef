"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.llm.shingles import mix

#: Bits of an id filter, whatever the number of ids.
FILTER_BITS = 1 << 23

#: Bytes of a batch of rows that Spark sends to Python.
BATCH_BYTES = 8 << 20

#: Tasks that partial sums are added up in.
FOLDS = 4


def bound_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in batches of at most BATCH_BYTES.

    Whole texts and packed vectors are large, and a batch exists several times
    at once: in Spark, in Arrow and as Python objects. A lower setting stays.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = spark.conf.get(setting)
    if not now.rstrip("b").isdigit() or not 0 < int(now.rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """One row per labelled document: doc_id and ``label`` (0 or 1); unlabelled rows are left out."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )


def id_remainder(modulus: int, doc_id: str = "doc_id"):
    """crc32 of the decimal document id, modulo ``modulus``: a fold that needs no stored split."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold_sums(partials: DataFrame, size: int) -> np.ndarray:
    """Sum of the float arrays in column ``sums`` (binary), one for each partition of a large table.

    They are added up in a few tasks first, so the driver gets FOLDS arrays
    however many partitions there are.
    """

    def add(batches):
        total = np.zeros(size)
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    rows = partials.repartition(FOLDS).mapInPandas(add, "sums binary").collect()
    return np.sum([np.zeros(size), *(np.frombuffer(row["sums"]) for row in rows)], axis=0)


def id_filter(chosen: DataFrame):
    """A column function that is true for every id in ``chosen`` (id), and for few others.

    It sorts most rows out where they are read, so that the join which
    decides moves few texts. The filter has a fixed size: with very many ids
    it lets more pass, never fewer. A null id gives false.
    """

    def places(ids: pd.Series) -> np.ndarray:
        return (mix(ids.to_numpy(np.int64).view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)

    def set_bits(batches):
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[places(batch["id"])] = True
        yield pd.DataFrame({"bits": [np.packbits(bits).tobytes()]})

    def either(batches):
        total = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            for bits in batch["bits"]:
                total |= np.frombuffer(bits, np.uint8)
        yield pd.DataFrame({"bits": [total.tobytes()]})

    parts = chosen.select("id").mapInPandas(set_bits, "bits binary").repartition(FOLDS).mapInPandas(either, "bits binary")
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        bits |= np.frombuffer(row["bits"], np.uint8)
    shared = chosen.sparkSession.sparkContext.broadcast(bits.tobytes())

    @F.pandas_udf("boolean")
    def maybe(ids: pd.Series) -> pd.Series:
        place = places(ids.fillna(0))
        found = (np.frombuffer(shared.value, np.uint8)[place >> 3] >> (7 - (place & 7))) & 1
        return pd.Series((found == 1) & ids.notna().to_numpy())

    return maybe
