"""Document fingerprints from statistically improbable features.

A window of bytes at the start of each word is a candidate feature. In bytes
without spaces that are longer than a window, as in Chinese or minified code,
the bytes themselves choose where more windows begin. So all of a text but its
white space lies in windows. These are ranked by how rare their entropy is in
the corpus; the rarest of each stretch of neighbours is selected, so an edit
changes only the features next to it. A text's very rarest windows are always
selected, so a short one has features too. Selected windows go into a chain of
Bloom filters of fixed size, which is the fingerprint. Two fingerprints are
compared by the bits that their filters share, beyond those that chance would
give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.llm.common import fold_sums

#: Bytes of a window, and neighbouring windows that elect the rarest among them.
WINDOW, NEIGHBOURS = 16, 6

#: Leading hash bits that are zero where a window begins within unspaced bytes: about one place in eight.
PLACE_BITS = 3

#: A window is selected if so many of the stretches that hold it elect it.
LEAST_VOTES = 3

#: So many of the rarest windows of a text are selected without votes, or all if it has fewer.
LEAST_FEATURES = 2 * NEIGHBOURS - 1

#: Bits of a Bloom filter, bits set for each feature, and features after which the next filter begins.
FILTER_BITS, HASHES, FILTER_FEATURES = 1024, 5, 64

#: Classes that entropies are sorted into.
CLASSES = 64

#: Bytes of text that are worked on at a time, and documents in a range of neighbours.
CHUNK_BYTES, RANGE_DOCUMENTS = 1 << 20, 2_000

_LOG = np.log2(np.maximum(np.arange(WINDOW + 1), 1)).astype(np.float32)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _between(starts: np.ndarray, owner: np.ndarray, step: int) -> np.ndarray:
    """Every ``step``-th place after each start that is over a window away from the next one of its document."""
    far = np.flatnonzero((np.diff(starts) > WINDOW) & (owner[1:] == owner[:-1]))
    places = (starts[far + 1] - starts[far] - 1) // step
    number = np.arange(int(places.sum())) - np.repeat(np.cumsum(places) - places, places)
    return np.repeat(starts[far], places) + step * (number + 1)


def _chosen(words: np.ndarray) -> np.ndarray:
    return (words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACE_BITS) == 0


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and entropy class of each window of some texts.

    Windows begin with a word or within a long one, and lie within the text,
    the last one at its end; a text too short for that has one window, padded
    with zeros. An empty text has none.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(t + bytes(WINDOW) for t in texts) + bytes(8), np.uint8)
    begins = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    space = _SPACE[data]
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    owner = np.searchsorted(begins, starts, side="right") - 1
    inside = (starts + WINDOW <= begins[owner] + sizes[owner]) & (starts > begins[owner])
    full = np.flatnonzero(sizes)
    last = (begins + sizes - WINDOW)[sizes > WINDOW]

    def placed(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.sort(starts, kind="stable")
        starts = starts[np.diff(starts, prepend=-1) > 0]
        return starts, full[np.searchsorted(begins[full], starts, side="right") - 1]

    starts, owner = placed(np.concatenate([begins[full], starts[inside], last]))
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    # Places chosen by their bytes are found again after an edit elsewhere. Where there are none
    # for a while, as in a run of one repeated byte, windows adjoin.
    places = _between(starts, owner, 1)
    places = places[~space[places]]
    places = places[_chosen(words[places])]
    starts, owner = placed(np.concatenate([starts, places[~_chosen(words[places - 1])]]))
    places = _between(starts, owner, WINDOW)
    starts, owner = placed(np.concatenate([starts, places[~space[places]]]))
    low, high = words[starts], words[starts + 8]
    hashed = (low * np.uint64(0x9E3779B97F4A7C15)) ^ ((high ^ (low >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F))
    hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    entropy = np.empty(len(starts), np.uint8)
    for at in range(0, len(starts), 1 << 14):
        here = slice(at, at + (1 << 14))
        columns = np.ascontiguousarray(np.column_stack([low[here], high[here]]).view(np.uint8).T)
        counts = np.ones_like(columns)
        for i in range(WINDOW):
            for j in range(i):
                same = (columns[i] == columns[j]).view(np.uint8)
                counts[i] += same
                counts[j] += same
        bits = np.log2(WINDOW) - _LOG[counts].sum(axis=0) / WINDOW
        entropy[here] = np.minimum(CLASSES - 1, bits * (CLASSES / np.log2(WINDOW))).astype(np.uint8)
    return owner, hashed, entropy


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy class over all windows of ``docs`` (text), the rarest first.

    Fingerprints are comparable if they were made with the same ranks.
    """

    def count(batches):
        total = np.zeros(CLASSES)
        for batch in batches:
            for chunk in _chunks([(t or "").encode() for t in batch["text"]]):
                total += np.bincount(_windows(chunk)[2], minlength=CLASSES)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    counts = fold_sums(docs.select("text").mapInPandas(count, "sums binary"), CLASSES)
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64)


def fingerprint(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The filters of each text, as rows of bytes; an empty text has no filter."""
    return [filters for chunk in _chunks(texts) for filters in _fingerprint(chunk, ranks)]


def _rarest(owner: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Places of the first LEAST_FEATURES different windows of each document by ``order``."""
    places = np.lexsort((order, owner))
    owner, order = owner[places], order[places]
    begins = np.diff(owner, prepend=-1) > 0
    new = begins | (np.diff(order, prepend=order[:1]) != 0)
    number = np.cumsum(new)
    number -= np.maximum.accumulate(np.where(begins, number, 0))
    return places[new & (number < LEAST_FEATURES)]


def _fingerprint(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    owner, hashed, entropy = _windows(texts)
    n = len(owner)
    votes = np.zeros(n, np.uint8)
    # Equally rare windows are told apart by their hash, so that the choice depends on content alone.
    order = ranks[entropy] << np.uint64(56) | hashed >> np.uint64(8)
    if n >= NEIGHBOURS:
        stretches = n - NEIGHBOURS + 1
        least = order[:stretches].copy()
        for i in range(1, NEIGHBOURS):
            np.minimum(least, order[i : i + stretches], out=least)
        whole = owner[:stretches] == owner[NEIGHBOURS - 1 :]
        for i in range(NEIGHBOURS):
            votes[i : i + stretches] += (order[i : i + stretches] == least) & whole
    selected = votes >= LEAST_VOTES
    selected[_rarest(owner, order)] = True
    owner, hashed = owner[selected], hashed[selected]
    features = np.bincount(owner, minlength=len(texts))
    filters = -(-features // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    place = np.arange(len(owner)) - (np.cumsum(features) - features)[owner]
    row = first[owner] + place // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for i in range(HASHES):
        bits[row, (hashed >> np.uint64(10 * i)).astype(np.int64) % FILTER_BITS] = True
    return np.split(np.packbits(bits, axis=1), np.cumsum(filters)[:-1])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two fingerprints from 0 to 1; two empty ones are alike.

    Each filter of the shorter chain is held against its best match in the
    other, by shared bits between those expected by chance (0) and all (1).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) == len(b):
        return (_one_way(a, b) + _one_way(b, a)) / 2
    return _one_way(a, b) if len(a) < len(b) else _one_way(b, a)


def _one_way(a: np.ndarray, b: np.ndarray) -> float:
    in_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = weight = 0.0
    for row in a:
        own = int(np.bitwise_count(row).sum(dtype=np.int64))
        shared = np.bitwise_count(b & row).sum(axis=1, dtype=np.int64)
        chance, most = own * in_b / FILTER_BITS, np.minimum(own, in_b)
        total += own * float(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
        weight += own
    return min(1.0, total / weight)


def with_next(docs: DataFrame, documents: int) -> DataFrame:
    """``docs`` (doc_id, text) dealt by ranges of ids, each followed by a copy of the next range's first row.

    Adds ``part`` and ``ahead`` (true for the copies); within a part, rows
    are sorted by ahead, then doc_id. A null id comes first. The last range
    is followed by the first row of all. ``documents`` is the size of ``docs``.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"))
    parts = max(1, documents // RANGE_DOCUMENTS)
    shares = [i / parts for i in range(1, parts)]
    borders = np.unique(np.array(ids.approxQuantile("id", shares, 0.1 / parts) if shares else [], float))

    @F.pandas_udf("int")
    def part_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, values.to_numpy(float), side="right").astype(np.int32))

    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("id")).withColumn("part", part_of("id"))
    firsts = rows.groupBy("part").agg(F.min("id").alias("first"))
    in_order = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(in_order), F.max("part").over(Window.partitionBy()))
    copies = rows.drop("part").join(F.broadcast(firsts.select("first", before.alias("part"))), F.col("id") == F.col("first"))
    columns = ["doc_id", "text", "id", "part"]
    both = rows.select(*columns, F.lit(False).alias("ahead")).union(copies.select(*columns, F.lit(True)))
    return (
        both.repartition("part")
        .sortWithinPartitions("part", "ahead", "id", F.xxhash64("text"))
        .select("doc_id", "text", "part", "ahead")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document and of an edit of it, and how alike they and the next document are.

    The edit replaces the last quarter of the code points by the beginning
    of the next document by id. Returns doc_id, n_chars, fingerprint,
    edited (the edited text's bytes), edited_fingerprint, near_edited and
    near_next. A null text counts as empty. Rows with equal ids follow each
    other; a single document is followed by itself.
    """
    ranks, total = entropy_ranks(docs), docs.count()
    schema = (
        "doc_id bigint, n_chars bigint, edited binary, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(batches):
        held = None
        for batch in batches:
            rows = list(zip(batch["doc_id"], batch["text"], batch["part"], batch["ahead"], strict=True))
            rows = ([held] if held else []) + rows
            held = rows[-1]
            # Every row but the copies is compared with the row behind it.
            pairs = [(a[0], a[1] or "", b[1] or "") for a, b in zip(rows, rows[1:], strict=False) if not a[3]]
            for at in range(0, len(pairs), 256):
                yield _compare(pairs[at : at + 256], ranks)

    return with_next(docs, total).mapInPandas(compare, schema)


def _compare(pairs: list[tuple], ranks: np.ndarray) -> pd.DataFrame:
    texts = [own for _, own, _ in pairs]
    edited = [(t[: len(t) - len(t) // 4] + after[: len(t) // 4]).encode() for t, (_, _, after) in zip(texts, pairs, strict=True)]
    # The next document is mostly the next pair's own; only breaks in the order need one more.
    own = fingerprint([t.encode() for t in texts], ranks)
    breaks = [i for i, (_, _, after) in enumerate(pairs) if i + 1 == len(pairs) or after != texts[i + 1]]
    others = dict(zip(breaks, fingerprint([pairs[i][2].encode() for i in breaks], ranks), strict=True))
    changed = fingerprint(edited, ranks)
    string = [base64.b64encode(f.tobytes()).decode() for f in own]
    return pd.DataFrame(
        {
            "doc_id": pd.array([None if pd.isna(i) else int(i) for i, _, _ in pairs], "Int64"),
            "n_chars": [len(t) for t in texts],
            "edited": edited,
            "fingerprint": string,
            "edited_fingerprint": [base64.b64encode(f.tobytes()).decode() for f in changed],
            "near_edited": [likeness(a, b) for a, b in zip(own, changed, strict=True)],
            "near_next": [likeness(a, others[i] if i in others else own[i + 1]) for i, a in enumerate(own)],
        }
    )
