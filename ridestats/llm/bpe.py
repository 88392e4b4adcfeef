"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A piece of text is encoded once every prefix of it knows the last token of
its own encoding. That token is unique: it is the one whose predecessor, the
last token of the shorter prefix, stays apart from it under the merge rules.
The table of last tokens makes appends exact (only new prefixes are filled
in), and the piece's tokens are read off it from the end.

Token ids travel as ``binary``: unsigned 32-bit little-endian integers, the
layout of a training shard. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.llm.common import bound_batches

#: Splits a text into the pieces that are encoded separately.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, and a word with the white space before it. No piece
#: goes on past the end of a word, so words can be split and remembered alone.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Pieces of up to WIDEST bytes are encoded TOGETHER at a time, and texts TEXT_CHARS at a time.
WIDEST, TOGETHER, TEXT_CHARS = 40, 20_000, 1_500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

#: A contraction such as 're can form across the border of two pieces, so an edit can change two pieces before it.
PIECES_BEFORE_EDIT = 2


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PrefixEncoder:
    """Encodes and decodes with one vocabulary; instances live in the Python workers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pattern = regex.compile(PIECE_PATTERN)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        # The two tokens that each longer token is merged from. Tokens that no
        # merge leads to have no entry: they stand only for a whole piece.
        self.halves: dict[int, tuple[int, int]] = {}
        reachable = {token: rank for token, rank in ranks.items() if len(token) == 1}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                left, right = reachable.get(token[:cut]), reachable.get(token[cut:])
                if left is not None and right is not None and self._stay_apart(left, right, rank):
                    self.halves[rank] = (left, right)
                    reachable[token] = rank
                    break
        self.reachable = reachable
        self.only_whole = ranks.keys() - reachable.keys()
        self.longest = max(map(len, reachable))
        self.size_of = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_of[list(ranks.values())] = [len(token) for token in ranks]
        # Tokens by a hash of their bytes, and pairs of tokens already judged.
        self.power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(self.longest, _BASE)]))
        sums = np.array([_sum_of(token) for token in reachable], np.uint64)
        order = np.argsort(sums)
        self.sums, self.by_sum = sums[order], np.array(list(reachable.values()), np.int64)[order]
        self.some_token = np.zeros(1 << 22, bool)
        self.some_token[sums >> np.uint64(42)] = True
        self.pairs = np.full(1 << 20, 2**64 - 1, np.uint64)
        self.fits = np.zeros(1 << 20, bool)

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether ``left right`` survives all merges below rank ``until``.

        Both tokens are taken apart again at their border, latest merge
        first. At each step the two tokens at the border must not have been
        mergeable before the next merge happened. Of equal merges the left
        one goes first, hence the one more on the right side.
        """
        while True:
            merged = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if merged is not None and merged < until:
                return False
            made_left = left if left in self.halves else -1
            made_right = right if right in self.halves else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left = made_left, self.halves[left][1]
            else:
                until, right = made_right + 1, self.halves[right][0]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of the encoding of each prefix of ``piece``; the empty prefix has -1.

        ``known`` is the table of a shorter piece that ``piece`` starts with:
        only the appended bytes are worked on.
        """
        last = list(known or [-1])
        for end in range(len(last), len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = self.reachable.get(piece[start:end])
                if token is not None and (not start or self._stay_apart(last[start], token)):
                    last.append(token)
                    break
        return last

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token itself is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, end, tokens = self.last_tokens(piece), len(piece), []
        while end:
            tokens.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return tokens[::-1]

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text."""
        pieces = self.pattern.findall(text)
        return b"".join(struct.pack(f"<{len(t)}I", *t) for t in (self.encode_piece(p.encode()) for p in pieces))

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of many texts; each distinct word among them is encoded once.

        Where no space follows other white space, every space begins a word,
        and Arrow splits the texts. The others are split by WORD_PATTERN.
        """
        column = pa.array(texts, pa.string())
        spaced = pc.match_substring_regex(column, f"[{_SPACE}] ").to_numpy(zero_copy_only=False)
        out = np.empty(len(texts), object)
        if spaced.any():
            words = [WORD_PATTERN.findall(texts[i]) for i in np.flatnonzero(spaced)]
            coded = pa.array(list(chain.from_iterable(words)), pa.string()).dictionary_encode()
            codes = coded.indices.to_numpy().astype(np.int64)
            out[spaced] = self._encode_words(coded.dictionary.to_pylist(), codes, [len(w) for w in words])
        if not spaced.all():
            parts = pc.split_pattern(column.filter(pa.array(~spaced)), " ")
            coded = parts.flatten().dictionary_encode()
            words = [" " + word for word in coded.dictionary.to_pylist()]
            codes = coded.indices.to_numpy().astype(np.int64)
            counts = pc.list_value_length(parts).to_numpy()
            # The first word of a text has no space before it.
            firsts = np.cumsum(counts) - counts
            plain: dict[str, int] = {}
            codes[firsts] = [len(words) + plain.setdefault(words[code][1:], len(plain)) for code in codes[firsts]]
            out[~spaced] = self._encode_words(words + list(plain), codes, counts)
        return out.tolist()

    def _encode_words(self, words: list[str], codes: np.ndarray, lengths) -> list[bytes]:
        """Packed token ids of texts given as numbers of ``words`` one after the other."""
        numbers: dict[str, int] = {}
        pieces, counts = [], []
        for word in words:
            if word.isalpha() or word[:1] == " " and word[1:].isalpha():
                pieces.append(numbers.setdefault(word, len(numbers)))
                counts.append(1)
            else:
                found = self.pattern.findall(word)
                pieces += [numbers.setdefault(piece, len(numbers)) for piece in found]
                counts.append(len(found))
        of_piece = self._encode_pieces([piece.encode() for piece in numbers])
        of_word = _gather(*of_piece, np.array(pieces, np.int64))
        at = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
        ends = np.concatenate([[0], np.cumsum(of_word[1])])
        of_word = of_word[0], ends[at[1:]] - ends[at[:-1]]
        ids, sizes = _gather(*of_word, codes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])] * 4
        packed = ids.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after the other, and the number of each."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        counts = np.zeros(len(pieces), np.int64)
        found = []
        alone = np.array([size > WIDEST or piece in self.only_whole for piece, size in zip(pieces, sizes, strict=True)], bool)
        for i in np.flatnonzero(alone):
            tokens = np.array(self.encode_piece(pieces[i]), np.int64)
            counts[i] = len(tokens)
            found.append((np.full(len(tokens), i), np.arange(len(tokens)), tokens))
        together = np.flatnonzero(~alone)
        together = together[np.argsort(-sizes[together], kind="stable")]
        for start in range(0, len(together), TOGETHER):
            some = together[start : start + TOGETHER]
            last, end = self._last_tokens_together([pieces[i] for i in some], sizes[some]), sizes[some].copy()
            row = np.arange(len(some))
            steps = []
            while len(row):
                token = last[end[row], row]
                steps.append((row, token))
                end[row] -= self.size_of[token]
                row = row[end[row] > 0]
            for step, (row, token) in enumerate(steps):
                counts[some[row]] += 1
                found.append((some[row], np.full(len(row), -1 - step), token))
        if not found:
            return np.zeros(0, np.int64), counts
        piece, place, token = (np.concatenate(x) for x in zip(*found, strict=True))
        begin = np.cumsum(counts) - counts
        ids = np.empty(len(token), np.int64)
        ids[begin[piece] + np.where(place < 0, counts[piece] + place, place)] = token
        return ids, counts

    def _last_tokens_together(self, pieces: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """The tables of last tokens of many pieces, the longest first: a row for each prefix length."""
        width = int(sizes[0])
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width).T
        sums = np.zeros((width + 1, len(pieces)), np.uint64)
        last = np.full((width + 1, len(pieces)), -1, np.int64)
        for end in range(1, width + 1):
            sums[end] = sums[end - 1] * _BASE + _BYTE[text[end - 1]]
            left = np.arange(np.searchsorted(-sizes, -end, side="right"))
            for size in range(1, min(end, self.longest) + 1):
                if not len(left):
                    break
                token = self._token_of(sums[end, left] - sums[end - size, left] * self.power[size])
                fits = token >= 0
                if size < end:
                    known = np.flatnonzero(fits)
                    fits[known] = self._pairs_fit(last[end - size, left[known]], token[known])
                last[end, left[fits]] = token[fits]
                left = left[~fits]
        return last

    def _token_of(self, sums: np.ndarray) -> np.ndarray:
        """Tokens by the hash of their bytes, -1 where there is none."""
        token = np.full(len(sums), -1, np.int64)
        maybe = np.flatnonzero(self.some_token[sums >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.sums, sums[maybe]), len(self.sums) - 1)
        token[maybe] = np.where(self.sums[at] == sums[maybe], self.by_sum[at], -1)
        return token

    def _pairs_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pairs of tokens stay apart; answers are remembered in a table of fixed size."""
        pair = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = (pair * _BASE >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            distinct, inverse = np.unique(pair[new], return_inverse=True)
            answers = np.array([self._stay_apart(int(p) >> 32, int(p) & 0xFFFFFFFF) for p in distinct], bool)
            fits = self.fits[slot]
            fits[new] = answers[inverse]
            self.pairs[slot[new]], self.fits[slot[new]] = pair[new], fits[new]
            # Of two pairs with the same slot the last one stays, with its answer.
            return fits
        return self.fits[slot]

    def decode(self, tokens: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(tokens, "<u4").tolist()))

    def replace(self, text: str, tokens: bytes, start: int, stop: int, new: str) -> tuple[str, bytes]:
        """The text with ``text[start:stop]`` replaced by ``new``, and its tokens.

        ``tokens`` are those of ``text``. Pieces are encoded anew from two
        before the edit up to the first border, behind the edit, that old and
        new text share; an append is an edit at the end.
        """
        changed = text[:start] + new + text[stop:]
        # A piece ahead of the edit: walk whole pieces, remembering the last few starts.
        starts = [0] * (PIECES_BEFORE_EDIT + 1)
        for match in self.pattern.finditer(text):
            if match.end() >= start:
                starts.append(match.start())
                break
            starts.append(match.start())
        begin = starts[-1 - PIECES_BEFORE_EDIT]
        shift = len(changed) - len(text)
        old_borders = (m.start() for m in self.pattern.finditer(text, begin) if m.start() >= stop)
        border, middle, end = next(old_borders, len(text)), [], len(changed)
        for match in self.pattern.finditer(changed, begin):
            while border + shift < match.start():
                border = next(old_borders, len(text))
            if match.start() >= start + len(new) and border + shift == match.start():
                end = match.start()
                break
            middle.append(self.encode(match.group()))
        sizes = np.cumsum([0] + [len(self.bytes_of[t]) for t in np.frombuffer(tokens, "<u4").tolist()])
        head = int(np.searchsorted(sizes, len(text[:begin].encode())))
        tail = int(np.searchsorted(sizes, len(text[: end - shift].encode())))
        return changed, tokens[: 4 * head] + b"".join(middle) + tokens[4 * tail :]


def _gather(ids: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` with these numbers one after the other, and their sizes."""
    sizes = counts[chosen]
    shift = (np.cumsum(counts) - counts)[chosen] - (np.cumsum(sizes) - sizes)
    return ids[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes


def _sum_of(token: bytes) -> int:
    total = 0
    for byte in token:
        total = (total * int(_BASE) + int(_BYTE[byte])) % 2**64
    return total


_encoders: dict[str, PrefixEncoder] = {}


def _encoder(name: str, shared) -> PrefixEncoder:
    """The worker's encoder for a broadcast vocabulary, built once per Python process."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = PrefixEncoder(shared.value)
    return _encoders[name]


class Tokenizer:
    """Column functions that encode texts and decode tokens with one vocabulary.

    The vocabulary, a file of fixed size whatever the corpus, is broadcast.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        bound_batches(spark)
        shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(name, shared)
            for texts in batches:
                done: list[bytes] = []
                sizes = np.cumsum([len(text or "") for text in texts]) // TEXT_CHARS
                for _, some in texts.groupby(sizes, sort=True):
                    done += encoder.encode_texts([text or "" for text in some])
                # Arrow keeps freed memory, which adds up over the workers of an executor.
                pa.default_memory_pool().release_unused()
                yield pd.Series(done, dtype=object)

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(name, shared)
            for rows in batches:
                yield pd.Series([encoder.decode(tokens or b"") for tokens in rows], dtype=object)

        self._encode, self._decode = encode, decode

    def encode(self, docs: DataFrame, text: str = "text", into: str = "tokens") -> DataFrame:
        """``docs`` with the packed token ids of ``text`` in column ``into`` (replaced if it exists)."""
        return docs.withColumn(into, self._encode(F.col(text)))

    def decode(self, rows: DataFrame, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
        """``rows`` with the UTF-8 bytes of ``tokens`` in column ``into`` (replaced if it exists)."""
        return rows.withColumn(into, self._decode(F.col(tokens)))
