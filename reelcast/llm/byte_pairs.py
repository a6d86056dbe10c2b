"""Byte-level BPE encoding and decoding with a public rank file.

Encoding looks up in two tiers. A minimal perfect hash resolves whole pre-tokens that are already
in the vocabulary. The others are merged from single bytes: a heap yields the pair of lowest rank
among linked pieces until no neighbouring pieces form a token.

Ids are packed as little-endian unsigned 32-bit integers in a binary column, which is a quarter of
the work of an array column for Spark to move; :func:`unpack_ids` makes an array of them.
"""

from __future__ import annotations

import base64
from functools import cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.pretokens import MULTIPLIER, encode_texts, gather

# Distinct pre-tokens outside the vocabulary that a worker remembers between batches (about 60 MB).
REMEMBERED = 300_000


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes, read by Spark so that any store it knows will do."""
    try:
        with open(path, "rb") as file:
            return file.read()
    except FileNotFoundError:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def hash_text(text: str) -> int:
    """The hash that the splitter gives a pre-token."""
    total, power = 0, 1
    for character in text:
        total += (ord(character) + 1) * power
        power = power * MULTIPLIER % 2**64
    return total % 2**64


class PerfectHash:
    """A minimal perfect hash of 64-bit keys: n keys fill n slots, found with one displacement each."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.buckets = max(1, self.size // 3)
        self.shift = np.zeros(self.buckets, np.uint64)
        self.slots = np.full(self.size, -1, np.int64)
        bucket = self._mix(keys, np.uint64(0)) % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if self.size else []
        for group in sorted(members, key=len, reverse=True):
            own, trial = keys[group], 1
            while True:
                trials = np.arange(trial, trial + 64, dtype=np.uint64)
                places = (self._mix(own[None, :], trials[:, None]) % np.uint64(self.size)).astype(np.int64)
                free = (self.slots[places] < 0).all(axis=1)
                if len(group) > 1:
                    free &= (np.diff(np.sort(places, axis=1), axis=1) > 0).all(axis=1)
                if free.any():
                    pick = int(free.argmax())
                    self.shift[int(bucket[group[0]])] = trials[pick]
                    self.slots[places[pick]] = group
                    break
                trial += 64

    @staticmethod
    def _mix(keys: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
        mixed = keys ^ (seed * np.uint64(0xD6E8FEB86659FD93))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For each key the only position of the built keys that can equal it."""
        if not self.size:
            return np.full(len(keys), -1)
        shift = self.shift[(self._mix(keys, np.uint64(0)) % np.uint64(self.buckets)).astype(np.int64)]
        return self.slots[(self._mix(keys, shift) % np.uint64(self.size)).astype(np.int64)]


class BytePairs:
    """A vocabulary from the lines ``<base64 token> <rank>``."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ranks.items()}
        lengths = np.zeros(max(tokens, default=-1) + 1, np.int64)
        for rank, token in tokens.items():
            lengths[rank] = len(token)
        self.token_lengths, self.token_offsets = lengths, np.cumsum(lengths) - lengths
        self.token_bytes = np.frombuffer(b"".join(tokens[r] for r in sorted(tokens)), np.uint8)
        self.words, self.word_ids = [], []
        for token, rank in self.ranks.items():
            try:
                self.words.append(token.decode())
                self.word_ids.append(np.uint32(rank).tobytes())
            except UnicodeDecodeError:
                pass  # part of a character: no pre-token can equal it
        self.hashes = np.array([hash_text(w) for w in self.words], np.uint64)
        self.index = PerfectHash(self.hashes)
        self.remembered: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbouring pieces, lowest rank first and leftmost among equals."""
        rank_of, n = self.ranks.get, len(word)
        if (whole := rank_of(word)) is not None:
            return [whole]
        # Piece i covers word[i:after[i]]; a piece that was merged into the one before it has after[i] = 0.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = after[i]
            if not middle or middle >= stop or after[middle] != stop:
                continue  # one of the two pieces has been merged meanwhile
            after[i], after[middle], before[stop] = stop, 0, i
            if stop < n and (rank := rank_of(word[i:after[stop]])) is not None:
                heappush(heap, (rank, i, after[stop]))
            if i and (rank := rank_of(word[before[i]:stop])) is not None:
                heappush(heap, (rank, before[i], stop))
        pieces, i = [], 0
        while i < n:
            pieces.append(rank_of(word[i:after[i]]))
            i = after[i]
        return pieces

    def encode_distinct(self, words: list[str], hashes: np.ndarray) -> list[bytes]:
        found, known = self.index.find(hashes), self.remembered
        hit = (found >= 0) & (self.hashes[found] == hashes) if self.words else np.zeros(len(words), bool)
        out = []
        for word, at in zip(words, np.where(hit, found, -1).tolist()):
            if at >= 0 and self.words[at] == word:
                out.append(self.word_ids[at])
                continue
            ids = known.get(word)
            if ids is None:
                ids = pack("<%dI" % len(merged := self.merge(word.encode("utf-8", "replace"))), *merged)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(word) < 100:
                    known[word] = ids
            out.append(ids)
        return out

    def decode(self, ids: list[bytes | None]) -> list[bytes | None]:
        flat = np.frombuffer(b"".join(x or b"" for x in ids), np.uint32)
        lengths = self.token_lengths[flat]
        data = self.token_bytes[gather(self.token_offsets[flat], lengths)].tobytes()
        stops = np.append(0, np.cumsum(lengths))[np.cumsum([len(x or b"") // 4 for x in ids])].tolist()
        return [None if x is None else data[a:b] for x, a, b in zip(ids, [0, *stops[:-1]], stops)]


@cache
def _vocabulary(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


# Rows whose ids or bytes are made at once, to bound the memory of a batch of long texts.
ROWS_AT_ONCE = 500


def with_token_ids(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of each whole text, encoded without special tokens.

    A null or empty text has no ids (an empty binary value). A column named like ``ids`` is
    replaced. All other columns and rows, repeated ones included, stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        return pa.array(encode_texts(texts.to_pylist(), vocabulary.encode_distinct), pa.binary())

    return df.withColumn(ids, encode(F.col(text)))


def with_decoded_bytes(df: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give null.

    The bytes are a binary column, because a cut token sequence need not be valid UTF-8; cast it to
    string for text. A column named like ``decoded`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        vocabulary, out = _vocabulary(shared.value), []
        for at in range(0, len(packed), ROWS_AT_ONCE):
            out += vocabulary.decode(packed.slice(at, ROWS_AT_ONCE).to_pylist())
        return pa.array(out, pa.binary())

    return df.withColumn(decoded, decode(F.col(ids)))


def unpack_ids(packed: Column) -> Column:
    """Packed ids as an array of long, with SQL functions only."""
    code = F.hex(packed)

    def number(i):
        octets = [F.substring(code, i * 8 + 1 + 2 * k, F.lit(2)) for k in (3, 2, 1, 0)]
        return F.conv(F.concat(*octets), 16, 10).cast("long")

    count = F.octet_length(packed) / 4
    return F.when(count == 0, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(0), (count - 1).cast("int")), number))
