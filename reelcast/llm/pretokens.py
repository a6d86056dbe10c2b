"""Split texts into the pre-tokens of a byte-level BPE vocabulary, whole batches at a time.

The split pattern is the one the vocabularies were trained with::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every boundary of that pattern depends only on the classes of neighbouring characters, so numpy
finds all boundaries of a batch in a few passes. Natural text repeats its pre-tokens, so they are
then numbered by content and only each distinct one is encoded.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd

LETTER, NUMBER, OTHER, SPACE, BREAK = range(5)

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]

# Characters handled together; bounds the working memory of a task to some 100 MB.
CHUNK_CHARS = 1_000_000

# An odd multiplier, so that its powers have inverses modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15


@cache
def _classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    kinds = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)], np.uint8)
    table[kinds == ord("L")] = LETTER
    table[kinds == ord("N")] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table


_powers = np.ones((2, 1), np.uint64)


def _powers_of(n: int) -> np.ndarray:
    """Powers 0..n-1 of the multiplier and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        base = np.array([[MULTIPLIER], [pow(MULTIPLIER, -1, 2**64)]], np.uint64)
        steps = np.repeat(base, n, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


def _boundaries(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """First positions of all pre-tokens; each break is a token of its own."""
    kind = _classes()[points]
    kind[breaks] = BREAK
    starts = np.ones(len(points), bool)
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    # A blank belongs to the word, number or symbols after it; other white space before them stands alone.
    starts[1:] &= ~((points[:-1] == 0x20) & (kind[:-1] == SPACE) & (kind[1:] < SPACE))
    starts[:-1] |= (kind[:-1] == SPACE) & (kind[1:] < SPACE)
    starts[breaks] = True
    starts[breaks[:-1] + 1] = True
    quotes = np.flatnonzero(points == 0x27)
    quotes = quotes[starts[quotes] & (kind[np.minimum(quotes + 1, len(points) - 1)] == LETTER)]
    if len(quotes):
        one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        starts[quotes[short | long] + 1] = False
        starts[quotes[short] + 2] = True
        starts[quotes[long] + 3] = True
    return np.flatnonzero(starts)


def _number_by_content(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the number of its content, and for each number its first token and its hash."""
    n = len(points)
    powers, inverses = _powers_of(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    ends = np.append(starts[1:], n)
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    codes, distinct = pd.factorize(hashes)
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    # Equal hashes nearly always mean equal tokens; compare the characters, so that it is certain.
    lengths = ends - starts
    other = first[codes]
    wrong = lengths != lengths[other]
    same = np.where(wrong, 0, starts[other] - starts)
    differs = points[np.arange(n) + np.repeat(same, lengths)] != points
    wrong |= np.logical_or.reduceat(differs, starts)
    odd = np.flatnonzero(wrong)
    codes[odd] = len(distinct) + np.arange(len(odd))
    return codes, np.append(first, odd), np.append(np.asarray(distinct, np.uint64), hashes[odd])


_SEAM = re.compile(r"(?<=\S) (?=\S)")


def _pieces(text: str, limit: int) -> Iterator[str]:
    """Cut a very long text before single blanks between words, where a pre-token always starts."""
    at = 0
    while len(text) - at > limit and (seam := _SEAM.search(text, at + limit)):
        yield text[at:seam.start()]
        at = seam.start()
    yield text[at:] if at else text


def gather(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs that begin at ``offsets``, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(offsets - before, lengths)


def encode_texts(texts: list[str | None], encode: Callable[[list[str], np.ndarray], list[bytes]]) -> Iterator[bytes]:
    """The token ids of each text as little-endian unsigned 32-bit integers; none for null.

    ``encode`` gets distinct pre-tokens with a hash of each and returns their ids in that form.
    """
    chunk: list[str] = []
    owners: list[int] = []
    size = 0
    done: list[list[bytes]] = [[]]

    def flush() -> Iterator[bytes]:
        for owner, ids in zip(owners, _encode_chunk(chunk, encode), strict=True):
            if owner:
                yield b"".join(done[0])
                done[0] = []
            done[0].append(ids)

    for i, text in enumerate(texts):
        for k, piece in enumerate(_pieces(text or "", CHUNK_CHARS)):
            chunk.append(piece)
            owners.append(int(k == 0 and i > 0))
            size += len(piece) + 1
            if size > CHUNK_CHARS:
                yield from flush()
                chunk, owners, size = [], [], 0
    if chunk:
        yield from flush()
    if texts:
        yield b"".join(done[0])


def _encode_chunk(pieces: list[str], encode) -> list[bytes]:
    joined = "\n".join(pieces) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1
    starts = _boundaries(points, breaks)
    codes, first, hashes = _number_by_content(points, starts)
    begin = starts[first]
    end = np.append(starts, len(points))[first + 1]
    ids = encode([joined[a:b] for a, b in zip(begin.tolist(), end.tolist())], hashes)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    offsets = np.cumsum(lengths) - lengths
    counts = lengths[codes]
    last = np.searchsorted(starts, breaks)
    counts[last] = 0
    flat = np.frombuffer(b"".join(ids), np.uint32)[gather(offsets[codes], counts)]
    stops = np.cumsum(counts)[last].tolist()
    data = flat.tobytes()
    return [data[4 * a:4 * b] for a, b in zip([0, *stops[:-1]], stops)]
