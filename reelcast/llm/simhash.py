"""Near-duplicate documents by SimHash: pigeonhole blocks, then the exact Hamming distance.

A fingerprint is cut into blocks. Two fingerprints that differ in at most d bits agree on all but d
of the blocks, so each is filed under every choice of the agreeing blocks and only fingerprints
that share a file are compared. Equal fingerprints are compared once.

A very large group of slightly different copies would fill one file. Its fingerprints are linked
by their surroundings instead: fingerprints that differ in two bits or less have a point within one
bit of both, so each is filed under itself and its 64 neighbours. No such file can hold more than 65
fingerprints, and linking its members to the smallest one connects exactly the same groups.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.graphs import connected_components, stored

BITS = 64
SEED = 42
# Distinct fingerprints in a file up to which all its pairs are compared.
PAIRED = 100
# A byte lane overflows beyond this many shingles.
LANE = 255
LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """The SimHash of each text over word shingles, repeated ones included; zero without words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle takes is one shingle. Bits set in more than half the hashes are set.
    """
    from xxhash import xxh64_intdigest

    hashes, counts = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        joined = b" ".join(words)
        if len(words) <= shingle_words:
            shingles = [joined] if words else []
        else:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = [0, *(ends[:len(words) - shingle_words] + 1).tolist()]
            shingles = [joined[a:b] for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
        hashes.append(np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)))
        counts.append(len(shingles))
    totals = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(totals)
    if not len(full):
        return out
    flat = np.concatenate(hashes)
    # Sum eight bits at once in the bytes of a word, over runs short enough not to overflow.
    runs = -(-totals[full] // LANE)
    first = np.cumsum(totals[full]) - totals[full]
    within = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
    begin = np.repeat(first, runs) + LANE * within
    for shift in range(8):
        lanes = np.add.reduceat((flat >> np.uint64(shift)) & LANES, begin)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), np.cumsum(runs) - runs, axis=0)
        bits = (2 * sums > totals[full, None]).astype(np.uint64)
        out[full] |= (bits << (8 * np.arange(8, dtype=np.uint64) + np.uint64(shift))).sum(axis=1, dtype=np.uint64)
    return out


# Texts whose shingles are hashed together.
ROWS_AT_ONCE = 500


def with_fingerprint(df: DataFrame, shingle_words: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each whole text's SimHash as a long, the 64 bits read as a signed number."""

    @F.arrow_udf("long")
    def hash_batch(batch: pa.Array) -> pa.Array:
        parts = [fingerprints(batch.slice(at, ROWS_AT_ONCE).to_pylist(), shingle_words)
                 for at in range(0, len(batch), ROWS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return df.withColumn(name, hash_batch(F.col(text)))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(distance: int) -> list[int]:
    """The bits that each file agrees on: all blocks but ``distance``, of ``distance`` + 3 blocks."""
    n = distance + 3
    edges = [round(i * BITS / n) for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, n - distance)]


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``distance`` bits or less.

    ``prints`` has one row per distinct ``fingerprint``. Within very large files chains of links
    stand for some direct ones; the connected groups are the same.
    """
    files = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block"))
                                for i, m in enumerate(_masks(distance))]))
    filed = prints.select("fingerprint", files.alias("file")).select("fingerprint", "file.*")
    shared = stored(filed.groupBy("i", "block").agg(F.count("*").alias("n")).where("n > 1"), "simhash")
    filed = stored(filed.join(shared, ["i", "block"]), "simhash")
    small = filed.where(F.col("n") <= PAIRED)
    pairs = small.select("i", "block", F.col("fingerprint").alias("a")).join(
        small.select("i", "block", F.col("fingerprint").alias("b")), ["i", "block"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")

    crowded = filed.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    near = [0, *(_signed(1 << bit) for bit in range(BITS))]
    points = crowded.select("fingerprint", F.explode(F.array(*map(F.lit, near))).alias("step")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("point"))
    if distance == 2:
        lowest = points.groupBy("point").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    else:
        lowest = crowded.select(F.col("fingerprint").alias("point"), F.col("fingerprint").alias("b"))
    around = points.join(lowest.hint("merge"), "point").where(
        (F.col("fingerprint") > F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= distance))
    return pairs.union(around.select(F.col("fingerprint").alias("a"), "b"))


def near_duplicate_classes(docs: DataFrame, distance: int = 2, shingle_words: int = 3, id_column: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    Documents link when their fingerprints differ in ``distance`` bits or less; component_id is the
    smallest id reachable by links. Texts without words have the fingerprint zero and link like any
    other. Rows that repeat an id stay; a row without an id takes part and gets its class's smallest
    id, which is null if no member has one.
    """
    if distance not in (0, 1, 2):
        raise ValueError("the distance must be 0, 1 or 2 bits")
    own = stored(with_fingerprint(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")),
                                  shingle_words).select("doc_id", "fingerprint"), "simhash")
    prints = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    joined = connected_components(link_fingerprints(prints, distance), "simhash")
    grouped = prints.join(joined, prints.fingerprint == joined.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "simhash")
    return own.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = 2, shingle_words: int = 3, id_column: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Keep of each near-duplicate class the document with the smallest id; documents without an id stay."""
    classes = near_duplicate_classes(docs, distance, shingle_words, id_column, text)
    copies = classes.where("doc_id <> component_id").select(F.col("doc_id").alias("__copy"))
    return docs.join(copies, F.col(id_column) == F.col("__copy"), "left_anti")
