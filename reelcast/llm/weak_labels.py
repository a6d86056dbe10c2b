"""A quality classifier without hand-made labels.

Simple heuristics vote on each document: good, poor, or no opinion. They overlap and err, so
expectation-maximisation estimates how each one votes on good and on poor documents from how often
the votes agree over the whole corpus. The resulting chances of good quality train a linear scorer
on hashed features, which judges every document, also where the heuristics say little.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.logistic import entries, fit_logistic
from reelcast.llm.quality_rules import FEATURES, statistics, with_statistics

# For each statistic the range that speaks for good quality and the one that does not speak against it.
LABELLERS = {
    "words": ((40, np.inf), (20, np.inf)),
    "word_length": ((3, 9), (2.5, 12)),
    "symbol_share": ((0, 0.005), (0, 0.03)),
    "repeated_line_share": ((0, 0.05), (0, 0.25)),
    "repeated_word_share": ((0, 0.1), (0, 0.3)),
    "upper_share": ((0, 0.15), (0, 0.4)),
    "mark_share": ((0, 0.01), (0, 0.04)),
    "letter_share": ((0.9, 1), (0.88, 1)),
    "distinct_share": ((0.25, 1), (0.15, 1)),
}
# How a heuristic votes (-1, 0, 1) on good and on poor documents, as far as can be said beforehand, and
# how many documents that counts for, whatever the size of the corpus. Poor documents differ in kind, so
# each passes most tests.
EXPECTED = {True: (0.01, 0.04, 0.95), False: (0.3, 0.1, 0.6)}
EXPECTED_WEIGHT = 50.0
VOTES = (-1, 0, 1)
# Buckets of the hashed features, and documents that the scorer is fitted to at most.
BUCKETS = 1 << 16
SAMPLE_ROWS = 20_000
# Bytes by kind: letters (those beyond ASCII as well), capitals and digits; marks stay what they are.
SHAPES = bytes(97 if c > 127 or 97 <= c < 123 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c for c in range(256))
RUNS = re.compile(rb"([aA0])\1+")


def votes(features: Column) -> Column:
    """The heuristics' votes (1, 0 or -1) on a document's statistics."""
    position = {name: i for i, name in enumerate(FEATURES)}

    def within(name: str, limits: tuple[float, float]) -> Column:
        return features[position[name]].between(*map(float, limits))

    return F.array(*[F.when(within(name, good), 1).when(within(name, fair), 0).otherwise(-1)
                     for name, (good, fair) in LABELLERS.items()])


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance of good quality for each pattern of votes, given how many documents have it.

    Heuristics count as independent given the quality. The first guess weighs the votes by the expected
    rates, which also settles which of the two classes is the good one.
    """
    cast = np.stack([patterns == v for v in VOTES], axis=2).astype(float)
    good = 1 / (1 + np.exp(-(cast @ np.log(np.divide(EXPECTED[True], EXPECTED[False]))).sum(axis=1)))
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for chance, sign in ((good, 1), (1 - good, -1)):
            weight = chance * counts
            known = EXPECTED_WEIGHT * np.array(EXPECTED[sign > 0])
            rates = (np.einsum("p,plv->lv", weight, cast) + known) / (weight.sum() + known.sum())
            odds += sign * (np.einsum("plv,lv->p", cast, np.log(rates)) + np.log((weight.sum() + 0.5) / (counts.sum() + 1)))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    base: float


def hashed_features(text: str | None) -> tuple[list[int], list[float]]:
    """Buckets and values of a text: shares of word shapes (such as ``Aa.``) and ranges of its statistics."""
    shapes = Counter(RUNS.sub(rb"\1", (text or "").encode("utf-8", "replace").translate(SHAPES)).split())
    total, found = sum(shapes.values()), Counter()
    for shape, n in shapes.items():
        found[crc32(shape) % BUCKETS] += 5 * n / total
    for name, value in zip(FEATURES, statistics(text)[1]):
        level = round(2 * np.log2(value + 2**-10)) if value else "none"
        found[crc32(f"{name}:{level}".encode()) % BUCKETS] += 1.0
    return [*found], [*found.values()]


def fit_scorer(docs: DataFrame, text: str = "text", id_column: str = "doc_id", max_rows: int = SAMPLE_ROWS) -> LinearScorer:
    """Estimate the heuristics' reliability on all documents and fit the scorer to the outcome.

    Only counts of vote patterns (at most 3 to the power of their number) reach the driver, and at most
    ``max_rows`` documents, taken by a hash of the id, are fitted. An empty table gives a scorer that
    keeps everything.
    """
    voted = with_statistics(docs.select(id_column, text), text).select(id_column, votes(F.col("features")).alias("votes"))
    found = voted.groupBy("votes").count().collect()
    if not found:
        return LinearScorer(np.zeros(BUCKETS), 20.0)
    patterns = np.array([r["votes"] for r in found])
    good = estimate(patterns, np.array([r["count"] for r in found], float))
    chance = dict(zip(map(tuple, patterns.tolist()), good.tolist()))
    chosen = docs.select(id_column).distinct().orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    # The ids chosen are few enough to broadcast, so that no text moves for the choice.
    sample = with_statistics(docs.join(F.broadcast(chosen), id_column, "left_semi").select(text), text)

    @F.arrow_udf("struct<columns: array<int>, values: array<double>>")
    def features(batch: pa.Array) -> pa.Array:
        rows = [hashed_features(t.as_py()) for t in batch]
        return pa.array([{"columns": c, "values": v} for c, v in rows],
                        pa.struct([("columns", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]))

    rows = sample.select(votes(F.col("features")).alias("votes"), features(F.col(text)).alias("found")).select(
        "votes", "found.*").toPandas()
    labels = np.array([chance[tuple(int(x) for x in v)] for v in rows["votes"]])
    return LinearScorer(*fit_logistic(*entries([*rows["columns"]], [*rows["values"]]), labels, BUCKETS))


def with_quality(df: DataFrame, scorer: LinearScorer, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add the scorer's chance of good quality for each whole text; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        odds = []
        for value in batch:
            columns, values = hashed_features(value.as_py())
            odds.append(shared.value.base + float(shared.value.weights[columns] @ np.array(values)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -50, 50))))

    return df.withColumn(name, score(F.col(text)))
