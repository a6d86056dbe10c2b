"""Quality rules on document statistics: fixed limits, then a verdict by boosted trees.

The statistics come from one pass over each whole text. Trees are fitted to a bounded sample of
labelled documents; more symbols, repeated lines or repeated passages can never improve a verdict.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.boosted_trees import BoostedTrees, fit
from reelcast.llm.samples import labelled_sample

WINDOW = 8
WHITE = "\t\n\v\f\r "
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Features of the trees and the direction in which each may move the score (0: either).
FEATURES = {"words": 0, "word_length": 0, "symbol_share": -1, "repeated_line_share": -1, "repeated_word_share": -1,
            "upper_share": -1, "mark_share": 0, "digit_share": 0, "distinct_share": 0, "line_words": 0,
            "letter_share": 0}
# Labelled documents that the trees are fitted to at most.
SAMPLE_ROWS = 20_000
# A document stays when the trees give it at least this chance of good quality.
LEAST_SCORE = 0.5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window found twice or more in the text, its first place included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # Number runs of 2, 4 and 8 words by their halves: equal numbers mean equal runs.
    size, n = 1, len(numbers)
    while size < window:
        codes, distinct = pd.factorize(codes[:-size] * n + codes[size:])
        size, n = 2 * size, len(distinct)
        if n == len(codes):
            return 0
    inside = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(inside)))


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts in ``COUNTS`` and the values of ``FEATURES`` of one text; zeros without words."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0, 0, sum(map(text.count, SYMBOLS)), 0, 0], [0.0] * len(FEATURES)
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    symbols = int(octets[[ord(c) for c in SYMBOLS]].sum())
    chars = len(text) - int(octets[[ord(c) for c in WHITE]].sum())
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    repeated_lines, repeated = len(lines) - len(set(lines)), repeated_words(words)
    letters = int(octets[65:91].sum() + octets[97:123].sum() + octets[128:].sum())
    upper, digits, marks = int(octets[65:91].sum()), int(octets[48:58].sum()), int(octets[33] + octets[63])
    n = len(words)
    return [n, chars, symbols, repeated_lines, repeated], [
        n, chars / n, symbols / chars, repeated_lines / len(lines), repeated / n, upper / chars, marks / chars,
        digits / chars, len(set(words)) / n, n / len(lines), letters / (len(data) - len(text) + chars)]


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each whole text and ``features``, an array for the trees.

    Words are runs of characters other than ASCII white space. Null and empty texts count as zero.
    Columns with these names are replaced.
    """
    kinds = pa.struct([(c, pa.int64()) for c in COUNTS] + [("features", pa.list_(pa.float64()))])

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", features array<double>")
    def count(batch: pa.Array) -> pa.Array:
        rows = [statistics(text.as_py()) for text in batch]
        return pa.array([dict(zip([*COUNTS, "features"], [*counts, features])) for counts, features in rows], kinds)

    name = "__statistics"
    rest = [c for c in df.columns if c not in COUNTS and c != "features"]
    counted = df.select(*[F.col(f"`{c}`") for c in rest], count(F.col(text)).alias(name))
    return counted.select(*[F.col(f"`{c}`") for c in rest], f"{name}.*")


def fit_rules(labelled: DataFrame, text: str = "text", label: str = "quality", id_column: str = "doc_id",
              max_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the trees to documents with a 0/1 label, at most ``max_rows`` of them by a hash of the id."""
    sample = labelled_sample(labelled, label, id_column, max_rows).select(text, F.col(label).cast("double").alias("label"))
    rows = with_statistics(sample, text).select("features", "label").toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy(float), [*FEATURES.values()])


def with_verdict(df: DataFrame, trees: BoostedTrees, text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality_score`` and ``kept`` to each document.

    A document fails the fixed limits with fewer than 20 words or with more than 30 % of its words
    in repeated windows; it is kept if it passes them and the trees score it high enough.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        rows = features.flatten().to_numpy().reshape(-1, len(FEATURES))
        return pa.array(shared.value.scores(rows))

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = with_statistics(df, text).withColumn("quality_score", score("features")).drop("features")
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= least_score))
