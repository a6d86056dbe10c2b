"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become hashed counts of their character n-grams, damped, weighed by how few documents have the n-gram
(TF-IDF) and brought to unit length. The regression is trained by follow-the-regularised-leader: a step size
of its own for each weight, an L1 penalty that leaves most weights at exactly zero and an L2 penalty that
keeps the others small. Shards of a bounded sample are trained side by side, each shard on from the mean of all
shards' weights, and documents left out of training set the temperature that makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.graphs import stored
from reelcast.llm.samples import labelled_sample

GRAMS = range(1, 5)
BUCKETS = 1 << 16  # as many as 16 bits tell apart
# Labelled documents to train on and calibrate with, at most.
SAMPLE_ROWS = 20_000
SHARDS = 8
ROUNDS = 3
# Characters of a text handled together; bounds the working memory of very long texts.
CHUNK = 1_000_000
UNKNOWN = "und"

# Characters below 128 that are not letters count as blanks.
_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)
_MULTIPLIER = np.uint32(0x9E3779B1)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text's n-grams, in order, and how many fall into each."""
    text, parts = " " + text.lower() + " ", []
    for start in range(0, len(text), CHUNK):
        # Each part ends with the characters that n-grams across the seam need.
        points = np.frombuffer(text[start:start + CHUNK + GRAMS[-1] - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(points < 128, _PLAIN[np.minimum(points, 127)], points)
        code = np.zeros(len(points), np.uint32)
        for n in GRAMS:
            code = code[:len(points) - n + 1] * _MULTIPLIER + points[n - 1:]
            parts.append(((code[:CHUNK] * _MULTIPLIER) >> np.uint32(16)).astype(np.uint16))
    buckets = np.sort(np.concatenate(parts), kind="stable")
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    return buckets[first].astype(np.int64), np.diff(np.append(first, len(buckets)))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weight of each n-gram for each of them (the last row is their base), and the scaling."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0


def features(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their values, of unit length, and one constant feature."""
    found, times = gram_counts(text)
    values = (1 + np.log(times)) * rarity[found]
    length = np.sqrt(values @ values)
    return np.append(found, BUCKETS), np.append(values / length if length else values, 1.0)


def shares(odds: np.ndarray) -> np.ndarray:
    """Probabilities of each row's log-odds."""
    powers = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Weights that minimise all losses so far plus elastic-net penalties, kept up to date row by row."""

    def __init__(self, start: np.ndarray, rate: float = 0.5, sparse: float = 0.05, ridge: float = 0.05) -> None:
        self.rate, self.sparse, self.ridge = rate, sparse, ridge
        self.slopes = np.zeros_like(start)  # sums of squared slopes
        # The sums that give back the weights at the start.
        self.sums = -start * (1 / rate + ridge) - np.sign(start) * sparse

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[rows]
        curve = (1 + np.sqrt(self.slopes[rows])) / self.rate + self.ridge
        return np.where(np.abs(sums) > self.sparse, (np.sign(sums) * self.sparse - sums) / curve, 0.0)

    def learn(self, found: np.ndarray, values: np.ndarray, label: int) -> None:
        own = self.weights(found)
        error = shares(values @ own)
        error[label] -= 1
        slope = values[:, None] * error
        before = self.slopes[found]
        self.slopes[found] = after = before + slope**2
        self.sums[found] += slope - (np.sqrt(after) - np.sqrt(before)) / self.rate * own


def _document_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents each bucket occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts[gram_counts(text.as_py())[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", id_column: str = "doc_id",
                  max_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn to tell the languages of documents from their texts.

    Documents without id, text or language are left out. The rarity of n-grams is counted over all others;
    the regression is fitted to ``max_rows`` documents at most, taken by a hash of the id, of which every tenth
    only sets the temperature. The result does not depend on partitions. Without documents there are no languages.
    """
    docs = labelled.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(label).cast("string").alias("lang"))
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL AND id IS NOT NULL")
    counts = _document_counts(docs)
    rarity = np.log((1 + counts.max()) / (1 + counts)) + 1
    turn = F.pmod(F.xxhash64("id", F.lit(13)), F.lit(10 * SHARDS))
    sample = labelled_sample(docs.withColumn("usable", F.lit(1)), "usable", "id", max_rows)
    sample = stored(sample.select("id", "text", "lang", (turn % SHARDS).cast("int").alias("shard"), (turn < SHARDS).alias("spare")), "languages")
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    model = LanguageModel(languages, np.zeros((BUCKETS + 1, len(languages))), rarity)
    if len(languages) > 1:
        for _ in range(ROUNDS):
            model = LanguageModel(languages, _trained(sample.where("NOT spare"), model), rarity)
        model = LanguageModel(languages, model.weights, rarity, _temperature(sample.where("spare"), model))
    return model


def _trained(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """The mean of the weights that the shards arrive at, each starting from those of the model."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def train(rows: pa.Table) -> pa.Table:
        own, rows = shared.value, rows.sort_by([("id", "ascending"), ("text", "ascending"), ("lang", "ascending")])
        leader, place = FollowTheLeader(own.weights), {name: i for i, name in enumerate(own.languages)}
        for i in np.random.default_rng(len(rows)).permutation(len(rows)):
            leader.learn(*features(rows["text"][i].as_py(), own.rarity), place[rows["lang"][i].as_py()])
        weights = leader.weights()
        row, column = np.nonzero(weights)
        return pa.table({"shard": np.full(len(row), rows["shard"][0].as_py(), np.int32), "row": row, "language": column,
                         "weight": weights[row, column]})

    found = sample.groupBy("shard").applyInArrow(train, "shard int, row long, language long, weight double").toPandas()
    weights = np.zeros_like(model.weights)
    found = found.sort_values(["shard", "row", "language"])
    np.add.at(weights, (found["row"], found["language"]), found["weight"] / max(1, found["shard"].nunique()))
    return weights


def _temperature(spare: DataFrame, model: LanguageModel) -> float:
    """What to divide log-odds by, so that documents not trained on get their languages the highest likelihood."""
    shared = spare.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def odds(texts: pa.Array) -> pa.Array:
        return pa.array([log_odds(t.as_py(), shared.value) for t in texts], pa.list_(pa.float64()))

    rows = spare.select("lang", odds("text").alias("odds")).toPandas()
    if rows.empty:
        return 1.0
    own, label = np.stack(rows["odds"]), np.searchsorted(model.languages, rows["lang"].to_numpy(str))
    steps = np.geomspace(0.05, 20, 200)
    losses = [-np.log(shares(own / t)[np.arange(len(own)), label] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(losses))])


def log_odds(text: str, model: LanguageModel) -> np.ndarray:
    found, values = features(text, model.rarity)
    return values @ model.weights[found]


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the likeliest language of each whole text and its probability; only the text is used.

    Texts without a letter, null and empty ones included, get ``und`` and score 0, as do all texts if the model
    knows no language. Columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        own, found = shared.value, []
        for text in texts:
            text = text.as_py()
            if not own.languages or not has_letter(text):
                found.append((UNKNOWN, 0.0))
                continue
            chances = shares(log_odds(text, own) / own.temperature)
            found.append((own.languages[best := int(chances.argmax())], float(chances[best])))
        names, scores = [*zip(*found)] or ([], [])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return df.withColumn("__language", identify(F.col(text))).withColumns(
        {name: F.col("__language.name"), score: F.col("__language.score")}).drop("__language")
