"""Toxicity scores by a weighted lexicon, matched by Aho-Corasick in folded texts.

Folding undoes common disguises: letters of other scripts that look Latin, accents and digits or
signs that stand for letters. The automaton then finds all lexicon terms at the starts of words in
one pass, whatever the lexicon's size. Matches inside an exception phrase do not count, and a
text's score is its weighted matches relative to its length.

The lexicon and its weights are learned from labelled documents: word beginnings that are much more
frequent in toxic documents become terms, and a logistic model weighs them.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.logistic import entries, fit_logistic
from reelcast.llm.samples import labelled_sample

# Digits and signs that stand for letters, and Cyrillic and Greek letters that look Latin.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
HOMOGLYPHS = dict(zip("авеікмнорстухѕјԁɡαβεικνορτυχ", "abeikmhopctyxsjdgabeikvoptux"))
# Harmless phrases that begin with words which are also insults.
EXCEPTIONS = ["trash can", "trash bin", "trash bag", "clown fish", "pathetic fallacy", "idiot proof", "sore loser"]

PREFIXES = range(3, 13)
# Labelled documents to learn from at most.
SAMPLE_ROWS = 20_000
# A term occurs in one of so many toxic documents at least. So there are no more candidates than so many times the
# word beginnings of a document on average.
SELDOM = 200
BREAKS = re.compile(r"[^\w]+|_+")


@cache
def _folding() -> dict[int, str]:
    table = {ord(a): b for a, b in (SUBSTITUTES | HOMOGLYPHS).items()}
    for code in range(0xC0, 0x250):
        plain = unicodedata.normalize("NFD", chr(code))[0]
        if plain.isascii() and plain.isalpha():
            table[code] = plain
    return table


def fold(text: str | None) -> str:
    """The text's words in folded letters, each after a blank."""
    return " " + BREAKS.sub(" ", (text or "").lower().translate(_folding()))


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, and the score of a text without matches (a log-odds)."""

    weights: dict[str, float]
    base: float
    exceptions: list[str] = field(default_factory=lambda: list(EXCEPTIONS))


@cache
def _automaton(terms: tuple[str, ...], exceptions: tuple[str, ...]):
    import ahocorasick

    machine = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        machine.add_word(" " + term, (i, len(term) + 1))
    for phrase in exceptions:
        machine.add_word(words := " " + fold(phrase).strip(), (-1, len(words)))
    if len(machine):
        machine.make_automaton()
    return machine


def matches(folded: str, terms: tuple[str, ...], exceptions: tuple[str, ...]) -> Counter:
    """How often each term (by position) begins a word outside the exception phrases."""
    machine = _automaton(terms, exceptions)
    if not len(machine):
        return Counter()
    found = [(end - size + 1, end, term) for end, (term, size) in machine.iter(folded)]
    # Phrases end where a word does. Overlapping ones are merged, so that each match is compared with one range.
    starts, ends = [], []
    for a, b in sorted((a, b) for a, b, term in found if term < 0 and folded[b + 1:b + 2] in ("", " ")):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return Counter(t for a, b, t in found if t >= 0 and not ((i := bisect_right(starts, a)) and b <= ends[i - 1]))


def relative(count: float, words: int) -> float:
    """The weight of so many matches in a text of so many words; long texts need more of them."""
    return count / np.sqrt(1 + words / 100)


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", id_column: str = "doc_id",
                  max_rows: int = SAMPLE_ROWS, exceptions: list[str] | None = None) -> Lexicon:
    """Learn terms and weights from documents with a 0/1 label.

    At most ``max_rows`` documents are used, taken by a hash of the id. Without examples of both
    labels the lexicon is empty and every text scores 0.
    """
    exceptions = EXCEPTIONS if exceptions is None else exceptions
    sample = labelled_sample(labelled, label, id_column, max_rows).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label")).persist()
    try:
        totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
        if len(totals) < 2:
            return Lexicon({}, -20.0, exceptions)
        toxic = _document_counts(sample.where("label = 1"), None)
        frequent = toxic.where(F.col("n") >= max(2, totals[1] // SELDOM)).collect()
        in_toxic = {row["term"]: row["n"] for row in frequent}
        in_clean = {row["term"]: row["n"] for row in _document_counts(sample.where("label = 0"), set(in_toxic)).collect()}
        terms = _choose(in_toxic, in_clean, totals[1], totals[0])
        return _weigh(sample, terms, exceptions)
    finally:
        sample.unpersist()


def _document_counts(docs: DataFrame, wanted: set[str] | None) -> DataFrame:
    """In how many documents each word beginning occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                starts = {word[:k] for word in set(fold(text).split()) for k in PREFIXES if len(word) >= k}
                counts.update(starts if shared.value is None else starts & shared.value)
        yield pa.RecordBatch.from_pydict({"term": pa.array([*counts], pa.string()), "n": pa.array([*counts.values()], pa.int64())})

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _choose(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> tuple[str, ...]:
    """Terms at least five times as likely in toxic documents; of beginnings equally telling, the shortest."""
    def purity(term: str) -> float:
        rate = toxic[term] / n_toxic
        return rate / (rate + (clean.get(term, 0) + 0.5) / n_clean)

    chosen: dict[str, float] = {}
    for term in sorted(toxic, key=len):
        own = purity(term)
        shorter = max((chosen.get(term[:k], 0) for k in range(3, len(term))), default=0)
        if own >= 5 / 6 and own > shorter + 0.05:
            chosen[term] = own
    return tuple(sorted(chosen, key=lambda t: (-toxic[t] * chosen[t], t)))


def _match_rows(df: DataFrame, terms: tuple[str, ...], exceptions: list[str]) -> DataFrame:
    """For each document the terms that match and their relative counts."""
    shared, phrases = df.sparkSession.sparkContext.broadcast(terms), tuple(exceptions)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, values = [], []
            for text in batch.column("text").to_pylist():
                folded = fold(text)
                counts = matches(folded, shared.value, phrases)
                words = folded.count(" ")
                found.append([*counts])
                values.append([relative(n, words) for n in counts.values()])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64())),
                                              batch.column("label")], ["terms", "counts", "label"])

    return df.mapInArrow(match, "terms array<int>, counts array<double>, label int")


def _weigh(sample: DataFrame, terms: tuple[str, ...], exceptions: list[str]) -> Lexicon:
    """Fit a logistic model with weights of zero or more to the sample's matches."""
    rows = _match_rows(sample, terms, exceptions).toPandas()
    weights, base = fit_logistic(*entries([*rows["terms"]], [*rows["counts"]]), rows["label"].to_numpy(float),
                                 len(terms), least=0.0)
    return Lexicon({t: float(w) for t, w in zip(terms, weights) if w > 0}, base, exceptions)


def with_toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each whole text; only the text is used.

    Null and empty texts get the score of a text without matches. A column of that name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        own = shared.value
        terms, weights, phrases = tuple(own.weights), [*own.weights.values()], tuple(own.exceptions)
        totals = []
        for text in batch:
            folded = fold(text.as_py())
            total = sum(weights[t] * n for t, n in matches(folded, terms, phrases).items())
            totals.append(own.base + relative(total, folded.count(" ")))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(totals, float), -50, 50))))

    return df.withColumn(name, score(F.col(text)))
