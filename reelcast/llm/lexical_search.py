"""Ranked lexical search: the best documents for each of many queries, by exact whole-numbered scores.

Documents are indexed in segments of bounded size. A segment holds its documents' ids and lengths and, term
after term, the documents with the term and how often it occurs in them. Queries meet segments in blocks, and
each segment is searched in two ways at once:

* Terms in few documents are evaluated term at a time. Their scores are summed into accumulators.
* The accumulators then count as one more list, whose largest sum bounds it, and this list and those of the
  frequent terms are read document at a time. Lists that together cannot lift a document among the best are
  only looked up for documents found in the others, so most of the long lists are skipped.

Only a segment's best documents for a query leave it, and Spark merges those of all segments.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.blocks import query_blocks, unpacked
from reelcast.llm.graphs import stored

# A segment ends at so many documents or so many pairs of document and term (8 bytes each).
SEGMENT_DOCUMENTS = 50_000
SEGMENT_PAIRS = 2_000_000
QUERY_ROWS = 500
# Documents of a segment that the short lists of a query may name together before the others count as long.
SHORT = 4096
# Candidates read together while going through the documents of long lists.
STEP = 4096
SEGMENT = "doc_ids binary, lengths binary, terms array<string>, found_in array<int>, places binary, times binary, n_terms long"

# Terms are runs of letters, digits and characters beyond ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return (text or b"").translate(_TERM_BYTES).split()


class _Segment:
    def __init__(self) -> None:
        self.terms: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.lengths, self.sizes = array("q"), array("q"), array("q")
        self.codes, self.times = array("i"), array("i")

    def add(self, doc_id: int, words: list[bytes]) -> None:
        times = Counter(words)
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.sizes.append(len(times))
        self.codes.extend(map(self.terms.__getitem__, times))
        self.times.extend(times.values())

    def full(self) -> bool:
        return len(self.ids) >= SEGMENT_DOCUMENTS or len(self.codes) >= SEGMENT_PAIRS

    def row(self) -> pa.RecordBatch:
        codes = np.frombuffer(self.codes, np.int32)
        order = np.argsort(codes, kind="stable")
        places = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.frombuffer(self.sizes, np.int64))[order]
        values = [[self.ids.tobytes()], [self.lengths.tobytes()], [[t.decode("utf-8", "replace") for t in self.terms]], [np.bincount(codes)],
                  [places.tobytes()], [np.frombuffer(self.times, np.int32)[order].tobytes()], [sum(self.lengths)]]
        types = [pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], [c.split()[0] for c in SEGMENT.split(", ")])


def index_documents(df: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per segment of the index; write it to a table to search it more than once.

    Whole texts are indexed. Documents without an id or without a term are left out, and rows that repeat an
    id are documents of their own.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = _Segment()
        for batch in batches:
            for doc_id, body in zip(batch.column("id").to_pylist(), batch.column("body")):
                if words := terms_of(body.as_py()):
                    segment.add(doc_id, words)
                    if segment.full():
                        yield segment.row()
                        segment = _Segment()
        if segment.ids:
            yield segment.row()

    docs = df.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("body"))
    return docs.where("id IS NOT NULL AND body IS NOT NULL").mapInArrow(build, SEGMENT)


def _query_terms(queries: DataFrame, text: str, id_column: str) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t.decode("utf-8", "replace"), n) for i, body in zip(batch.column("item_id").to_pylist(), batch.column("body").to_pylist())
                     for t, n in Counter(terms_of(body)).items()]
            columns = [*zip(*found)] or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, (pa.int64(), pa.string(), pa.int64()))],
                                             ["item_id", "term", "repeats"])

    rows = queries.select(F.col(id_column).cast("long").alias("item_id"), F.col(text).cast("binary").alias("body")).distinct()
    terms = rows.where("item_id IS NOT NULL AND body IS NOT NULL").mapInArrow(split, "item_id long, term string, repeats long")
    return terms.groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats"))


def rarity(documents: int, found_in: Column) -> Column:
    """The whole-numbered weight of a term found in so many of all documents."""
    return F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * found_in + 1)))


class _Searcher:
    """A segment with the scores of its terms, computed when a query first needs them."""

    def __init__(self, row: dict[str, pa.Scalar], documents: int, all_terms: int) -> None:
        self.ids, lengths = (np.frombuffer(row[c].as_buffer(), np.int64) for c in ("doc_ids", "lengths"))
        self.places, self.times = (np.frombuffer(row[c].as_buffer(), np.int32) for c in ("places", "times"))
        self.terms = row["terms"].values
        self.ends = np.cumsum(row["found_in"].values.to_numpy().astype(np.int64))
        self.damping = 12 * (75 + 25 * lengths * documents // all_terms)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    @cached_property
    def codes(self) -> dict[str, int]:
        return {t: i for i, t in enumerate(self.terms.to_pylist())}

    def list_of(self, code: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places of the documents with the term, its scores in them before weighing, and the largest one."""
        if code not in self.lists:
            own = slice(self.ends[code - 1] if code else 0, self.ends[code])
            places, times = self.places[own], self.times[own].astype(np.int64)
            scores = 1_000_000_000 * times // (1000 * times + self.damping[places])
            self.lists[code] = places, scores, int(scores.max())
        return self.lists[code]

    def best(self, terms: list[str], weights: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents with a score above 0, equal scores by the smaller id."""
        lists = [(*self.list_of(self.codes[t]), w) for t, w in zip(terms, weights) if w > 0 and t in self.codes]
        lists.sort(key=lambda entry: len(entry[0]))
        sizes = np.cumsum([len(entry[0]) for entry in lists])
        short = int(np.searchsorted(sizes, SHORT, side="right"))
        # Term at a time: the short lists become one list of accumulators.
        places, scores = _summed([(p, s * w) for p, s, _, w in lists[:short]])
        merged = [(p, s, most * w, w) for p, s, most, w in lists[short:]]
        if len(places):
            merged.append((places, scores, int(scores.max()), 1))
        found, totals = _document_at_a_time(sorted(merged, key=lambda entry: entry[2]), k, self.ids)
        return self.ids[found], totals


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not lists:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    places, group = np.unique(np.concatenate([p for p, _ in lists]), return_inverse=True)
    scores = np.zeros(len(places), np.int64)
    np.add.at(scores, group, np.concatenate([s for _, s in lists]))
    return places, scores


def _looked_up(places: np.ndarray, scores: np.ndarray, weight: int, wanted: np.ndarray) -> np.ndarray:
    """A list's weighted scores for some documents, 0 where it lacks them."""
    at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
    return np.where(places[at] == wanted, scores[at] * weight, 0)


def _document_at_a_time(lists: list[tuple], k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents of lists in ascending order of their bounds.

    The lists whose bounds add up to less than the k-th best score so far cannot bring in a document by
    themselves. Only the documents of the others are read, some thousand at a time, and looked up in
    the rest, the list with the highest bound first, as long as they can still be among the best.
    """
    found, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds = np.cumsum([0, *[entry[2] for entry in lists]])
    least, place, end = 1, 0, max((int(entry[0][-1]) + 1 for entry in lists), default=0)
    while place < end:
        skipped = int(np.searchsorted(bounds, least)) - 1  # so many lists cannot reach the least score together
        leading = lists[skipped:]
        if not leading:
            break
        ahead = [entry[0][(a := np.searchsorted(entry[0], place)):a + STEP] for entry in leading]
        # Up to this place every leading list has been read whole.
        stop = min([end, *[int(p[-1]) + 1 for p in ahead if len(p) == STEP]])
        wanted = np.unique(np.concatenate([p[p < stop] for p in ahead]))
        sums = np.zeros(len(wanted), np.int64)
        for i in reversed(range(len(lists))):
            if not len(wanted):
                break
            sums += _looked_up(lists[i][0], lists[i][1], lists[i][3], wanted)
            able = sums + bounds[i] >= least
            wanted, sums = wanted[able], sums[able]
        found, totals = np.append(found, wanted), np.append(totals, sums)
        if len(found) > k:
            best = np.lexsort((ids[found], -totals))[:k]
            found, totals = found[best], totals[best]
            least = max(1, int(totals.min()))
        place = stop
    order = np.lexsort((ids[found], -totals))
    return found[order], totals[order]


def search(index: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", id_column: str = "item_id") -> DataFrame:
    """The k best documents of an index for each query: item_id, rank (from 1), doc_id, score.

    A document's score sums over the query's terms, repeats included, the weight of the term (higher the
    fewer documents have it) times a share that grows with its occurrences in the document and shrinks with the
    document's length. Documents without a score above 0 are left out; equal scores rank by the smaller id.
    Null and empty queries find nothing, repeated queries count once, and queries that share an id are one.
    """
    totals = index.agg(F.sum(F.octet_length("lengths") / 8).cast("long").alias("n"), F.sum("n_terms").alias("terms")).first()
    documents, all_terms = totals["n"] or 0, totals["terms"] or 1
    asked = stored(_query_terms(queries, text, id_column), "queries")
    found_in = (index.select(F.explode(F.arrays_zip("terms", "found_in")).alias("entry")).select("entry.*")
                .join(asked.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
                .groupBy(F.col("terms").alias("term")).agg(F.sum("found_in").alias("n")))
    weighed = asked.join(found_in, "term").withColumn("weight", rarity(documents, F.col("n")) * F.col("repeats"))
    blocks = query_blocks(weighed.groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms")), QUERY_ROWS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                segment, parts = _Searcher(row, documents, all_terms), [np.zeros((3, 0), np.int64)]
                for query in unpacked(row["asked"]).to_pylist():
                    ids, scores = segment.best([t["term"] for t in query["terms"]], [t["weight"] for t in query["terms"]], k)
                    parts.append(np.stack([np.full(len(ids), query["item_id"]), ids, scores]))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in np.concatenate(parts, axis=1)], ["item_id", "doc_id", "score"])

    found = index.drop("n_terms").crossJoin(blocks).mapInArrow(find, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
