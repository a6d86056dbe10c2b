"""Hard negatives for training embeddings: rows of other labels that score nearly as high as a positive.

Every anchor has some positives, its best rows of the same label, and each positive asks for the best rows
of other labels within a window of scores below its own. These windows overlap, so they are not searched
one by one. The positives' upper limits cut the scores into disjoint slots, and one pass over the table
keeps the best few rows of each slot. A window's best rows are then the first ones of the slots from its
upper limit down.

Anchors meet the table in blocks. Each pair of blocks keeps its best few rows for a slot, and Spark does the
same again before and after it shuffles them, so a label with many rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.blocks import compared, packed, query_blocks
from reelcast.llm.graphs import stored

ANCHOR_ROWS = 1024
TABLE_ROWS = 16384
# Anchors compared at once with a block: bounds the matrix of scores to 16 MB.
SLICE_ROWS = 128
# Scores beyond this count as this, so that a hundred times as much still fits 64 bits.
LARGEST = 1 << 56
# Below a hundred times any score.
NONE = -100 * LARGEST - 1
FOUND = "anchor_id long, slot int, row_id long, score long"


def _by_length(rows: pa.Table, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors the positions of those rows and their whole-numbered components."""
    vectors = rows.column("vector").combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    found = {}
    for size in np.unique(lengths):
        places = np.flatnonzero(lengths == size)
        values = vectors.take(pa.array(places)).flatten().to_numpy().reshape(len(places), size)
        found[int(size)] = places, np.clip(np.floor(values * scale), -1e150, 1e150)
    return found


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, cut at ``LARGEST``."""
    if not a.size or float(np.abs(a).max()) * float(np.abs(b).max(initial=1)) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -LARGEST, LARGEST).astype(np.int64)


def best_columns(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest allowed scores, equal ones by the smaller id.

    An id that occurs in several columns counts once for each of its scores.
    """
    rows = np.flatnonzero(allowed.any(axis=1))
    scores, allowed = scores[rows], allowed[rows]
    least = k * int(np.unique(ids, return_counts=True)[1].max(initial=1))
    if scores.shape[1] > least:
        ranked = np.where(allowed, scores, -LARGEST - 1)
        allowed = allowed & (scores >= np.partition(ranked, -least, axis=1)[:, -least, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    key = np.stack([row, scores[row, column], ids[column]])
    new = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))[:len(row)]
    row, column = row[new], column[new]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return rows[row[first]], column[first]


def _best_of_blocks(k: int, same_label: bool, scale: int) -> Callable[[pa.Table, pa.Table], pa.RecordBatch]:
    def best(anchors: pa.Table, rows: pa.Table) -> pa.RecordBatch:
        labels = pd.concat([anchors.column("label").to_pandas(), rows.column("label").to_pandas()])
        codes = pd.factorize(labels)[0]
        own_codes, codes = codes[:len(anchors)], codes[len(anchors):]
        own_ids, ids = anchors.column("anchor_id").to_numpy(), rows.column("row_id").to_numpy()
        limits = anchors.column("limits").to_pylist()
        lowest = anchors.column("lowest").to_numpy()
        table, parts = _by_length(rows, scale), [np.zeros((4, 0), np.int64)]
        for size, (asked, vectors) in _by_length(anchors, scale).items():
            places, others = table.get(size, (None, None))
            for start in range(0, len(asked) if others is not None else 0, SLICE_ROWS):
                own = asked[start:start + SLICE_ROWS]
                scores = inner_products(vectors[start:start + SLICE_ROWS], others)
                allowed = ((own_codes[own, None] == codes[places]) == same_label) & (own_ids[own, None] != ids[places])
                hundredths = 100 * scores
                allowed &= hundredths >= lowest[own, None]
                width = max(len(limits[i]) for i in own)
                highs = np.array([[*limits[i], *[NONE] * (width + 1 - len(limits[i]))] for i in own])
                for slot in range(width):
                    within = allowed & (hundredths <= highs[:, slot, None]) & (hundredths > highs[:, slot + 1, None])
                    row, column = best_columns(scores, within, ids[places], k)
                    parts.append(np.stack([own_ids[own[row]], np.full(len(row), slot), ids[places[column]], scores[row, column]]))
        found = np.concatenate(parts, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1].astype(np.int32)), pa.array(found[2]),
                                           pa.array(found[3])], ["anchor_id", "slot", "row_id", "score"])
    return best


def _best_rows(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """For each anchor and slot its k best rows, as ``FOUND``."""
    found = compared(query_blocks(anchors, ANCHOR_ROWS), blocks, _best_of_blocks(k, same_label, scale), FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k).distinct()


def mine_hard_negatives(df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, lowest: int = 80,
                        highest: int = 100, scale: int = 256, id_column: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """The best rows of other labels for each anchor and each of its positives.

    Components are rounded down to multiples of 1/``scale``, so scores (inner products, times the square of
    ``scale``) are exact whole numbers. An anchor's positives are its ``positives`` highest-scoring other rows
    of the same label; each gets the ``negatives`` highest-scoring rows of other labels whose score is between
    ``lowest`` and ``highest`` percent of its own. Equal scores rank by the smaller id.

    Result: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows without
    id, label or vector and those with null or non-finite components take no part. Equal rows count once, and
    of anchors that share an id, the one with the smallest label and vector asks. Vectors are compared with
    those of their own length only. Anchors without positives, and positives without rows in their window,
    return nothing; other columns do not matter.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_column).cast("long").alias("row_id"), F.col(label).alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"), anchors.alias("asks"))
    rows = rows.where(F.col("row_id").isNotNull() & F.col("label").isNotNull() & whole)
    blocks = packed(rows.drop("asks"), TABLE_ROWS, "block")
    asking = stored(rows.where("asks").groupBy(F.col("row_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*"), "hard-negatives")

    everything = F.array(F.lit(100 * LARGEST)).alias("limits"), F.lit(NONE).alias("lowest")
    tied = stored(_best_rows(asking.select("*", *everything), blocks, positives, True, scale).select(
        "anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("score") * lowest).alias("low"), (F.col("score") * highest).alias("high")), "hard-negatives")
    # An anchor has few positives; their limits in descending order bound the slots.
    windows = tied.groupBy("anchor_id").agg(F.sort_array(F.collect_list("high"), asc=False).alias("limits"), F.min("low").alias("lowest"))
    found = _best_rows(asking.join(windows, "anchor_id"), blocks, negatives, False, scale)
    # At most positives x negatives rows for each anchor, from the highest slot down.
    kept = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("order"), F.col("row_id").alias("id")))).alias("kept"))
    within = F.filter("kept", lambda r: (-100 * r["order"]).between(F.col("low"), F.col("high")))
    return tied.join(kept, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(within, 1, negatives)).alias("at", "negative")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score",
        (-F.col("negative.order")).alias("negative_score"))
