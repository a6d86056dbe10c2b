"""Near-duplicate embeddings by a robust-pruned neighbour graph built on overlapping shards.

Vectors of a label are dealt to the shards of their nearest pivots, several each, and every shard gets
a small neighbour graph. A vector's lists from all its shards are united, and each vector then searches
its nearest shard for all others in range. Shards have a bounded size: one that grows too large is dealt
again to pivots of its own, so that their number follows the table. What pivots cannot part, say a great
many near copies, is split into blocks and searched block by block. A sample compared with all
vectors measures the recall; if it is too low, the work is repeated with more overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reelcast.llm.flat_graph import build, range_search
from reelcast.llm.graphs import connected_components, stored

SHARD_ROWS = 1500
BLOCK_ROWS = 2048
# Pivots sampled at once, for the whole table or for a shard that is dealt again, are held by single tasks.
PIVOTS = 2048
# Times that large shards are dealt again; each time allows about a thousand times as many vectors.
FINER = 2
# Rows of a shard that one task deals again.
DEALT_ROWS = 20_000
# Pivots nearer than this would cut a group of near copies in two.
APART = 0.9
# Vectors compared with all others: so many without links, with some, and with more than CROWD.
AUDITED = 400
CROWD = 100
SHARD = ["label", "size", "shard"]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors]) if len(vectors) else np.zeros((0, 1))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _apart(units: np.ndarray) -> np.ndarray:
    """Those of the first half that are well separated."""
    kept: list[int] = []
    for i, unit in enumerate(units[:max(1, len(units) // 2)]):
        if not kept or (units[kept] @ unit).max() < APART:
            kept.append(i)
    return units[kept]


def _nearest(units: np.ndarray, pivots: np.ndarray, overlap: int) -> np.ndarray:
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :overlap]


def _pivots(vectors: DataFrame, total: int) -> dict[tuple, np.ndarray]:
    """Well separated vectors of each label, for about one in ``SHARD_ROWS`` rows."""
    wanted = min(PIVOTS, 4 * total // SHARD_ROWS)
    chosen = vectors.orderBy(F.xxhash64("rep_id"), "rep_id").limit(wanted).select("label", "size", "vector").toPandas()
    found: dict[tuple, np.ndarray] = {}
    for key, rows in chosen.groupby(["label", "size"]):
        found[(str(key[0]), int(key[1]))] = _apart(unit_rows(rows["vector"]))
    return found


def _dealt(vectors: DataFrame, pivots: dict[tuple, np.ndarray], overlap: int) -> DataFrame:
    """Each vector once for each of its shards, with ``home`` set for the nearest."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    @F.pandas_udf("array<int>")
    def nearest(label: pd.Series, vector: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vector), index=vector.index)
        for key, rows in vector.groupby([label.astype(str), vector.map(len)]):
            if (own := shared.value.get((key[0], int(key[1])))) is not None:
                out.loc[rows.index] = pd.Series([*_nearest(unit_rows(rows), own, overlap)], index=rows.index)
        return out

    shards = vectors.select("*", F.posexplode(nearest(F.col("label").cast("string"), "vector")).alias("turn", "shard"))
    shards = shards.withColumns({"home": F.col("turn") == 0, "shard": F.col("shard").cast("string")}).drop("turn")
    shards = _dealt_again(stored(shards, "vectors"), overlap)
    blocks = shards.groupBy(*SHARD).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    return shards.join(blocks, SHARD).withColumn("block", F.pmod(F.xxhash64("rep_id"), F.col("blocks")))


def _dealt_again(shards: DataFrame, overlap: int) -> DataFrame:
    """The same vectors, with those of large shards dealt to smaller ones around pivots from their own shard."""
    for _ in range(FINER):
        large = shards.groupBy(*SHARD).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
        # Vectors in hash order: the first ones are the sample.
        place = F.xxhash64("rep_id", F.lit(2)) / F.lit(2.0**64) + 0.5
        sample = shards.join(large, SHARD).where(place < F.least(F.lit(4 / SHARD_ROWS), F.lit(PIVOTS) / F.col("n")))

        def choose(rows: pd.DataFrame) -> pd.DataFrame:
            pivots = _apart(unit_rows(rows.sort_values("rep_id")["vector"]))
            # Few pivots would send most vectors to most of them.
            own = rows[[*SHARD, "n"]].head(1 if len(pivots) >= 4 * overlap else 0)
            return own.assign(pivots=pd.Series([pivots.ravel()] * len(own), own.index, object))

        keys = sample.select(*SHARD, "n").schema
        pivots = stored(sample.groupBy(*SHARD).applyInPandas(choose, keys.add("pivots", ArrayType(DoubleType()))), "vectors")
        if pivots.isEmpty():
            break
        parts = F.ceil(F.col("n") / DEALT_ROWS)
        counted = pivots.select(*SHARD, "n")
        members = shards.join(counted, SHARD).withColumn("part", F.pmod(F.xxhash64("rep_id", F.lit(3)), parts)).drop("n")
        dealers = pivots.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("n")

        def deal(rows: pd.DataFrame, dealer: pd.DataFrame) -> pd.DataFrame:
            if rows.empty:
                return rows.drop(columns="part")
            units = unit_rows(rows["vector"])
            near = _nearest(units, np.asarray(dealer["pivots"].iloc[0]).reshape(-1, units.shape[1]), overlap)
            out = rows.drop(columns="part").loc[rows.index.repeat(near.shape[1])]
            out["shard"] = out["shard"] + "/" + near.ravel().astype(str)
            out["home"] &= np.tile(np.arange(near.shape[1]) == 0, len(rows))
            return out

        again = members.groupBy(*SHARD, "part").cogroup(dealers.groupBy(*SHARD, "part")).applyInPandas(deal, members.drop("part").schema)
        shards = stored(shards.join(counted, SHARD, "left_anti").unionByName(again), "vectors")
    return shards


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("rep_id")
    ids, graph = rows["rep_id"].to_numpy(), build(unit_rows(rows["vector"]).astype(np.float32))
    return pd.DataFrame({"rep_id": ids, "near": [ids[g[g < len(ids)]] for g in graph]})


def _search_block(least: float):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the block's queries, and for all vectors that they touch the smallest one tied to them."""
        members = rows[~rows["asks"]].sort_values("rep_id")
        asking = rows[rows["asks"]]
        ids, own, n = members["rep_id"].to_numpy(), asking["rep_id"].to_numpy(), len(members)
        if not n or not len(own):
            return pd.DataFrame({"rep_id": own, "n_links": 0, "low": own})
        flat = np.concatenate([np.zeros(0, int), *members["near"]]).astype(np.int64)
        lengths = members["near"].map(len).to_numpy()
        place = np.minimum(np.searchsorted(ids, flat), n - 1)
        graph = np.full((n, max(1, lengths.max())), n)
        column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        graph[np.repeat(np.arange(n), lengths), column] = np.where(ids[place] == flat, place, n)
        places = np.minimum(np.searchsorted(ids, own), n - 1)
        query, found = range_search(unit_rows(members["vector"]), graph, unit_rows(asking["vector"]), least,
                                    np.where(ids[places] == own, places, n))
        other = ids[found] != own[query]
        query, found = query[other], found[other]
        links = np.bincount(query, members["copies"].to_numpy()[found], len(own)).astype(np.int64)
        low_own, low = own.copy(), ids.copy()
        while True:
            least_id = np.minimum(low_own[query], low[found])
            before = low_own.sum() + low.sum()
            np.minimum.at(low_own, query, least_id)
            np.minimum.at(low, found, least_id)
            if low_own.sum() + low.sum() == before:
                break
        touched = np.unique(found)
        return pd.DataFrame({"rep_id": np.append(own, ids[touched]), "n_links": np.append(links, np.zeros(len(touched), int)),
                             "low": np.append(low_own, low[touched])})
    return search


def _search(vectors: DataFrame, pivots: dict[tuple, np.ndarray], overlap: int, least: float) -> DataFrame:
    dealt = stored(_dealt(vectors, pivots, overlap), "vectors")
    lists = dealt.groupBy(*SHARD, "block").applyInPandas(_build_shard, "rep_id long, near array<long>")
    united = lists.groupBy("rep_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = [*SHARD, "block", "turn", "rep_id", "vector", "copies", "near", "asks"]
    members = dealt.join(united, "rep_id").withColumn("turn", every).withColumn("asks", F.lit(False)).select(columns)
    asking = (dealt.where("home").withColumn("turn", F.col("block")).drop("block").withColumn("block", every)
              .withColumn("near", F.array().cast("array<long>")).withColumn("asks", F.lit(True)).select(columns))
    return stored(members.union(asking).groupBy(*SHARD, "block", "turn").applyInPandas(
        _search_block(least), "rep_id long, n_links long, low long"), "vectors")


def audit(vectors: DataFrame, links: DataFrame, least: float) -> float:
    """The share of its true links that ``links`` has for a linked vector, on average over a sample.

    Vectors without links, with some and in crowds are sampled apart and weighed by their numbers, so that
    there are enough linked ones. Crowds have an average of their own, and the lower one counts.
    """
    group = F.when(F.col("n_links") == 0, 0).when(F.col("n_links") <= CROWD, 1).otherwise(2)
    grouped = links.select("rep_id", "n_links", group.alias("group"))
    sizes = {r["group"]: r["count"] for r in grouped.groupBy("group").count().collect()}
    chosen = [grouped.where(F.col("group") == g).orderBy(F.xxhash64("rep_id", F.lit(1)), "rep_id").limit(AUDITED).toPandas()
              for g in sizes]
    if not chosen:
        return 1.0
    asked = pd.concat(chosen).set_index("rep_id")
    ids = vectors.sparkSession.createDataFrame([(int(i),) for i in asked.index], "rep_id long")
    sample = vectors.join(F.broadcast(ids), "rep_id", "left_semi").toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast(sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        for rows in batches:
            for key, own in rows.groupby(["label", "size"]):
                same = asked[(asked["label"] == key[0]) & (asked["size"] == key[1])]
                if len(same):
                    hit = unit_rows(same["vector"]) @ unit_rows(own["vector"]).T >= least
                    hit &= same["rep_id"].to_numpy()[:, None] != own["rep_id"].to_numpy()
                    yield pd.DataFrame({"rep_id": same["rep_id"].to_numpy(), "n": hit @ own["copies"].to_numpy()})

    true = vectors.mapInPandas(count, "rep_id long, n long").groupBy("rep_id").agg(F.sum("n").alias("n"))
    asked = asked.join(true.toPandas().set_index("rep_id")["n"])
    asked["weight"] = asked["group"].map(sizes) / asked["group"].map(asked["group"].value_counts())
    linked = asked[asked["n"] > 0]
    share = np.minimum(linked["n"], linked["n_links"]) / linked["n"]
    crowded = linked["group"] == 2
    return min([1.0, *[float(np.average(share[own], weights=linked["weight"][own])) for own in (crowded, ~crowded) if own.any()]])


def link_vectors(df: DataFrame, least: float = 0.98, overlap: int = 2, least_recall: float = 0.95,
                 id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: its id, n_links, component_id, kept, and the recall measured on a sample.

    Vectors link when their labels are equal and their cosine is ``least`` or more. n_links counts the
    other vectors linked directly, component_id is the smallest id reachable by links and kept marks the
    vector with that id. Vectors without id or label, without direction (null, empty or zero) or with null
    or non-finite components link with nothing, as do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("rep_id").isNotNull() & F.col("label").isNotNull() & whole & F.exists("vector", lambda x: x != 0)
    rows = df.select(F.col(id_column).cast("long").alias("rep_id"), F.col(label).alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"))
    rows = stored(rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn("code", F.xxhash64("label", "vector")), "vectors")
    vectors = stored(rows.where("usable").groupBy("label", "vector").agg(
        F.min("rep_id").alias("rep_id"), F.count("*").alias("copies")).withColumn("size", F.size("vector")), "vectors")
    pivots = _pivots(vectors, vectors.count())
    while True:
        found = _search(vectors, pivots, overlap, least)
        links = found.groupBy("rep_id").agg(F.sum("n_links").alias("n_links"))
        recall = audit(vectors, links, least)
        if recall >= least_recall or overlap >= max([1, *map(len, pivots.values())]):
            break
        overlap *= 2
    groups = connected_components(found.select(F.col("rep_id").alias("a"), F.col("low").alias("b")), "vectors")
    classes = stored(vectors.join(links, "rep_id").join(groups, F.col("rep_id") == F.col("node"), "left").select(
        F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), F.xxhash64("label", "vector").alias("own_code"),
        (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep_id").alias("component_id")), "vectors")
    same = F.col("usable") & (F.col("code") == F.col("own_code")) & (F.col("label") == F.col("own_label")) & (
        F.col("vector") == F.col("own_vector"))
    component = F.coalesce("component_id", "rep_id")
    return rows.join(classes, same, "left").select(
        F.col("rep_id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("rep_id") == component, F.lit(True)).alias("kept"),
        F.lit(recall).alias("measured_recall"))
