"""Archives, mixes and embeddings on small made-up tables, against brute force."""

import base64
import hashlib
import io

import numpy as np
import pandas as pd
import pytest

from reelcast.llm import mixing, similar_vectors, web_archives
from reelcast.llm.similar_vectors import audit, link_vectors


def test_archives_return_every_page_and_repeat_no_payload(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c\nd", None), (4, "", ""), (5, "x", "y" * 200_000)]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    rows = {r.page_id: r for r in web_archives.read_archives(spark, str(tmp_path / "w")).collect()}
    assert [(rows[i].record_type, rows[i].refers_to) for i in range(1, 6)] == [
        ("response", None), ("revisit", 1), ("response", None), ("revisit", 3), ("response", None)]
    for i, _, html in pages:
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert bytes(rows[5].payload) == b"y" * 200_000 and rows[2].payload_bytes == len("<p>é</p>".encode())


def test_a_cut_archive_is_an_error():
    import gzip
    data = gzip.compress(b"one") + gzip.compress(b"two" * 1000)
    assert [*web_archives.members(io.BytesIO(data), 7)] == [b"one", b"two" * 1000]
    with pytest.raises(ValueError):
        list(web_archives.members(io.BytesIO(data[:-20]), 7))


def test_permutations_cover_every_number(spark):
    from pyspark.sql import functions as F
    for n in (1, 2, 7, 100):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5)).alias("x")).collect()
        assert sorted(r.x for r in rows) == [*range(n)]


def test_mix_meets_targets_and_limits(spark):
    docs = [(i, "a" if i % 3 else "b", "w " * (i % 50)) for i in range(900)] + [(900, None, "x " * 700), (901, "c", None)]
    df = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mixing.mix_report(df).toPandas().sort_values("doc_id", ignore_index=True)
    assert len(rows) == len(docs) and (rows["taken"] <= 2 * rows["size"]).all()
    by = rows.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((by["taken"] - by["target"]).abs() <= mixing.BLOCK_WORDS).all()
    # b (3 parts of 6) stops at twice its words, and so does each source that the excess lifts beyond that.
    sizes = {name or "": rows.loc[[d[1] == name for d in docs], "size"].sum() for name in ("a", "b", "c", None)}
    weights, fixed = dict(zip(["a", "b", "c", ""], [3, 1, 2, 3])), {}
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(fixed.values())
        free = {k: rest * w / sum(weights[j] for j in weights if j not in fixed) for k, w in weights.items() if k not in fixed}
        over = {k: 2.0 * sizes[k] for k, v in free.items() if v > 2 * sizes[k]}
        if not over:
            break
        fixed |= over
    targets = {d[1] or "": t for d, t in zip(docs, rows["target"])}
    assert targets == pytest.approx(fixed | free)
    assert abs(by["target"].sum() - 1.5 * rows["size"].sum()) < 1e-6
    assert mixing.mix_report(df.limit(0)).count() == 0


def test_the_mix_holds_unbroken_runs_of_the_texts_by_shard(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(mixing.draw_slots, "__defaults__", (0, mixing.BLOCK_WORDS, 8))
    texts = {i: " " + "".join(f"w{i}_{k}" + ("\n\n" if k % 7 == 0 else "  ") for k in range(40 + 90 * (i % 12))) for i in range(60)}
    df = spark.createDataFrame([(i, "ab"[i % 2], t) for i, t in texts.items()], "doc_id long, source string, text string")
    rows = mixing.mix_documents(df).withColumn("part", F.spark_partition_id()).toPandas()
    assert all(r.text in texts[r.doc_id] for r in rows.itertuples())
    taken = rows.assign(n=rows["text"].str.split().map(len)).groupby("doc_id")["n"].sum()
    report = mixing.mix_report(df).toPandas().set_index("doc_id")["taken"]
    assert taken.to_dict() == report[report > 0].to_dict()
    assert rows["shard"].nunique() > 10 and (rows.groupby("shard")["part"].nunique() == 1).all()
    assert (rows["shard"] != rows["shard"].shift()).sum() == rows["shard"].nunique()
    whole = mixing.mix_documents(df.withColumn("source", F.lit("a")), share=1.0).toPandas()
    assert whole["text"].str.len().sum() == sum(map(len, texts.values()))


def test_vector_classes_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centre = random.standard_normal((6, 16))
    vectors = np.concatenate([c + 0.12 * random.standard_normal((40, 16)) for c in centre] + [random.standard_normal((60, 16))])
    labels = [int(i % 2) for i in range(len(vectors))]
    rows = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, vectors[0].tolist(), 0)]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    every, kinds, ids = np.concatenate([vectors, vectors[:1]]), np.array([*labels, 0]), [*range(len(rows)), 904]
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (kinds[:, None] == kinds)
    np.fill_diagonal(close, False)
    assert [got[i].n_links for i in ids] == close.sum(axis=1).tolist()
    lowest, before = np.array(ids), None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(before, np.where(close, before, before.max()).min(axis=1))
    assert [(got[i].component_id, got[i].kept) for i in ids] == [(low, low == i) for i, low in zip(ids, lowest.tolist())]
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in (900, 901, 902, 903))


def test_a_crowd_does_not_hide_the_lost_links_of_pairs(spark):
    random = np.random.default_rng(5)
    pairs = np.repeat(random.standard_normal((60, 32)), 2, axis=0)
    vectors = np.concatenate([np.ones((150, 32)), pairs]) + 0.001 * random.standard_normal((270, 32))
    rows = spark.createDataFrame([(0, v.tolist(), i, 1, 32) for i, v in enumerate(vectors)],
                                 "label int, vector array<double>, rep_id long, copies long, size int")
    for lost, recall in ((0, 1.0), (30, 0.75)):
        found = [(i, 149 if i < 150 else int(i >= 150 + lost)) for i in range(270)]
        assert audit(rows, spark.createDataFrame(found, "rep_id long, n_links long"), 0.98) == pytest.approx(recall)


def test_large_shards_are_dealt_to_pivots_of_their_own(spark, monkeypatch):
    """With low limits, one shard after another is dealt again; pairs stay together and each vector asks once."""
    monkeypatch.setattr(similar_vectors, "PIVOTS", 64)
    monkeypatch.setattr(similar_vectors, "SHARD_ROWS", 40)
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    first = rng.normal(size=(1500, 16))
    vectors = np.concatenate([first, first + rng.normal(size=first.shape) * 0.01])
    df = spark.createDataFrame(pd.DataFrame({"rep_id": range(3000), "label": 1, "size": 16, "vector": [*vectors]}))
    pivots = similar_vectors._pivots(df, 3000)
    dealt = similar_vectors._dealt(df, pivots, 2).toPandas()
    assert dealt["shard"].str.contains("/").any() and dealt["blocks"].max() < 8
    assert sorted(dealt.loc[dealt["home"], "rep_id"]) == [*range(3000)]
    home = dealt[dealt["home"]].set_index("rep_id")["shard"]
    places = dealt.groupby("rep_id")["shard"].agg(set)
    assert np.mean([home[i] in places[(i + 1500) % 3000] for i in range(3000)]) > 0.95
