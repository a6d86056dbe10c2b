"""Hard negatives, ranked search and language identification on small made-up tables, against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.llm import language_id, lexical_search
from reelcast.llm.hard_negatives import LARGEST, inner_products, mine_hard_negatives


def plain_negatives(rows, k=3):
    rows = [*{(i, lab, tuple(v)): None for i, v, lab in rows if v is not None and lab is not None and None not in v and np.isfinite(v).all()}]
    whole = [[math.floor(256 * x) for x in v] for _, _, v in rows]
    expected = []
    for (i, lab, own), mine in zip(rows, whole):
        scored = sorted((-sum(a * b for a, b in zip(mine, v)), j, other) for (j, other, w), v in zip(rows, whole)
                        if i % 4 == 0 and j != i and len(w) == len(own))
        for p, j, _ in [s for s in scored if s[2] == lab][:k]:
            found = [s for s in scored if s[2] != lab and -80 * p <= -100 * s[0] <= -100 * p][:k]
            expected += [(i, j, n + 1, s[1], -p, -s[0]) for n, s in enumerate(found)]
    return sorted(expected)


def test_hard_negatives_equal_a_plain_search(spark):
    random = np.random.default_rng(1)
    vectors = (np.repeat(random.standard_normal((8, 6)), 15, axis=0) + 0.2 * random.standard_normal((120, 6))).tolist()
    rows = [(i, v, "abc"[i % 3]) for i, v in enumerate(vectors)]
    rows += [(200 + i, vectors[0], "abc"[i % 3]) for i in range(12)]  # ties
    rows += [rows[4], rows[7], rows[7], (300, [1.0, 2.0], "a"), (304, [1.0, 2.5], "a"), (301, [1.0, 2.1], "b")]
    odd = [(400, None, "a"), (404, [1.0] * 6, None), (408, [float("nan")] * 6, "a"), (412, [None] + [1.0] * 5, "b"), (416, [0.0] * 6, "a")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string")
    got = mine_hard_negatives(df.withColumn("rank", F.lit("extra")).repartition(3), F.col("vec_id") % 4 == 0, positives=3, negatives=3)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows + odd)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_scores_are_exact_whole_numbers():
    a = np.array([[2.0**40 + 1, 3.0], [1e200, 1.0]])
    assert inner_products(a[:1], a[:1])[0, 0] == LARGEST and inner_products(a[1:], -a[1:])[0, 0] == -LARGEST
    assert inner_products(np.array([[2.0**28 + 1, 1.0]]), np.array([[2.0**27 + 1, 1.0]]))[0, 0] == (2**28 + 1) * (2**27 + 1) + 1


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, k):
    docs = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    every, expected = sum(sum(c.values()) for _, c in docs), []
    found_in = Counter(t for _, c in docs for t in c)
    for item, text in queries:
        scores = []
        for i, own in docs:
            m = 75 + 25 * sum(own.values()) * len(docs) // every
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * found_in[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in plain_terms(text) if own[t])
            scores += [(-score, i)] if score else []
        expected += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(expected)


def test_search_ranks_as_a_plain_version(spark):
    random = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "中文", "x_y", "NAÏVE"]
    chance = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(random.choice(words, random.integers(1, 40), p=chance / chance.sum())) for _ in range(300)]
    docs = [*enumerate([*texts, *texts[:20], None, "", "?!", "w0 " * 5000])]
    queries = [(1, "w0 w1 W2 w50"), (2, "w3, w3 été ÉTÉ"), (3, None), (4, ""), (5, "unheard"), (6, "中文 x_y w0"), (7, " ".join(words))]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("extra")).repartition(3)
    asked = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    index = lexical_search.index_documents(df).persist()
    assert sorted(map(tuple, lexical_search.search(index, asked, k=7).collect())) == plain_search(docs, queries, 7)
    assert lexical_search.search(lexical_search.index_documents(df.limit(0)), asked).count() == 0
    assert lexical_search.search(index, asked.limit(0)).count() == 0


@pytest.mark.parametrize("step", [3, 50])
def test_reading_by_document_finds_the_best_of_long_lists(monkeypatch, step):
    monkeypatch.setattr(lexical_search, "STEP", step)
    random, ids = np.random.default_rng(step), np.arange(500)[::-1]
    for _ in range(30):
        lists, totals = [], np.zeros(500, np.int64)
        for size in random.integers(1, 300, 5):
            places, weight = np.sort(random.choice(500, size, replace=False)), int(random.integers(1, 6))
            scores = random.integers(1, 20, size)
            totals[places] += scores * weight
            lists.append((places, scores, int(scores.max()) * weight, weight))
        found, sums = lexical_search._document_at_a_time(sorted(lists, key=lambda entry: entry[2]), 9, ids)
        best = [i for i in np.lexsort((ids, -totals))[:9] if totals[i]]
        assert found.tolist() == best and sums.tolist() == totals[best].tolist()


def test_languages_are_told_apart_on_documents_held_out(spark):
    # Syllables made up for the test.
    syllables = {"aa": ["ka", "lu", "mi", "to"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ción", "os", "ña", "el"]}
    random = np.random.default_rng(3)

    def text(language):
        return " ".join("".join(random.choice(syllables[language], 3)) for _ in range(random.integers(3, 60)))

    rows = [(i, text(lang), lang) for i, lang in enumerate([*syllables] * 150)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 34 !?", None), (903, "kalumi " * 200_000, None), (None, "kalu", "bb")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.fit_languages(df.where("doc_id % 5 > 0"))
    assert model.languages == [*syllables] and (model.weights == 0).mean() > 0.9
    again = language_id.fit_languages(df.where("doc_id % 5 > 0").repartition(7))
    assert (again.weights == model.weights).all() and again.temperature == model.temperature
    got = language_id.with_language(df.withColumn("score", F.lit("old")), model).where("doc_id % 5 = 0 or doc_id >= 900").collect()
    assert np.mean([r.lang_pred == r.lang for r in got if r.doc_id < 900]) > 0.97 and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 900} == {900: "und", 901: "und", 902: "und", 903: "aa"}
    unknown = language_id.with_language(df, language_id.fit_languages(df.limit(0)))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_grams_of_long_texts_do_not_depend_on_their_parts(monkeypatch):
    text = "Añb c1d " * 50
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "CHUNK", 7)
    assert all((a == b).all() for a, b in zip(whole, language_id.gram_counts(text)))
