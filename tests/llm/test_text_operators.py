"""Corpus operators on small texts made up for these tests, against plain or library versions."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.llm import byte_pairs, pseudonyms, quality_rules, token_files, toxicity, weak_labels
from reelcast.llm.queries import tokenizer_file
from reelcast.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicate_classes
from reelcast.llm.graphs import connected_components

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "It's we'll 'tis don''t 'S", "a  b\n\n c\t", "naïve 中文 🙂 ٣٤ x1", " 　x", "z" * 5000,
         "one two three four five six seven eight nine " * 3, "same line\nsame line\n \n#tag <b> $5"]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark):
    import tiktoken
    ranks = byte_pairs.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.BytePairs(ranks).ranks, special_tokens={})
    rows = byte_pairs.with_decoded_bytes(byte_pairs.with_token_ids(frame(spark), ranks), ranks)
    for row in rows.withColumn("unpacked", byte_pairs.unpack_ids(F.col("token_ids"))).collect():
        assert row.unpacked == library.encode_ordinary(row.text or "") and bytes(row.decoded).decode() == (row.text or "")
    assert byte_pairs.with_token_ids(frame(spark, []), ranks).count() == 0


def test_token_files_round_trip_in_any_order_and_notice_damage(spark, tmp_path):
    tokenizer = byte_pairs.read_ranks(spark, tokenizer_file("byte_bpe_50k.json"))
    token_files.write_token_files(frame(spark), str(tmp_path / "files"), tokenizer, end_id=2)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    mixed = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files"), shuffle_seed=1).collect()}
    assert rows == mixed and [*sorted(rows)] == [*range(len(TEXTS))]
    assert [rows[i].start for i in range(len(TEXTS))] == [sum(rows[k].n_tokens for k in range(i)) for i in range(len(TEXTS))]
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert [np.frombuffer(rows[i].token_ids, "<u4").tolist() for i in rows] == [
        [*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2] for i in rows]
    record = bytearray(token_files.frame(b"data"))
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_files.unframe(record)


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside |= set(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)]


def test_statistics_equal_a_plain_count(spark):
    rows = quality_rules.with_statistics(frame(spark)).orderBy("doc_id").collect()
    assert [[r[c] for c in quality_rules.COUNTS] for r in rows] == [plain_statistics(t) for t in TEXTS]


def test_documents_beyond_the_fixed_limits_are_dropped(spark):
    texts = [*TEXTS, " ".join(f"word{i}" for i in range(19)), " ".join(f"word{i}" for i in range(20)), "a b c d e f g h i j " * 4]
    trees = quality_rules.fit_rules(frame(spark, texts).withColumn("quality", F.lit(None).cast("int")))
    rows = quality_rules.with_verdict(frame(spark, texts), trees).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words, _, _, _, repeated = plain_statistics(text)
        assert row.base_failed == (words < 20 or 100 * repeated > 30 * words) and row.kept == (not row.base_failed)


def test_tree_scores_follow_their_constraints():
    from reelcast.llm.boosted_trees import fit
    random = np.random.default_rng(0)
    rows = random.random((2000, 2))
    labels = (rows[:, 0] + 0.3 * random.standard_normal(2000) < 0.5).astype(float)
    trees = fit(rows, labels, [-1, 0])
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(trees.scores(line)) <= 1e-12).all()
    assert ((trees.scores(rows) >= 0.5) == labels).mean() > 0.75
    assert fit(rows[:0], labels[:0], [0, 0]).scores(rows).min() > 0.99


def test_near_duplicate_classes_equal_all_comparisons(spark):
    import xxhash
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(words).upper(), None, "  ", "one two", "unlike all others here"]

    def fingerprint(text):
        own = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r.doc_id: r for r in near_duplicate_classes(frame(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    lowest, before = [*range(len(prints))], None
    while lowest != before:
        before = lowest
        lowest = [min(before[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    assert [got[i].component_id for i in range(len(prints))] == lowest and len(set(lowest)) > 3
    kept = {r.doc_id for r in drop_near_duplicates(frame(spark, texts)).collect()}
    assert kept == {r.component_id for r in got.values()}


def test_a_crowded_block_links_all_its_fingerprints(spark):
    prints = [1 << a | 1 << b for a in range(18) for b in range(a, 18)]
    links = link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    classes = connected_components(links).collect()
    assert {r.node for r in classes} == set(prints) and {r.component for r in classes} == {1}


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers and addresses made up for the test.
    text = "4111 1111 1111 1111, 4111-1111-1111-1111, 4111111111111112; +1 (202) 555-0143; 10.1.2.3 999.1.1.1; 2024-02-29 2023-02-29; a.b@mail.example.com"
    rows = pseudonyms.with_pseudonyms(frame(spark, [text, text, None, "", "no figures"]), "key", count="n").orderBy("doc_id").collect()
    new = rows[0].text
    assert rows[1].text == new and rows[0].n == 6 and [r.text for r in rows[2:]] == [None, "", "no figures"]
    cards = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", new)
    assert re.sub(r"\D", "", cards[0]) == re.sub(r"\D", "", cards[1]) != "4111111111111111"
    digits = [int(c) for c in re.sub(r"\D", "", cards[0])][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert all(same in new for same in ("4111111111111112", "999.1.1.1", "2023-02-29", "+1 ("))
    assert not any(old in new for old in ("555-0143", "10.1.2.3 ", "2024-02-29", "a.b@"))
    every = spark.range(100).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 2, "0"), F.lit("k"), "x").alias("d"))
    assert len({r.d for r in every.collect()}) == 100


def test_cards_in_any_groups_and_dates_by_month_are_replaced(spark):
    # Card numbers and dates made up for the test.
    cards = ["3782 822463 10005", "3782-822463-10005", "6304 0000 0000 0000 000", "630400 0000000000000", "4222 222 222 222"]
    near = ["12 4111 1111 1111 1111 7.5", "2024 4111 1111 1111 1111", "3782 822463 10005 4111 1111 1111 1111"]
    dates = ["06/30/2024", "12/13/1999"]
    kept = ["3782 822463 10006", "13/13/2024", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "5 12 2024-13-30 17 1234567"]
    beside = ["77 12345 2024-06-30 2024-07-01", "1234 56 234-567-8901"]
    texts = [*cards, *near, *dates, *kept, *beside]
    rows = {texts[r.doc_id]: r for r in pseudonyms.with_pseudonyms(frame(spark, texts), "key", count="n").collect()}
    assert [rows[t].n for t in texts] == [1] * 5 + [1, 1, 2] + [1] * 2 + [0] * 4 + [2, 1]
    assert all(re.sub(r"\d", "0", rows[t].text) == re.sub(r"\d", "0", t) for t in texts)
    assert all(rows[t].text == t for t in kept) and all(rows[t].text != t for t in [*cards, *dates])
    assert not any("4111" in rows[t].text for t in near) and all(int(rows[t].text[3:5]) > 12 for t in dates)


def test_cards_anywhere_in_long_rows_of_numbers_are_replaced(spark):
    # Card number made up for the test.
    card = "4111 1111 1111 1111"
    texts = [" ".join(["7"] * n) + f" {card} 7" for n in (1, 36, 39, 41, 78, 400, 20_000)]
    rows = pseudonyms.with_pseudonyms(frame(spark, texts), "key", count="n").orderBy("doc_id").collect()
    assert [r.n for r in rows] == [1] * len(texts) and len({r.text.replace("7 ", "", 20_000)[:4] for r in rows}) >= 1
    assert all(len(r.text) == len(t) and card not in r.text for r, t in zip(rows, texts))


def test_equal_values_stay_linked_in_every_form(spark):
    # Dates, numbers and accounts made up for the test.
    dates = ["2022-08-19", "2022/08/19", "19/08/2022", "19.08.2022", "08/19/2022"]
    phones = ["(202) 555-0143", "202-555-0143", "202.555.0143", "+1 202 555 0143", "+1 202-555-0143"]
    others = ["+44 20 7946 0958", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    kept = ["2025550143", "GB83 WEST 1234 5698 7654 32", "1.202.555.0143.9"]
    texts = [*dates, *phones, *others, *kept]
    new = [r.text for r in pseudonyms.with_pseudonyms(frame(spark, texts), "key").orderBy("doc_id").collect()]
    y, m, d = new[0].split("-")
    assert new[:5] == [f"{y}-{m}-{d}", f"{y}/{m}/{d}", f"{d}/{m}/{y}", f"{d}.{m}.{y}", f"{m}/{d}/{y}"] and new[0] != dates[0] and int(d) > 12
    assert len({re.sub(r"\D", "", t)[-10:] for t in new[5:10]}) == 1 and new[5] != phones[0]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(new[10:13], others)) and new[13:] == kept
    for account in new[11:13]:
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_the_key_is_secret_and_stays_the_same(spark, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    key = pseudonyms.stored_key(spark)
    assert len(key) == 64 and pseudonyms.stored_key(spark) == key
    plan = pseudonyms.with_pseudonyms(frame(spark), key)._jdf.queryExecution().toString()
    assert key not in plan and "secret" not in plan
    with pytest.raises(ValueError):
        pseudonyms.with_pseudonyms(frame(spark), "")


def test_toxic_terms_are_learned_and_found_in_disguise(spark):
    rows = [(i, f"plain words number {i} " + ("you dreadful oaf" if i % 4 == 0 else "you kind soul"), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["what an 0AF", "what an оaf", "what a day", None, ""]
    scores = [r.toxicity for r in toxicity.with_toxicity(frame(spark, texts), lexicon).orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:]) and all(0 <= s <= 1 for s in scores)
    terms = ("trash",)
    assert not toxicity.matches(toxicity.fold("a trash can"), terms, ("trash can",)) and toxicity.matches(" trash", terms, ("trash can",))


def test_exception_phrases_end_with_their_words_and_take_time_in_proportion():
    terms, phrases = ("cannibal", "trash"), ("trash can", "can opener trash")
    for text, count in (("trash can", 0), ("trash cannibal", 2), ("a trash can. trash", 1), ("trash can opener trash trash", 1)):
        assert sum(toxicity.matches(toxicity.fold(text), terms, phrases).values()) == count, text
    seconds = []
    for n in (50_000, 200_000):
        folded, start = toxicity.fold("trash can trash " * n), time.perf_counter()
        assert toxicity.matches(folded, terms, phrases)[1] == n
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 10 * seconds[0]


def test_votes_tell_poor_documents_without_labels(spark):
    good = [" ".join(f"word{chr(97 + (i * k) % 26)}{chr(97 + k % 26)}" for k in range(60)) for i in range(1, 80)]
    poor = [" ".join(f"WORD{chr(65 + (i + k) % 26)}!!" for k in range(60)) for i in range(12)]
    docs = frame(spark, good + poor)
    rows = weak_labels.with_quality(docs, weak_labels.fit_scorer(docs)).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id < len(good)) for r in rows]) > 0.95


def test_each_heuristic_gets_the_accuracy_that_it_has():
    random = np.random.default_rng(2)
    poor = random.random(20_000) < 0.1
    against = {True: np.array([0.95, 0.8, 0.6, 0.4, 0.2, 0.05]), False: np.array([0.01, 0.05, 0.02, 0.1, 0.01, 0.05])}
    cast = np.where(random.random((len(poor), 6)) < np.where(poor[:, None], against[True], against[False]), -1, 1)
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    good = weak_labels.estimate(patterns, counts.astype(float))
    for kind, chance in ((True, 1 - good), (False, good)):
        rates = (chance * counts) @ (patterns < 0) / (chance @ counts)
        assert np.abs(rates - against[kind]).max() < 0.05
