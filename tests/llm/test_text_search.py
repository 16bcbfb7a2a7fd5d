"""Deduplication and decontamination against brute force on small made-up texts with odd rows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from urna.llm.decontamination import RADIUS, build_index, contaminated, find_items, near_items
from urna.llm.exact_dedup import DigestIndex, duplicates, text_digests
from urna.llm.line_dedup import drop_boilerplate
from urna.llm import near_dedup
from urna.llm.near_dedup import near_duplicates
from urna.llm.store import new_folder
from urna.llm.substring_dedup import remove_repeats


def prose(seed, n, vocabulary=5000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "a" * 70_000), (905, "é ü ñ")]


def test_repeated_passages_match_brute_force(documents):
    shared, few = prose(1, 40), prose(2, 60, 2)
    rows = [(i, f"{prose(10 + i, 30)} {shared} {prose(50 + i, i)}") for i in range(12)]
    rows += [(20, few), (21, few + " end"), (22, "go " * 40), (23, "go " * 13), (24, shared), (24, shared), (25, "go " * 12), *ODD]
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            first[key] = min(i, first.get(key, i))
    expected = []
    for i, w in split:
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        expected.append((i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    got = [tuple(r) for r in remove_repeats(documents(rows)).collect()]
    assert sorted(got) == sorted(expected)
    assert remove_repeats(documents([])).count() == 0


def test_near_duplicates_group_edited_copies_only(documents):
    base = prose(3, 300).split()
    edited = lambda k: " ".join(f"new{k}" if i == 20 * k + 9 else w for i, w in enumerate(base))
    rows = [(i, edited(i)) for i in range(10)] + [(50, " ".join(base)), (51, " ".join(base))]
    rows += [(60 + i, prose(70 + i, 300)) for i in range(5)]
    rows += [(80, " ".join(base[150:] + base[:150][::-1])), (906, "one two"), (None, "one two"), (907, ""), *ODD]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(rows)).collect()}
    assert {got[i] for i in [*range(10), 50, 51]} == {0}
    assert got[906] == got[903] == 903
    alone = [60, 61, 62, 63, 64, 80, 900, 901, 902, 904, 905, 907]
    assert [got[i] for i in alone] == alone
    assert got[None] is None
    assert near_duplicates(documents([])).count() == 0


def test_near_duplicates_are_found_in_a_crowd_that_shares_most_of_its_text(documents):
    template = prose(4, 84)
    rows = [(i, f"{template} {prose(1000 + i, 20)}") for i in range(300)]
    for i in range(100, 300, 2):  # made-up copies: the next page with its last words changed
        rows[i + 1] = (i + 1, " ".join(rows[i][1].split()[:-8]) + f" {prose(2000 + i, 8)}")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(rows)).collect()}
    assert got == {i: i - i % 2 if i >= 100 else i for i in range(300)}


def test_benchmark_items_are_found_with_small_edits(spark, documents):
    items = [(i, prose(100 + i, 30 + i)) for i in range(20)] + [(98, None), (99, "too short")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    text = dict(items)
    edited = text[19].split()
    edited[0] = "other"
    rows = [(1, f"{prose(5, 200)} {text[4].upper()}, {prose(6, 50)}"), (2, " ".join(edited)), (3, prose(7, 400))]
    rows += [(4, f"{text[5]} {prose(8, 9)} {text[6]}"), (5, " ".join(text[7].split()[:15])), (6, "too short"), *ODD]
    got = {(r["doc_id"], r["item_id"]): r for r in contaminated(documents(rows), benchmark, items_a_pass=7).collect()}
    assert set(got) == {(1, 4), (2, 19), (4, 5), (4, 6)}
    assert got[1, 4]["similarity"] == 1 and got[1, 4]["start_word"] == 200
    assert contaminated(documents(rows), benchmark.limit(0)).count() == 0


def test_index_finds_every_fingerprint_within_the_radius():
    index = build_index([(i, prose(i, 40)) for i in range(60)])
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    for i in range(400):  # made-up windows: an item's fingerprint with 10 to 24 bits changed
        bits = rng.choice(64, rng.integers(10, 25), replace=False).astype(np.uint64)
        windows[i] = index.prints[40][i % 60] ^ np.bitwise_or.reduce(np.uint64(1) << bits)
    distance = np.bitwise_count(windows[:, None] ^ index.prints[40])
    assert near_items(windows, index, 40).tolist() == np.argwhere(distance <= RADIUS).tolist()
    assert near_items(windows[:0], index, 40).tolist() == []


def test_items_at_the_threshold_are_found():
    r = random.Random(9)
    lengths = [r.randrange(30, 61) for _ in range(1500)]
    items = [(i, prose(5000 + i, n)) for i, n in enumerate(lengths)]
    texts = []
    for i, text in items:
        words = text.split()
        # One changed word near the start takes as many runs as similarity 0.8 allows.
        runs = len(words) - 4
        words[min(4, int(runs / 9) - 1)] = "changed"
        texts.append(f"{prose(9000 + i, 20)} {' '.join(words)} {prose(20_000 + i, 20)}")
    found = {(i, item) for i, item, *_ in find_items(pa.array(texts), build_index(items))}
    assert {i for i, item in found if i != item} == set()
    assert len(found) >= 0.995 * len(items)


def test_exact_duplicates_keep_the_largest_id_and_reruns_add_nothing(spark, documents):
    rows = [(1, "Same Text"), (5, "same text"), (3, "SAME TEXT"), (4, "Ä"), (6, "ä"), (7, None), (8, ""), (9, "x" * 100_000)]
    path = new_folder(spark, "digests")
    index = DigestIndex(spark, path, "digests_" + path.rsplit("-", 1)[1], buckets=3)
    digests = text_digests(documents(rows))
    index.add(digests)
    index.add(digests)
    assert index.rows().count() == 5
    got = {r["doc_id"]: r for r in duplicates(digests, index).collect()}
    assert {i: r["keep_id"] for i, r in got.items()} == {1: 5, 5: 5, 3: 5, 4: 4, 6: 6, 7: 8, 8: 8, 9: 9}
    assert got[1]["group_size"] == 3 and not got[1]["kept"] and got[5]["kept"]
    assert got[1]["text_sha256"] == hashlib.sha256(b"same text").hexdigest()


def test_the_largest_id_stays_whatever_the_order_of_batches(spark, documents):
    batches = [[(1, "a"), (2, "b"), (None, "c"), (None, "d")], [(3, "A"), (4, "c"), (5, "e")], [(2, "e"), (None, "a"), (0, "b")]]
    expected = {"a": 3, "b": 2, "c": 4, "d": None, "e": 5}
    for order in ([0, 1, 2], [2, 1, 0], [0, 1, 2, 0]):
        path = new_folder(spark, "digests")
        index = DigestIndex(spark, path, "digests_" + path.rsplit("-", 1)[1], buckets=2)
        for i in order:
            index.add(text_digests(documents(batches[i])))
        got = {r["text_sha256"]: r["keep_id"] for r in index.rows().collect()}
        assert got == {hashlib.sha256(t.encode()).hexdigest(): i for t, i in expected.items()}


def test_lines_go_by_their_share_of_the_site(spark):
    menu = "home | about"
    rows = [(i, f"{menu}\nown line {i}", "a") for i in range(20)] + [(100 + i, f"own {i}", "b") for i in range(20)]
    rows += [(130, f"{menu}\nreport", "b"), (131, None, None), (132, "", "a"), (133, menu, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("_drop", F.lit(1))
    out = drop_boilerplate(docs)
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert out.columns == docs.columns and len(got) == len(rows)
    assert got[3] == "own line 3" and got[130] == f"{menu}\nreport" and got[133] == ""
    assert got[131] is None and got[132] == ""


def test_lines_that_only_near_copies_share_stay(spark):
    article = [prose(300 + k, 30) for k in range(10)]
    # Made-up copies: each has one line of its own.
    rows = [(i, "\n".join([*article[:5], f"edit {i}", *article[5:]]), "a") for i in range(20)]
    rows += [(100 + i, prose(400 + i, 40), "a") for i in range(40)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {i: text for i, text, _ in rows}


def test_small_sites_lose_their_repeated_lines(spark):
    rows = [(i, f"{'all rights reserved' if i < 3 else 'no notice ' + str(i)}\n{prose(500 + i, 30)}", "a") for i in range(9)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {i: text.split("\n")[1] if i < 3 else text for i, text, _ in rows}


def test_a_line_on_a_twelfth_of_the_pages_is_boilerplate(spark):
    rows = [(i, f"{'all rights reserved' if i % 12 == 0 else 'no notice ' + str(i)}\n{prose(600 + i, 30)}", "a") for i in range(240)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {i: text.split("\n")[1] if i % 12 == 0 else text for i, text, _ in rows}


def test_comparisons_in_a_crowd_grow_with_its_size_only(documents, monkeypatch):
    aligned = []

    def counted(pairs, texts, verified=near_dedup._verified):
        aligned.append(pairs.count())
        return verified(pairs, texts)

    monkeypatch.setattr(near_dedup, "_verified", counted)
    base, r = prose(9, 60).split(), random.Random(9)
    for n in (400, 1600):
        aligned.clear()
        # Made-up copies: each has one word of its own, so that only copies changed close by are similar.
        places = [r.randrange(60) for _ in range(n)]
        rows = [(i, " ".join([*base[:at], f"new{i}", *base[at + 1 :]])) for i, at in enumerate(places)]
        got = {x["doc_id"]: x["class_id"] for x in near_duplicates(documents(rows)).collect()}
        assert sum(aligned) < 50 * n
        runs = [{tuple(t.split()[k : k + 5]) for k in range(56)} for _, t in rows[:400]]
        similar = [(i, j) for i in range(400) for j in range(i) if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])]
        assert sum(got[i] == got[j] for i, j in similar) >= 0.9 * len(similar) > 0
