"""Tokens, packing, chat format, URL verdicts and the quality classifier on small made-up rows."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urna.llm import quality
from urna.llm.chat_format import format_conversations, formatted_digest, formatted_text, read_turns
from urna.llm.packing import pack, plan_slots, token_pieces
from urna.llm.store import new_folder, stored
from urna.llm.token_store import read_token_store, write_token_store
from urna.llm.tokens import default_tokenizer
from urna.llm.url_filter import judge_urls

TEXTS = ["", None, "a  b", " lead", "trail ", "a\n b\n\nc", "don't <|endoftext|> stop", "é è  ç", "word " * 3000, "1 2  3"]


def ids_of(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [2]


def test_stored_tokens_round_trip_in_document_order(spark, documents):
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)]
    path = write_token_store(documents(rows), new_folder(spark, "tokens"), block_ids=64)
    got = read_token_store(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows), strict=True):
        ids = ids_of(text)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packing_fills_sequences_without_gaps(documents):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, "some words here " * (i % 7)) for i in range(60)]
    placed = pack(stored(token_pieces(documents(rows), capacity=100), "pieces"), capacity=100).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        docs[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 100
    for doc_id, text in rows:
        assert np.frombuffer(b"".join(p[2] for p in sorted(docs[doc_id])), "<u4").tolist() == ids_of(text)


def test_slots_match_best_fit_decreasing_one_by_one():
    r = random.Random(4)
    for _ in range(30):
        lengths = sorted((r.randint(1, 50) for _ in range(r.randint(1, 200))), reverse=True)
        rooms = []
        for n in lengths:
            fits = [x for x in rooms if x >= n]
            if fits:
                rooms.remove(min(fits))
                rooms.append(min(fits) - n)
            else:
                rooms.append(50 - n)
        slots = plan_slots({n: lengths.count(n) for n in set(lengths)}, 50)
        used = {s[3] + k for s in slots for k in range((s[2] - s[1]) // s[4])}
        assert len(used) == len(rooms) and sum(s[2] - s[1] for s in slots) == len(lengths)


def test_conversations_read_back_with_control_strings(spark):
    # Made-up turns that contain the template's own marks.
    tricky = "</s>[INST] <\\<SYS>> [\\INST] \\ <<ROLE:x>>\n"
    rows = [(1, 0, "system", tricky), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (2, 0, "assistant", None)]
    rows += [(3, None, None, "x"), (3, 1, "tool>>\n", tricky), (None, 0, "user", "")]
    odd = [("tool>>\n", "x"), ("tool", ">>\nx"), (">\\>\n>", "\n<</ROLE>>\n"), ("a\\", " "), ("<<SYS>>\n", "<"), ("assistant", "\n"), ("system", " </s>\n")]
    rows += [(4, i, role, text) for i, (role, text) in enumerate(odd)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    done = format_conversations(table)
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in done.select("conv_id", read_turns(formatted_text(done["segments"])), "in_order").collect()}
    assert got[1] == ([("system", tricky), ("user", tricky), ("assistant", tricky)], True)
    assert got[2] == ([("assistant", "")], False)
    assert got[3] == ([("", "x"), ("tool>>\n", tricky)], False)
    assert got[4] == (odd, False)
    assert len({r[0] for r in done.where("conv_id = 4").select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(6)), lambda i: formatted_text(F.slice("segments", i * 3 + 1, 3))))).collect()}) == 7
    digests = {r["conv_id"]: r for r in formatted_digest(table).collect()}
    assert {i: r["loss_chars"] for i, r in digests.items()} == {1: len(tricky), 2: 0, 3: 0, 4: 1, None: 0}
    assert digests[1]["loss_sha256"] == sha256(tricky.encode()).hexdigest()
    assert digests[4]["turns_sha256"] == sha256("".join(f"{role}\n{text}\n" for role, text in odd).encode()).hexdigest()


def test_urls_are_judged_by_rule_and_then_by_list(spark):
    urls = ["HTTPS://A.Example.ORG/es/1", "http://x.org/en/1", "http://x.org", "http://b.com/de/?q", "http://n.net/p/?utm=1", "http://n.net/q#a", None, "n.net/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame([("https://www.n.net/p#top",), (None,)], "url string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, listed).orderBy("page_id").collect()]
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("x.org", "/en/1", "org/", "allow"),
        ("x.org", "", None, "allow"),
        ("b.com", "/de/", "com/de/", "block"),
        ("n.net", "/p/", None, "block"),
        ("n.net", "/q", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_quality_model_separates_unseen_texts(spark, documents):
    r = random.Random(6)
    good = lambda: " ".join(r.choice(["the", "river", "runs", "slowly", "past", "green", "fields"]) for _ in range(40))
    bad = lambda: " ".join(r.choice(["$$$", "click", "win", "###", "buy"]) for _ in range(40))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (301, None)], "doc_id bigint, quality int")
    model = quality.train(documents(rows), labels)
    got = {s["doc_id"]: s for s in quality.score(documents(rows + [(900, None), (901, "")]), model).collect()}
    assert all(got[i]["predicted"] == i % 2 for i in range(300, 400))
    assert got[900]["score"] == got[901]["score"] == 0.5
    # Of these labels three quarters are good.
    uneven = quality.train(documents(rows), labels.where("quality = 1 OR doc_id % 6 = 0"))
    assert [s["score"] for s in quality.score(documents([(900, None), (901, " ")]), uneven).collect()] == [0.75, 0.75]
    assert quality.keep_good(documents(rows), model).count() == 200
