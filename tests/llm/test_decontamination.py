"""Phrase search through the positional index against a plain scan of the words."""

import random
import re

import pytest

from telestore.llm import decontamination
from telestore.llm.decontamination import contaminated_documents

DOCS, TESTS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def brute(docs, tests, window=13):
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
    out = {}
    for doc_id, text, *_ in docs:
        have, hit, items = words(text), set(), set()
        for item_id, item, *_ in tests:
            w = words(item)
            n = min(len(w), window)
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(have) - n + 1):
                    if have[j:j + n] == w[i:i + n]:
                        hit |= set(range(j, j + n))
                        items.add(str(item_id) if item_id is not None else "")
        out[doc_id] = (len(have), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(have))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["the", "of", "Über", "été", "x1", "Q", "zwölf", "end"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    tests = [(i, text(n), "x") for i, n in enumerate([3, 13, 14, 20, 40, 5, 1, 16])]
    tests += [(50, None, None), (51, "...", None), (None, text(15), None), (3, text(18), None), (60, tests[4][1], None)]
    docs = [(i, text(rng.randrange(60)), None) for i in range(120)]
    docs += [(200 + i, text(9) + tests[i % 8][1].upper() + " " + text(30), "y") for i in range(40)]
    docs += [(300, None, None), (301, "", None), (302, " - ", None), (303, "the" * 50_000, None), (304, text(3_000) + tests[4][1], None)]
    return docs, tests


def test_hits_equal_a_plain_scan(spark, rows, monkeypatch):
    docs, tests = rows
    want = brute(docs, tests)
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(tests, TESTS)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contaminated_documents(*frames).collect()}
    assert got == want
    monkeypatch.setattr(decontamination.test_blocks, "__defaults__", (20,))
    split = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contaminated_documents(*frames).collect()}
    assert split == want


def test_slack_finds_words_near_their_places(spark):
    docs = spark.createDataFrame([(1, "one two so three four", ""), (2, "four three two one", ""), (3, "one x y z two three four", "")], DOCS)
    tests = spark.createDataFrame([(1, "one two three four", "")], TESTS)
    hit = lambda slack: {r.doc_id for r in contaminated_documents(docs, tests, slack=slack).collect() if r.n_hit}
    assert hit(0) == set()
    assert hit(1) == {1}


def test_empty_tables(spark):
    docs, tests = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([], TESTS)
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contaminated_documents(docs, tests).collect()] == [(2, 0, False)]
    assert contaminated_documents(docs.limit(0), tests).count() == 0
