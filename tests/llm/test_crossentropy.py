"""Cross-entropy differences against counts kept in dictionaries."""

import math
import random
from collections import Counter

import pytest

from telestore.llm import crossentropy
from telestore.llm.crossentropy import SMOOTHING, score_documents

SCHEMA = "doc_id long, text string, target boolean, n_words string"


def brute(rows):
    words = {i: (text or "").lower().split() for i, text, *_ in rows}
    target = {i: bool(t) for i, _, t, _ in rows}
    count = {True: (Counter(), Counter()), False: (Counter(), Counter())}
    own = {}
    for i, w in words.items():
        pairs = list(zip(["<s>", *w], w))
        own[i] = Counter(a for a, _ in pairs), Counter(pairs)
        for have, new in zip(count[target[i]], own[i]):
            have.update(new)
    size = {side: sum(len(w) for i, w in words.items() if target[i] == side) for side in (True, False)}
    vocabulary = len({x for w in words.values() for x in w})
    out = {}
    for i, w in words.items():
        total = 0.0
        for pair in zip(["<s>", *w], w):
            loss = {}
            for side in (True, False):
                scale = 1 if side else size[True] / size[False]
                left = lambda k, x: (count[side][k][x] - own[i][k][x] * (target[i] == side)) * scale
                loss[side] = -math.log((left(1, pair) + SMOOTHING) / (left(0, pair[0]) + SMOOTHING * vocabulary))
            total += loss[True] - loss[False]
        out[i] = (len(w), total / len(w) if w else None)
    return out


@pytest.mark.parametrize("block_words", [300, 2_000_000])
def test_scores_equal_plain_counts(spark, monkeypatch, block_words):
    """One word makes up about a third of all text."""
    rng = random.Random(4)
    rows = []
    for i in range(150):
        good = i % 3 == 0
        words = [rng.choice("the of and to in".split() + ([f"good{rng.randrange(9)}"] if good else [f"bad{rng.randrange(9)}"])) for _ in range(rng.randrange(60))]
        rows.append((i * 11, " ".join(words), (True if good else rng.choice([False, None])) if i % 5 else None, None))
    rows += [(9_000, None, True, None), (9_001, "", None, ""), (9_002, "the " * 2_000, False, "")]
    monkeypatch.setattr(crossentropy, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(crossentropy, "PART_WORDS", block_words)
    got = {r.doc_id: (r.n_words, r.difference) for r in score_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    for i, (n, difference) in want.items():
        assert got[i][0] == n
        assert got[i][1] == (None if difference is None else pytest.approx(difference, abs=1e-4))
    plain = [i for i, text, target, _ in rows if target is None and "good" in (text or "") and "bad" not in text]
    assert plain and sum(got[i][1] < 0 for i in plain) > 0.9 * len(plain)


def test_empty_table_and_no_target(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    out = score_documents(spark.createDataFrame([(1, "a b", None, "")], SCHEMA)).collect()
    assert out[0].n_words == 2 and math.isfinite(out[0].difference)


def test_one_word_as_most_of_the_text_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(crossentropy, "BLOCK_WORDS", 500)
    rows = [(i, "the " * (20 + i % 7) + f"w{i % 5}", i % 2 == 0, "") for i in range(200)]
    want = brute(rows)
    got = score_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 200 and all(r.difference == pytest.approx(want[r.doc_id][1], abs=1e-6) for r in got)
    repeated = score_documents(spark.createDataFrame([(1 if i < 100 else i, *r) for i, *r in rows], SCHEMA)).collect()
    assert sorted(r.difference for r in repeated) == pytest.approx(sorted(r.difference for r in got))
