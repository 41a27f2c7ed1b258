"""Removal of repeated byte strings against a scan over sets of strings."""

import random

import numpy as np

from telestore.llm.repeats import MATCH_BYTES, pieces, remove_repeats, repeated_seeds

SCHEMA = "doc_id long, text string, kept string"


def brute(rows):
    seen, out = {}, {}
    texts = {i: (t or "").encode() for i, t, _ in rows}
    for i in sorted(texts):
        for j in range(len(texts[i]) - MATCH_BYTES + 1):
            seen.setdefault(texts[i][j:j + MATCH_BYTES], i)
    for i, t in texts.items():
        gone = bytearray(len(t))
        for j in range(len(t) - MATCH_BYTES + 1):
            if seen[t[j:j + MATCH_BYTES]] < i:
                gone[j:j + MATCH_BYTES] = b"\x01" * MATCH_BYTES
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


def test_removal_equals_a_scan(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (45, 48, 49, 50, 51, 60, 120, 300)]
    rows = [(i * 3 + 1, "".join(rng.choice([text(rng.randrange(60)), rng.choice(shared), rng.choice(shared)[5:]]) for _ in range(rng.randrange(6))), None)
            for i in range(150)]
    rows += [(1_000 + i, rows[7][1], "") for i in range(20)] + [(2_000, None, None), (2_001, "", None), (2_002, "a" * 49, ""), (2_003, "a" * 49, "")]
    rows += [(2_004, "a" * 5_000, ""), (2_005, "b" + "a" * 50, ""), (2_006, "ab" * 3_000, ""), (0, "ba" * 40, "")]
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute(rows)


def test_short_texts_only(spark):
    rows = [(1, "short", None), (2, None, None), (3, "short", None)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_text_without_repeats_is_not_sent(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared, alone = text(2_000), [text(20_000) for _ in range(4)]
    found = repeated_seeds(spark.createDataFrame([(shared + alone[0],), (alone[1],), (alone[2] + shared,), (alone[3],), (None,)], "text string"), 84_000)
    seeds = lambda t: pieces(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[2]
    assert found.holds(seeds(shared)).all()
    assert found.holds(seeds(alone[1])).mean() < 0.01
