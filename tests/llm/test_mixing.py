"""Source mixing: targets by water filling, exact quotas, disjoint draws and even shards."""

import re

import pytest

from telestore.llm.mixing import BLOCK_WORDS, draw_blocks, mix_documents

SCHEMA = "doc_id long, text string, source string, size string"


def brute_targets(sizes, weights=(3, 1, 2), budget=1.5, most=2):
    """Shares by weight, with what a full source cannot take shared again until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, left = set(), budget * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        free = left - sum(most * sizes[s] for s in full)
        share = {s: free * weight[s] / sum(weight[t] for t in rest) for s in rest}
        above = {s for s in rest if share[s] > most * sizes[s]}
        if not above:
            return {s: share.get(s, most * sizes[s]) for s in names}
        full |= above


@pytest.fixture(scope="module")
def rows():
    out = [(i, "wörd\t" * (i * 37 % 90), f"s{i % 6}", "x") for i in range(400)]
    out += [(1000, "w " * 5_000, "s1", None), (1001, None, "s2", ""), (1002, " \n", None, ""), (1003, "one\x0btwo\x00x", None, "")]
    return out + [(2000 + i, "big text here", "hot", "") for i in range(900)]


def test_targets_and_quotas(spark, rows):
    out = {r.doc_id: r for r in mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == len(rows)
    sizes, taken = {}, {}
    for i, text, source, _ in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert out[i].size == n and 0 <= out[i].taken <= 2 * n
        sizes[source] = sizes.get(source, 0) + n
        taken[source] = taken.get(source, 0) + out[i].taken
    targets = brute_targets(sizes)
    for i, _, source, _ in rows:
        assert out[i].source_size == sizes[source]
        assert out[i].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)


def test_draws_are_disjoint_repeatable_and_evenly_dealt(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn = draw_blocks(docs).collect()
    keys = [(r.doc_id, r.block, r.epoch) for r in drawn]
    assert len(set(keys)) == len(keys)
    assert all(0 < r.words <= BLOCK_WORDS for r in drawn)
    shards = [sorted(r.position for r in drawn if r.shard == s) for s in range(16)]
    assert all(p == list(range(len(p))) for p in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    again = draw_blocks(docs.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, drawn))


def test_tables_without_words(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    out = mix_documents(spark.createDataFrame([(1, None, None, "")], SCHEMA)).collect()
    assert (out[0].size, out[0].taken, out[0].shards) == (0, 0, [])
