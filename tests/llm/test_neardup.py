"""Groups of near copies against a comparison of every pair."""

import itertools
import random
import re

import pytest

from telestore.llm.components import connected_components
from telestore.llm.neardup import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def brute(rows, size, percent):
    sets, root = {}, {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
        root[i] = i
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "of", "and", "to"] * 6 + [f"w{i}" for i in range(400)] + ["É", "x\x00y", "Über"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    line = text(25)
    texts = [line + text(rng.randrange(5, 80)) for _ in range(60)]
    for _ in range(12):
        base = text(rng.randrange(30, 200))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    hot = text(120)
    for _ in range(80):
        copy = list(hot)
        copy[rng.randrange(120)] = rng.choice(words)
        texts.append(copy)
    texts += [text(n) for n in (1, 2, 3, 4, 5, 6) for _ in range(12)] + [["the"]] * 5 + [["the"] * 3_000, ["the"] * 9] + [hot] * 30
    rng.shuffle(texts)
    rows = [(7 * i + 3, rng.choice([" ", "\n", "\t "]).join(t), "x") for i, t in enumerate(texts)]
    return rows + [(1, None, None), (2, "", None), (9_000, " \n", ""), (9_001, None, "")]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect()}
    assert got == brute(rows, size, percent)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)] + [(7, 7), (8, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, 8, *range(200, 260))}
