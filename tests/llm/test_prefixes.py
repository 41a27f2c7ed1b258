"""The prefix trie against a walk over all prefixes."""

import hashlib
import random

from telestore.llm.prefixes import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def walk(rows, further=()):
    turns = {c: [] for c in further}
    for c, t, r, x, _ in rows:
        if c is not None:
            turns.setdefault(c, []).append((t is not None, t or 0, r or "", x or ""))
    turns = {c: [(r, x) for _, _, r, x in sorted(v)] for c, v in turns.items()}
    members = {}
    for c, v in turns.items():
        for d in range(len(v) + 1):
            members.setdefault(tuple(v[:d]), []).append(c)
    out = {}
    for p, cs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(cs) if len(turns[c]) == len(p))
        out[min(cs), len(p)] = (
            min(members[p[:-1]]) if p else None, len(cs), sum(len(q) == len(p) + 1 for q in below),
            sum(not any(len(r) == len(q) + 1 and r[:len(q)] == q for r in below) for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q), hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(df):
    rows = df.collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_trie_equals_a_walk(spark):
    rng = random.Random(2)
    rows = []
    for c in range(160):
        for t in range(rng.choice([0, 1, 2, 3, 8, 9, 17, 20])):
            # turns made up for this test; few texts, so that many openings meet
            rows.append((c * 900 - 5_000, t, rng.choice(["user", None]), rng.choice(["", "é!", "yes" * (t % 3)]) if t % 5 == 0 else "go on", "x"))
    rows += [r for r in rows if r[0] == 4_000] + [(7, None, "user", "first", ""), (7, 0, None, None, ""), (7, 0, None, None, ""), (None, 1, "user", "x", "")]
    rng.shuffle(rows)
    further = [-1, 3, 7]
    got = found(prefix_nodes(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in further], "conv_id long")))
    assert got == walk(rows, further)


def test_copies_and_an_empty_table(spark):
    rows = [(c, t, "user", f"turn {t}", "") for c in range(9_000) for t in range(2)]
    assert found(prefix_nodes(spark.createDataFrame(rows, SCHEMA))) == {
        (0, d): (0 if d else None, 9_000, int(d < 2), 1, 8_999 * 6 * (3 - max(d, 1)),
                 hashlib.sha256(b"" if d < 2 else ",".join(map(str, range(9_000))).encode()).hexdigest()) for d in range(3)}
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
