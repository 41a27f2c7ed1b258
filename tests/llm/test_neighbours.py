"""Multi-index hashing: complete within the radius, and recall against brute force."""

import numpy as np
import pytest

from telestore.llm.neighbours import MultiIndex, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("n_bytes", [3, 8])
def test_probing_finds_every_code_in_the_radius(n_bytes):
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 256, (3_000, n_bytes), dtype=np.uint8)
    codes[:300] = codes[0]
    index = MultiIndex(codes)
    for radius in (0, 1, n_bytes, 2 * n_bytes + 1, 3 * n_bytes + 2, 8 * n_bytes):
        want = np.flatnonzero(np.unpackbits(codes ^ codes[5], axis=1).sum(1) <= radius)
        assert (index.within(codes[5], radius) == want).all()


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 32))
    vectors = (centres[rng.integers(0, 12, 2_000)] + rng.normal(size=(2_000, 32))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, [float(x) for x in v], None) for i, v in enumerate(vectors)]
    odd = [(2_000, None, ""), (2_020, [0.0] * 32, ""), (2_040, [float("nan")] + [1.0] * 31, ""), (2_060, [None] + [1.0] * 31, ""), (2_080, [float("inf")] * 32, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 2_000, 20))
    found = 0
    exact = vectors.astype(float)
    for q, hits in got.items():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, 21))
        scores = (exact * exact[q]).sum(1)
        assert all(s == pytest.approx(scores[v], abs=1e-12) for _, v, s in hits)
        assert [(-s, v) for _, v, s in hits] == sorted((-s, v) for _, v, s in hits)
        best = np.lexsort((np.arange(2_000), -np.where(np.arange(2_000) == q, -np.inf, scores)))[:20]
        found += len(set(best) & {h[1] for h in hits})
    assert found / (20 * len(got)) >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0] * 4, ""), (1, [0.5, 1.0] * 4, ""), (2, [0.5, 1.0] * 4, "")], SCHEMA)
    out = nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in out] == [(1, 1), (2, 2)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
