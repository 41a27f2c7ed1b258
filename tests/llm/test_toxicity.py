"""The toxicity model on made-up documents: accuracy on rows it never saw, misspellings, and odd rows."""

import random

import numpy as np
import pytest

from telestore.llm.toxicity import THRESHOLD, held_out, toxicity_scores, train_model

DOCS, LABELS = "doc_id long, text string, toxicity string", "doc_id long, toxic int, text string"
# Invented insults and filler, made up for these tests.
INSULTS = ["grobnik", "snarkwit", "mudbrain"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    filler = ["".join(rng.choice("aeioustrnlm") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    docs, labels = [], []
    for i in range(800):
        words = [rng.choice(filler) for _ in range(rng.randrange(5, 200))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        docs.append((i, " ".join(words), None))
        labels.append((i, toxic, None))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark, rows):
    return train_model(spark.createDataFrame(rows[0], DOCS), spark.createDataFrame([*rows[1], (5_000, 1, None), (3, None, "")], LABELS))


def test_held_out_accuracy(spark, rows, model):
    truth = {i: t for i, t, _ in rows[1]}
    out = toxicity_scores(spark.createDataFrame(rows[0], DOCS), model).where(held_out()).collect()
    right = sum((r.toxicity >= THRESHOLD) == truth[r.doc_id] for r in out)
    assert len(out) > 150 and right / len(out) > 0.95


def test_misspellings_and_odd_rows(spark, model):
    texts = ["ars tons grobnikk mait", "ars SNARKWITT, lina", "mait tons lina ars", None, "", " \n", "a", "lina " * 30_000, "lina " * 30_000 + "mudbrain"]
    out = toxicity_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert out.columns == ["doc_id", "text", "toxicity"]
    scores = {r.doc_id: r.toxicity for r in out.collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert {i for i, s in scores.items() if s >= THRESHOLD} == {0, 1, 8}


def test_without_labels_everything_is_clean(spark, rows):
    docs = spark.createDataFrame(rows[0][:5], DOCS)
    model = train_model(docs, spark.createDataFrame([], LABELS))
    assert np.isfinite(model).all()
    assert all(r.toxicity < 1e-6 for r in toxicity_scores(docs, model).collect())
    assert toxicity_scores(docs.limit(0), model).count() == 0
