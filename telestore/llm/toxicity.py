"""Toxicity scores from subword-bag embeddings and a linear softmax.

Every character n-gram of a word has a vector.  The vectors of a passage of
a few words are averaged and a softmax layer tells toxic passages from
clean ones; vectors and layer are trained together.  A misspelt word shares
most n-grams with the word it comes from, so it scores nearly the same.  A
document scores as its worst passage does, however long it is.

Labels mark whole documents.  Training therefore alternates between picking
each document's worst passage under the present model and fitting the model
to those passages and to all that were picked from clean documents before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.llm.storing import stored
from telestore.llm.tokens import ALPHANUMERIC, LOWER, find_words, text_slices
from telestore.sources.tables import table_path

#: Labelled documents used for training at most, picked by a hash of their id.
TRAIN_ROWS = 6_000
THRESHOLD = 0.3
GRAMS = (4, 5)
PASSAGE_WORDS = 6
BUCKET_BITS = 18
DIMENSIONS = 4
ROUNDS = 4
STEPS = 60
#: A passage with fewer n-grams is averaged as if it had this many, the rest without meaning.
LEAST_GRAMS = 30
#: Documents of average class mix that an n-gram is assumed to have had before training.
PRIOR = 6.0

_GRAM_CODES = np.random.default_rng(11).integers(1, 1 << 31, 256, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SPACE = np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8)


def grams(data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the ``n``-gram that starts at each byte, and whether it lies in one word and its two borders."""
    text = _SPACE[data]
    codes = _GRAM_CODES[text]
    size = max(0, len(data) - n + 1)
    h = np.full(size, n, np.uint32)
    for i in range(n):
        h = h * np.uint32(0x01000193) + codes[i:i + size]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    gaps = np.concatenate([[0], np.cumsum(text == 32, dtype=np.int32)])
    inner = gaps[n - 1:n - 1 + size] == gaps[1:1 + size]
    return (h >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), inner


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all passages of a slice, and each text's first passage.

    A passage starts at every word; the last words of a text make shorter ones.
    Texts must begin and end with a space.
    """
    words = find_words(data, bounds, ALPHANUMERIC)
    counts = np.diff(words.bounds)
    last = np.minimum(np.arange(len(words.starts)) + PASSAGE_WORDS, np.repeat(words.bounds[1:], counts)) - 1
    return words.starts - 1, words.ends[last] - 1, words.bounds


def _sums(data: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over the bytes: of the weights of the n-grams that start before each, and of their number."""
    total, number = np.zeros(len(data) + 1, np.float64), np.zeros(len(data) + 1, np.int32)
    for n in GRAMS:
        bucket, inner = grams(data, n)
        total[1:len(bucket) + 1] += np.where(inner, weights[bucket], 0.0)
        number[1:len(bucket) + 1] += inner
    return np.cumsum(total), np.cumsum(number)


def worst_passages(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its highest mean weight of a passage (-inf without n-grams) and that passage's byte range."""
    begin, end, first = passages(data, bounds)
    total, number = _sums(data, weights)
    n = number[end] - number[begin]
    mean = np.where(n > 0, (total[end] - total[begin]) / np.maximum(n, LEAST_GRAMS), -np.inf)
    best, at = np.full(len(bounds) - 1, -np.inf), np.zeros((2, len(bounds) - 1), np.int64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        best[full] = np.maximum.reduceat(mean, first[full])
        hit = np.flatnonzero(mean == np.repeat(best, np.diff(first)))
        text = np.searchsorted(first, hit, "right") - 1
        _, one = np.unique(text, return_index=True)
        at[:, text[one]] = begin[hit[one]], end[hit[one]]
    return best, at[0], at[1]


def train(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Fits the model; returns each bucket's share in the toxic logit, followed by the bias.

    The average and the softmax are linear, so vectors and layer fold into
    one number a bucket once training is over.
    """
    n_buckets = 1 << BUCKET_BITS
    if not len(toxic) or toxic.all() or not toxic.any():
        return np.append(np.zeros(n_buckets), 30.0 if len(toxic) and toxic.all() else -30.0).astype(np.float32)
    slices = list(text_slices(texts))
    seen = np.zeros((2, n_buckets))
    for first, data, bounds in slices:
        buckets = [grams(data, n) for n in GRAMS]
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = np.unique(np.concatenate([bucket[a:max(a, b - n + 1)][inner[a:max(a, b - n + 1)]] for n, (bucket, inner) in zip(GRAMS, buckets, strict=True)]))
            seen[int(toxic[first + i]), own] += 1
    share = toxic.mean()
    weights = np.log((seen[1] + PRIOR * share) / (seen[0] + PRIOR * (1 - share)) * (1 - share) / share)
    known = seen.sum(0) >= 3
    weights[~known] = 0.0

    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (n_buckets, DIMENSIONS))
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2))
    direction = layer[:, 1] - layer[:, 0]
    vectors += np.outer(weights - vectors @ direction, direction) / (direction @ direction)
    vectors[~known] = 0.0
    bias = np.array([0.0, -2.0])
    clean: list[np.ndarray] = []
    for _ in range(ROUNDS):
        weights = vectors @ (layer[:, 1] - layer[:, 0])
        bad = []
        for first, data, bounds in slices:
            buckets = [grams(data, n) for n in GRAMS]
            best, begin, end = worst_passages(data, bounds, weights)
            for i in np.flatnonzero(end > begin):
                own = np.concatenate([bucket[begin[i]:end[i]][inner[begin[i]:end[i]]] for bucket, inner in buckets])
                if not len(own):
                    continue
                (bad if toxic[first + i] else clean).append(own)
        if not bad or not clean:
            break
        vectors, layer, bias = _fit(bad + clean, np.repeat([1, 0], [len(bad), len(clean)]), vectors, layer, bias, known)
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]).astype(np.float32)


def _fit(bags, labels, vectors, layer, bias, known):
    """Full-batch Adam steps on the cross-entropy of the picked passages, both classes weighing the same, with weight decay."""
    used, flat = np.unique(np.concatenate(bags), return_inverse=True)
    lengths = np.array([len(b) for b in bags])
    starts, sizes = np.cumsum(lengths) - lengths, np.maximum(lengths, LEAST_GRAMS)
    order = np.argsort(flat, kind="stable")
    groups = np.flatnonzero(np.diff(flat[order], prepend=-1))
    bag_of = np.repeat(np.arange(len(bags)), lengths)[order]
    params = [vectors[used], layer.copy(), bias.copy()]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    target = np.eye(2)[labels]
    share = 0.5 / np.bincount(labels)[labels]
    for step in range(1, STEPS + 1):
        v, w, b = params
        mean = np.add.reduceat(v[flat], starts) / sizes[:, None]
        logits = mean @ w + b
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - target) * share[:, None]
        back = error @ w.T / sizes[:, None]
        slopes = [np.add.reduceat(back[bag_of], groups) + 1e-6 * v, mean.T @ error + 1e-4 * w, error.sum(0)]
        slopes[0][~known[used]] = 0.0
        for i, g in enumerate(slopes):
            m, s = moments[i]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            params[i] = params[i] - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    vectors = vectors.copy()
    vectors[used] = params[0]
    return vectors, params[1], params[2]


def held_out(key: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring and never trained on."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def _spaced(text: str = "text") -> Column:
    return F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit("")), F.lit(" "))


def train_model(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> np.ndarray:
    """The model learnt from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text), held-out rows left aside.

    Trains in one task on ``rows`` labelled documents at most, a fixed
    sample.  Null labels are skipped.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    rows_in = docs.select("doc_id", _spaced().alias("text")).join(F.broadcast(sample), "doc_id")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        weights = train(table.column("text"), table.column("toxic").to_numpy())
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    found = stored(rows_in.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "weights binary"), "toxicity-model").first()
    return np.frombuffer(found.weights, np.float32) if found else train(pa.array([], pa.string()), np.zeros(0, bool))


def toxicity_scores(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, replacing a column of that name; empty and null texts score 0 or the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != "toxicity"]
    schema = docs.select(*kept).withColumn("toxicity", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value[:-1].astype(np.float64), float(shared.value[-1])
        for batch in batches:
            best = [worst_passages(data, bounds, weights)[0] for _, data, bounds in text_slices(batch.column(batch.num_columns - 1))]
            best = np.concatenate(best) if best else np.zeros(0)
            logit = np.where(np.isfinite(best), best, 0.0) + bias
            columns = [*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(logit, -50, 50))), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*kept, _spaced().alias("_spaced_text")).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, with the rows whose labels the model never saw marked as held out."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    scored = toxicity_scores(docs.select("doc_id", "text"), train_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
