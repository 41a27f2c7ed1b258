"""Cross-entropy difference of two n-gram models.

A target model is learnt from documents of the wanted kind, a background
model from all others.  Both are bigram models over one vocabulary, and the
background counts are scaled to the amount of target text, so the models
have seen equally much.  A document's score is the mean difference of its
words' losses under the two: the lower, the more it is like the target.

Documents are dealt over blocks of bounded size.  A block sums its n-grams
before anything is shuffled, so the commonest word is one entry a block.
Tasks by n-gram add those sums up and send every block the totals it asked
for, with which it scores its own documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.llm.storing import stored
from telestore.llm.tokens import SPACED, find_words, mixed, text_slices
from telestore.sources.tables import table_path

#: Words in a block of documents, about, and words behind a task that adds up n-grams.
BLOCK_WORDS = 1_000_000
PART_WORDS = 400_000
#: Occurrences that smoothing lends every word after every context.
SMOOTHING = 0.01
#: Ids of target documents that are sent to every task at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_START = np.uint64(0x5851F42D4C957F2D)
_CONTEXT = np.uint64(0x2545F4914F6CDD1D)
_PAIRED = np.uint64(0x9E3779B97F4A7C15)


def corpus_size(docs: DataFrame) -> tuple[int, int, int]:
    """Words of the target documents, of the others, and distinct words of all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, bounds in text_slices(batch.column(0)):
                words = find_words(data, bounds, SPACED)
                n = np.diff(words.bounds)
                mine = target[first:first + len(n)]
                seen = np.unique(words.hashes)
                yield pa.record_batch({"word": pa.array([None, *seen.view(np.int64)], pa.int64()),
                                       "n_target": pa.array([n[mine].sum(), *[0] * len(seen)], pa.int64()),
                                       "n_other": pa.array([n[~mine].sum(), *[0] * len(seen)], pa.int64())})

    found = docs.select("text", "target").mapInArrow(count, "word long, n_target long, n_other long")
    row = found.groupBy("word").agg(F.sum("n_target").alias("t"), F.sum("n_other").alias("o")).agg(F.sum("t"), F.sum("o"), F.count("word")).first()
    return row[0] or 0, row[1] or 0, max(1, row[2] or 0)


def _block_grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct n-grams in order, the place of each occurrence in them, its text, and the words of each text.

    The first half of the occurrences are contexts, the other half bigrams.
    The first word of a text follows a start mark.
    """
    contexts, bigrams, counts = [], [], []
    for _, data, bounds in text_slices(texts):
        words = find_words(data, bounds, SPACED)
        before = np.concatenate([words.hashes[:1], words.hashes[:-1]])
        before[words.bounds[:-1][np.diff(words.bounds) > 0]] = _START
        contexts.append(mixed(before ^ _CONTEXT))
        bigrams.append(mixed(before * _PAIRED + words.hashes))
        counts.append(np.diff(words.bounds))
    n_words = np.concatenate(counts)
    grams, at = np.unique(np.concatenate(contexts + bigrams), return_inverse=True)
    return grams, at, np.tile(np.repeat(np.arange(len(n_words)), n_words), 2), n_words


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and ``difference`` of each document (doc_id, text, target).

    ``difference`` is the mean over the words of target loss less background
    loss, in nats; null for texts without words.  A document is scored by
    the counts of all others, never its own.  A null ``target`` counts as
    false.  Rows that repeat a doc_id are documents of their own.  Other
    columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("target", F.lit(False)).alias("target"))
    n_target, n_other, n_vocabulary = corpus_size(docs)
    n_blocks = max(8, (n_target + n_other) // BLOCK_WORDS)
    n_parts = max(8, (n_target + n_other) // PART_WORDS)
    scale = n_target / n_other if n_other else 0.0
    # rows are dealt by text too, so that one id on many rows does not fill a block
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))

    def count(table: pa.Table) -> pa.Table:
        grams, at, text, _ = _block_grams(table.column("text"))
        target = table.column("target").to_numpy().astype(bool)[text]
        in_target, in_all = np.bincount(at, target, len(grams)).astype(np.int64), np.bincount(at, minlength=len(grams))
        edges = [(i << 64) // n_parts for i in range(1, n_parts)]
        cuts = [0, *np.searchsorted(grams, np.array(edges, np.uint64)), len(grams)]
        rows = [{"part": i, "block": table.column("block")[0].as_py(), "grams": _planes(np.diff(grams[a:b], prepend=np.uint64(0))),
                 "in_target": _planes(in_target[a:b].astype(np.int32)), "in_other": _planes((in_all - in_target)[a:b].astype(np.int32))}
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("block", pa.int64()), *[(n, pa.binary()) for n in ("grams", "in_target", "in_other")]]))

    def add_up(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unplanes(g.as_py(), np.uint64), dtype=np.uint64) for g in table.column("grams")]
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        ends = np.cumsum([len(g) for g in grams])[:-1]
        totals = {}
        for name in ("in_target", "in_other"):
            sums = np.bincount(at, np.concatenate([_unplanes(c.as_py(), np.int32) for c in table.column(name)])).astype(np.int64)
            totals[name] = pa.array([_planes(t) for t in np.split(sums[at], ends)], pa.binary())
        return pa.table({"part": table.column("part"), "block": table.column("block"), **totals})

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        grams, at, text, n_words = _block_grams(texts.column("text"))
        if not len(grams):
            return pa.table({"doc_id": texts.column("doc_id"), "n_words": n_words, "difference": pa.nulls(len(n_words), pa.float64())})
        totals = totals.sort_by("part")
        in_target, in_other = (np.concatenate([_unplanes(c.as_py(), np.int64) for c in totals.column(n)]) for n in ("in_target", "in_other"))
        context = np.zeros(len(grams), bool)
        context[at[:len(at) // 2]] = True
        pairs, own = np.unique(at * len(n_words) + text, return_counts=True)
        gram, text = np.divmod(pairs, len(n_words))
        target = texts.column("target").to_numpy().astype(bool)[text]
        weight = np.where(context[gram], SMOOTHING * n_vocabulary, SMOOTHING)
        t = in_target[gram] - own * target
        o = (in_other[gram] - own * ~target) * scale
        part = np.where(context[gram], -own, own) * (np.log(o + weight) - np.log(t + weight))
        total = np.bincount(text, part, len(n_words))
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": n_words, "difference": pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)})

    sums = blocks.groupBy("block").applyInArrow(count, "part long, block long, grams binary, in_target binary, in_other binary")
    totals = sums.groupBy("part").applyInArrow(add_up, "part long, block long, in_target binary, in_other binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, f"doc_id {kind}, n_words long, difference double")


def _planes(values: np.ndarray) -> bytes:
    """Equal bytes of all values together, which the shuffle's compression shrinks well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T).tobytes()


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def document_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good, as a cross-entropy difference."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("target"))
    marked = stored(good, "target-documents")
    if marked.count() <= BROADCAST_IDS:
        marked = F.broadcast(marked)
    return score_documents(docs.select("doc_id", "text").join(marked, "doc_id", "left"))
