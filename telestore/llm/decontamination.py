"""Benchmark decontamination with a distributed positional inverted index.

The index is split by documents: every segment holds the postings of its own
documents, so building it moves no text.  A posting list gives the positions
of one word in the segment's stream of words.  A phrase is looked up by
taking the positions of its rarest word and keeping those at which the other
words, rarest first, stand at their own distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.llm.storing import stored
from telestore.llm.tokens import ALPHANUMERIC, as_long, find_words, text_slices
from telestore.sources.tables import table_path

WINDOW = 13
#: Test words sent to the tasks at once; larger test sets are searched in several blocks.
BLOCK_WORDS = 2_000_000
SEGMENT_WORDS = 4_000_000
INDEX_SCHEMA = "doc_ids binary, doc_starts binary, terms binary, term_starts binary, positions binary"
HIT_SCHEMA = "doc_id long, n_words long, hits array<int>, item_ids array<string>"


@dataclass
class Segment:
    """Postings of some documents: word ``terms[i]`` stands at ``positions[term_starts[i]:term_starts[i + 1]]``."""

    doc_ids: np.ndarray
    doc_starts: np.ndarray
    terms: np.ndarray
    term_starts: np.ndarray
    positions: np.ndarray

    @classmethod
    def build(cls, doc_ids: np.ndarray, counts: np.ndarray, words: np.ndarray, where: np.ndarray) -> Segment:
        order = np.argsort(words, kind="stable")
        words = words[order]
        first = np.flatnonzero(np.diff(words, prepend=words[:1] + np.uint64(1)))
        starts = np.concatenate([[0], np.cumsum(counts)])
        return cls(doc_ids, starts, words[first], np.append(first, len(words)), where[order].astype(np.int32))

    def row(self) -> dict[str, bytes]:
        return {
            "doc_ids": self.doc_ids.astype(np.int64).tobytes(), "doc_starts": self.doc_starts.astype(np.int64).tobytes(),
            "terms": self.terms.astype(np.uint64).tobytes(), "term_starts": self.term_starts.astype(np.int64).tobytes(),
            "positions": self.positions.tobytes(),
        }

    @classmethod
    def read(cls, row: dict) -> Segment:
        kinds = (("doc_ids", np.int64), ("doc_starts", np.int64), ("terms", np.uint64), ("term_starts", np.int64), ("positions", np.int32))
        return cls(*(np.frombuffer(row[name], kind) for name, kind in kinds))

    def lists(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the posting lists of ``words`` begin and how long they are; 0 for absent words."""
        if not len(self.terms):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        found = self.terms[at] == words
        return self.term_starts[at], np.where(found, self.term_starts[at + 1] - self.term_starts[at], 0)

    def phrase(self, begins: np.ndarray, sizes: np.ndarray, slack: int = 0) -> np.ndarray:
        """Starts of a phrase given its words' lists.

        With ``slack``, each word may stand up to that many words before or
        after its own place (a proximity match); else the match is exact.
        """
        order = np.argsort(sizes, kind="stable")
        rarest = order[0]
        starts = self.positions[begins[rarest]:begins[rarest] + sizes[rarest]].astype(np.int64) - rarest
        for k in order[1:]:
            if not len(starts):
                break
            places = self.positions[begins[k]:begins[k] + sizes[k]]
            at = np.searchsorted(places, starts + k - slack)
            near = places[np.minimum(at, len(places) - 1)]
            starts = starts[(at < len(places)) & (near <= starts + k + slack)]
        return starts


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """The positional index of ``docs`` (doc_id, text), one row per segment of about SEGMENT_WORDS words.

    Only words of the sorted ``vocabulary`` are posted, for no other word can
    match; positions count every word.  A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        parts, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in text_slices(batch.column(1)):
                found = find_words(data, bounds, ALPHANUMERIC)
                hashes, where = found.hashes, np.arange(len(found.hashes)) + size
                held = kept[np.minimum(np.searchsorted(kept, hashes), len(kept) - 1)] == hashes if len(kept) else np.zeros(len(hashes), bool)
                hashes, where = hashes[held], where[held]
                parts.append((ids[first:first + len(bounds) - 1], np.diff(found.bounds), hashes, where))
                size += len(found.hashes)
                if size >= SEGMENT_WORDS:
                    yield _segment_batch(parts)
                    parts, size = [], 0
        if parts:
            yield _segment_batch(parts)

    return docs.select("doc_id", "text").mapInArrow(build, INDEX_SCHEMA)


def _segment_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    segment = Segment.build(*(np.concatenate(column) for column in zip(*parts, strict=True)))
    return pa.RecordBatch.from_pylist([segment.row()], pa.schema([(n.split()[0], pa.binary()) for n in INDEX_SCHEMA.split(", ")]))


@dataclass
class TestBlock:
    """Windows of some test texts: the words of all items in a row, and each window's first word, length and item id."""

    words: np.ndarray
    first: np.ndarray
    length: np.ndarray
    item_id: np.ndarray


def test_blocks(tests: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[TestBlock]:
    """The test texts in blocks of bounded size, at least one; only one block is held at a time."""
    texts, ids, size = [], [], 0
    for item_id, text in tests.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if size >= block_words:
            yield _test_block(texts, ids, window)
            texts, ids, size = [], [], 0
        texts.append(text)
        ids.append(item_id)
        size += len(text or "") // 4
    yield _test_block(texts, ids, window)


def _test_block(texts: list[str | None], ids: list[str], window: int) -> TestBlock:
    words, first, length, item = [np.zeros(0, np.uint64)], [], [], []
    row = size = 0
    for _, data, bounds in text_slices(pa.array(texts, pa.large_string())):
        found = find_words(data, bounds, ALPHANUMERIC)
        for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            starts = np.arange(max(1, b - a - window + 1) if b > a else 0)
            first.append(starts + a + size)
            length.append(np.full(len(starts), min(b - a, window)))
            item.extend([ids[row]] * len(starts))
            row += 1
        words.append(found.hashes)
        size += len(found.hashes)
    whole = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return TestBlock(np.concatenate(words), whole(first), whole(length), np.array(item, object))


def search_index(index: DataFrame, block: TestBlock, slack: int = 0) -> DataFrame:
    """Occurrences of a block's windows, one row per document of the index.

    ``hits`` are the positions in the document of the words that a window
    covers, ``item_ids`` the items with such a window.
    """
    shared = index.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                yield _search_segment(Segment.read(row), tests, slack)

    return index.mapInArrow(search, HIT_SCHEMA)


def _search_segment(segment: Segment, tests: TestBlock, slack: int) -> pa.RecordBatch:
    n_words, n_docs = int(segment.doc_starts[-1]), len(segment.doc_ids)
    begins, sizes = segment.lists(tests.words)
    absent = np.concatenate([[0], np.cumsum(sizes == 0)])
    possible = np.flatnonzero(absent[tests.first + tests.length] == absent[tests.first])
    cover = np.zeros(n_words + 1, np.int32)
    items: list[set[str]] = [set() for _ in range(n_docs)]
    for w in possible:
        a, n = tests.first[w], int(tests.length[w])
        starts = segment.phrase(begins[a:a + n], sizes[a:a + n], slack)
        starts = starts[(starts >= 0) & (starts + n <= n_words)]
        doc = np.searchsorted(segment.doc_starts, starts, "right") - 1
        whole = starts + n <= segment.doc_starts[doc + 1]
        np.add.at(cover, starts[whole], 1)
        np.add.at(cover, starts[whole] + n, -1)
        for d in np.unique(doc[whole]):
            items[d].add(tests.item_id[w])
    hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
    at = np.searchsorted(hit, segment.doc_starts)
    inside = hit - np.repeat(segment.doc_starts[:-1], np.diff(at))
    return pa.record_batch({
        "doc_id": pa.array(segment.doc_ids, pa.int64()),
        "n_words": pa.array(np.diff(segment.doc_starts), pa.int64()),
        "hits": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(inside, pa.int32())),
        "item_ids": pa.array([list(x) for x in items], pa.list_(pa.string())),
    })


def contaminated_documents(docs: DataFrame, tests: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """How much of each document (doc_id, text) repeats the test texts (item_id, text).

    A word is hit if it lies in an occurrence of ``window`` consecutive words
    of an item, or of a whole shorter item.  A document is contaminated when
    a twentieth of its words or more are hit.  Columns: doc_id, n_words,
    n_hit, item_ids (sorted as text) and contaminated.

    Case of A-Z does not matter.  Null and wordless texts match nothing but
    stay in the result; an item without id has the id ``''``, and items of
    equal id count once.  doc_id must be unique.  Other columns are ignored.
    """
    found = None
    for block in test_blocks(tests, window):
        index = stored(build_index(docs, np.unique(block.words)), "positional-index")
        hits = search_index(index, block, slack)
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    return merged.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats the benchmark, so that test questions are kept out of training."""
    docs, tests = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return contaminated_documents(docs, tests).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
