"""N-gram Jaccard join by T-occurrence search.

Documents are sets of word shingles, and every shingle has an inverted list.
Two documents are alike enough only if they meet in T lists.  As DivideSkip
does, the search merges only the short lists of a document and asks how often
another document occurs there; the long lists are left out of the merge and
probed by binary search for the candidates that remain.

On Spark the merge is a shuffle by shingle.  Which lists are long is counted
over all documents beforehand.  Equal sets are searched once.  Within a list
every member is first held against one leader; after that only members of
different components are compared, so a large group of copies costs no more
than its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestore.llm.components import connected_components
from telestore.llm.storing import stored
from telestore.llm.tokens import SPACED, as_long, find_words, shingles, text_slices
from telestore.sources.tables import table_path

#: A list is long from this many documents on; only the MOST_LONG longest are, so that they fit a broadcast.
LONG_FROM = 6
MOST_LONG = 1_000_000
#: Short lists in which two documents must meet before they are compared.
MEETINGS = 2
#: Shingles counted in one task at a time.
COUNT_SHINGLES = 3_000_000
FILTER_SLOTS = 8_388_593


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text in the batch's second column."""
    for first, data, bounds in text_slices(batch.column(1)):
        found = find_words(data, bounds, SPACED)
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
            yield first + i, np.unique(shingles(found.hashes[a:b], size))


def _planes(keys: np.ndarray) -> tuple[int, bytes]:
    """Sorted keys as gaps, equal bytes together: the shuffle's compression then removes most of them."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    width = 4 if not len(gaps) or int(gaps.max()) < 1 << 32 else 8
    gaps = gaps.astype(np.uint32 if width == 4 else np.uint64)
    return width, np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, width).T).tobytes()


def _unplanes(width: int, data: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(np.uint32 if width == 4 else np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def long_lists(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The longest inverted lists: sorted 40-bit shingle keys and the number of documents of each.

    Counts every shingle of every document.  They set the order in which
    lists are merged, never which documents are found.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, (n_bytes // (COUNT_SHINGLES * 5)).bit_length())
    shift = np.uint64(40 - bits)

    def emit(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(sets))
        cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << shift)
        rows = [(i, *_planes(keys[a:b] - (np.uint64(i) << shift))) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        part, width, data = zip(*rows, strict=True)
        return pa.record_batch({"part": pa.array(part, pa.int32()), "width": pa.array(width, pa.int32()), "keys": pa.array(data, pa.binary())})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, s in _sets(batch, size):
                if len(s):
                    held.append(s >> np.uint64(24))
                    n += len(s)
                if n >= COUNT_SHINGLES:
                    yield emit(held)
                    held, n = [], 0
        if n:
            yield emit(held)

    def count(table: pa.Table) -> pa.Table:
        base = np.uint64(table.column("part")[0].as_py()) << shift
        keys = np.sort(np.concatenate([_unplanes(w.as_py(), k.as_py()) for w, k in zip(table.column("width"), table.column("keys"), strict=True)])) + base
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
        n = np.diff(np.append(first, len(keys)))
        many = n >= LONG_FROM
        return pa.table({"key": as_long(keys[first[many]]), "n_docs": n[many]})

    packed = docs.select("doc_id", "text").mapInArrow(collect, "part int, width int, keys binary")
    lists = stored(packed.groupBy("part").applyInArrow(count, "key long, n_docs long"), "long-lists")
    by_length = lists.groupBy("n_docs").agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(Window.orderBy(F.desc("n_docs"))))
    least = by_length.where(F.col("n") <= MOST_LONG).agg(F.min("n_docs")).first()[0]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found = lists.where(F.col("n_docs") >= least).toArrow()
    keys, n = found.column("key").to_numpy().astype(np.uint64), found.column("n_docs").to_numpy()
    order = np.argsort(keys)
    return keys[order], np.minimum(n[order], 1 << 22)


def short_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's shingles to merge: doc_id, digest of the set, its size n, hub, tokens and ``last``.

    A document that is alike to another shares T of its n shingles with it,
    so both occur together in MEETINGS of the n - T + MEETINGS shortest lists
    of each.  ``hub`` is the share of long lists, high for a text that many
    others copy; ``last`` is the place of its last merged list
    in the order of all lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(long_lists(docs, size))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n_docs = shared.value
        for batch in batches:
            digests, sizes, hubs, lasts, tokens = [], [], [], [], []
            for _, s in _sets(batch, size):
                n = len(s)
                length = np.zeros(n, np.int64)
                if len(keys) and n:
                    at = np.minimum(np.searchsorted(keys, s >> np.uint64(24)), len(keys) - 1)
                    length = np.where(keys[at] == s >> np.uint64(24), n_docs[at], 0)
                needed = -(-percent * n // 100)
                order = np.argsort(length, kind="stable")[:n - needed + min(MEETINGS, needed)]
                tokens.append(as_long(s)[order])
                lasts.append(int(length[order[-1]]) << 40 | int(s[order[-1]] >> np.uint64(24)) if n else 0)
                digests.append(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None)
                sizes.append(n)
                hubs.append(float((length > 0).mean()) if n else 0.0)
            bounds = np.cumsum([0, *map(len, tokens)])
            yield pa.record_batch({
                "doc_id": batch.column(0), "digest": pa.array(digests, pa.int64()), "n": pa.array(sizes, pa.int32()), "hub": pa.array(hubs, pa.float32()), "last": pa.array(lasts, pa.int64()),
                "tokens": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *tokens]))),
            })

    return docs.select("doc_id", "text").mapInArrow(choose, "doc_id long, digest long, n int, hub float, last long, tokens array<long>")


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _overlap_fits(percent: int) -> Column:
    """Whether two members of a list can still be alike.

    ``reach`` counts a document's shingles without those whose short lists
    hold nobody else.  Of two documents, the one whose merged lists end first
    finds all its common short lists merged for the other as well, so its
    reach bounds what the two share.
    """
    reach = F.when(F.col("last_a") < F.col("last_b"), F.col("reach_a")).when(F.col("last_a") > F.col("last_b"), F.col("reach_b")).otherwise(
        F.greatest("reach_a", "reach_b"))
    return 100 * reach >= percent * (F.col("n_a") + F.col("n_b") - reach)


def _early_enough(percent: int) -> Column:
    """Whether a common list is among the first that this pair must meet in, given both sizes."""
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent)) - _least_meetings(percent)
    return (F.col("place_a") < F.col("n_a") - needed) & (F.col("place_b") < F.col("n_b") - needed)


def _least_meetings(percent: int) -> Column:
    return F.least(F.lit(MEETINGS), F.ceil(percent * F.least("n_a", "n_b") / 100))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every id of ``ids`` and, by chance, some others."""
    words = ids.groupBy(F.expr(f"pmod(id, {FILTER_SLOTS}) div 64").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(id, {FILTER_SLOTS}) % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_SLOTS // 64 + 1, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def in_filter(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return bitmap[ids % FILTER_SLOTS]


def alike(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose shingle sets are alike enough, by probing one set with the other."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            chosen = batch.filter(pa.array(in_filter(wanted, doc_ids)))
            if chosen.num_rows:
                yield pa.record_batch({"id": chosen.column(0), "shingles": pa.array([s.tobytes() for _, s in _sets(chosen, size)], pa.binary())})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) else 0
                held.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    found = stored(docs.select("doc_id", "text").mapInArrow(sets, "id long, shingles binary"), "shingle-sets")
    both = pairs.select("a", "b").join(found.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        found.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(probe, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of each document (doc_id, text).

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` per cent or more; a text of fewer words
    is one shingle.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to.  Null, empty and wordless texts are
    linked with nothing.  doc_id must be unique.  Other columns are ignored.
    Sets are told apart by 64-bit hashes of words, shingles and sets.
    """
    chosen = stored(short_lists(docs, size, percent), "short-lists")
    classes = chosen.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    postings = (
        chosen.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id")
        .select(F.posexplode("tokens").alias("place_a", "token"), F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "hub")
    )
    leader = F.first(F.struct("a", "n_a", "place_a")).over(Window.partitionBy("token").orderBy(F.desc("hub"), "a"))
    lists = stored(postings.withColumn("leader", leader).select(
        "token", "a", "n_a", "place_a", F.col("leader.a").alias("b"), F.col("leader.n_a").alias("n_b"), F.col("leader.place_a").alias("place_b"),
    ).where("a <> b"), "merged-lists")

    met = lists.where(_sizes_fit("n_a", "n_b", percent)).groupBy("a", "n_a", "b", "n_b").agg(F.count("*").alias("met"))
    nearest = stored(met.where(F.col("met") >= _least_meetings(percent)).groupBy("a").agg(
        F.max(F.struct("met", (-F.col("b")).alias("b"))).alias("best")).select("a", (-F.col("best.b")).alias("b")), "nearest-leaders")
    links = stored(alike(docs, nearest, size, percent), "leader-links")
    first = stored(connected_components(links), "first-components")

    members = lists.select("token", "a", "n_a", "place_a").union(lists.select("token", "b", "n_b", "place_b").distinct())
    reach = members.groupBy("a").agg(F.count("*").alias("met")).join(chosen.withColumnRenamed("doc_id", "a"), "a").select(
        "a", F.col("last").alias("last_a"), (F.col("n") - F.size("tokens") + F.col("met")).alias("reach_a"))
    placed = members.join(reach, "a").join(first.withColumnRenamed("node", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    mixed = placed.groupBy("token").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low < _high").select("token")
    placed = stored(placed.join(mixed, "token"), "mixed-lists")
    other = placed.select("token", F.col("a").alias("b"), F.col("n_a").alias("n_b"), F.col("place_a").alias("place_b"), F.col("last_a").alias("last_b"),
                          F.col("reach_a").alias("reach_b"), F.col("root").alias("other_root"))
    meetings = (
        placed.join(other, "token")
        .where((F.col("a") < F.col("b")) & (F.col("root") != F.col("other_root")) & _sizes_fit("n_a", "n_b", percent))
        .where(_early_enough(percent) & _overlap_fits(percent))
    )
    across = meetings.groupBy("a", "n_a", "b", "n_b").agg(F.count("*").alias("met")).where(F.col("met") >= _least_meetings(percent)).select("a", "b")
    tried = nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = alike(docs, stored(across.join(tried, ["a", "b"], "left_anti"), "further-pairs"), size, percent)
    groups = connected_components(links.union(rest))

    return (
        chosen.select("doc_id", "digest", "n").join(classes, "digest", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("root", "class_id", "doc_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by four-word shingles at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), size=4, percent=85)
