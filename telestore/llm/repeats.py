"""Removal of long byte strings that an earlier document already holds.

Every string of MATCH_BYTES bytes belongs to its least k-mer, so equal
strings meet in the same task however far apart their documents are.
Neighbouring strings with the same k-mer travel as one piece of text.  A
first pass over the k-mers alone tells which occur once in all documents, and
pieces with those stay where they are.  The task keeps the pieces whose k-mer
several documents hold, sorts their suffixes as far as MATCH_BYTES bytes, and
finds for each string the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.llm.tokens import byte_hashes, range_hashes, text_slices
from telestore.sources.tables import table_path

MATCH_BYTES = 50
SEED_BYTES = 16
#: Bytes of document text behind a task of the removal, about.
PART_BYTES = 6_000_000
#: The same for a task of the search, which takes its k-mers in SEARCH_STEPS steps to bound its memory.
SEARCH_BYTES = 16_000_000
SEARCH_STEPS = 4
#: Bytes of pieces that are packed together, so that rows stay few and large in a corpus of any size.
PACKED_BYTES = 12_000_000
#: Bytes of document text behind a block of the filter of repeated k-mers, and the most slots of a block and of all blocks.
BLOCK_BYTES = 64_000_000
BLOCK_SLOTS = 1 << 22
FILTER_SLOTS = 1 << 30
_CODEC = "zstd"
#: Pieces overlap, so their text is most of what is shuffled and worth a slower compression.
TEXT_LEVEL = 6


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, least k-mer and text of each piece of a slice."""
    n = len(data) - MATCH_BYTES + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64))
    least = _sliding_minimum(byte_hashes(data, SEED_BYTES), MATCH_BYTES - SEED_BYTES + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:n] == text[MATCH_BYTES - 1:]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:n] != text[:n - 1])
    start = np.flatnonzero(new & whole)
    edges = np.flatnonzero(new | ~whole)
    after = np.append(edges, n)[np.searchsorted(edges, start, "right")]
    return start, after - start, least[start], text[start]


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    out = np.empty(len(keys), np.uint64)
    out[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return out


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix by its first MATCH_BYTES bytes; equal strings rank equally.

    Ranks by 8 bytes give those by 16 and 32, and two overlapping ranks by
    32 bytes those by MATCH_BYTES.
    """
    padded = np.concatenate([text, np.full(8, 255, np.uint8)])
    keys = np.zeros(len(text), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i:i + len(text)]
    ranks = _ranks(keys)
    for step in (8, 16, MATCH_BYTES - 32):
        later = np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), np.uint64)])
        ranks = _ranks(ranks << np.uint64(32) | later)
    return ranks


def pack_places(doc: np.ndarray, offset: np.ndarray, count: np.ndarray, seed: np.ndarray) -> bytes:
    """Where pieces come from, as differences with equal bytes together, so that they compress well.

    Half of a k-mer's hash is enough to tell the groups of one task apart;
    strings that meet by chance are still compared as text.
    """
    steps = np.stack([np.diff(doc, prepend=0), np.diff(offset, prepend=0), count])
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1))
    return pa.compress(planes.tobytes() + seed.astype(np.uint32).tobytes(), _CODEC, asbytes=True)


def unpack_places(packed: bytes, n: int) -> np.ndarray:
    """Rows doc, offset, count and k-mer of the ``n`` packed pieces."""
    data = np.frombuffer(pa.decompress(packed, 28 * n, _CODEC, asbytes=True), np.uint8)
    steps = np.ascontiguousarray(data[:24 * n].reshape(3, 8, n).transpose(0, 2, 1)).view(np.int64).reshape(3, n)
    return np.stack([np.cumsum(steps[0]), np.cumsum(steps[1]), steps[2], data[24 * n:].view(np.uint32).astype(np.int64)])


class RepeatedSeeds:
    """Which k-mers occur more than once: a bitmap for each block of k-mers, true by chance for some others."""

    def __init__(self, n_blocks: int):
        self.slots = min(BLOCK_SLOTS, 1 << (FILTER_SLOTS // n_blocks).bit_length() - 1)
        self.bits = np.zeros((n_blocks, self.slots // 8), np.uint8)

    def block(self, seeds: np.ndarray) -> np.ndarray:
        return ((seeds >> np.uint64(32)) % np.uint64(len(self.bits))).astype(np.int64)

    def holds(self, seeds: np.ndarray) -> np.ndarray:
        slot = (seeds % np.uint64(self.slots)).astype(np.int64)
        return (self.bits[self.block(seeds), slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def repeated_seeds(docs: DataFrame, n_bytes: int) -> RepeatedSeeds:
    """The k-mers of more than one piece in all documents (text), which have ``n_bytes`` bytes."""
    found = RepeatedSeeds(max(8, n_bytes // BLOCK_BYTES))
    slots, block_of = found.slots, RepeatedSeeds(len(found.bits)).block

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                seed = pieces(data, bounds)[2]
                if len(seed):
                    block = block_of(seed)
                    seed = seed[np.argsort(block, kind="stable")].astype(np.uint32)
                    held, n = np.unique(block, return_counts=True)
                    yield pa.record_batch({"block": pa.array(held), "seeds": pa.array([x.tobytes() for x in np.split(seed, np.cumsum(n)[:-1])], pa.binary())})

    def mark(table: pa.Table) -> pa.Table:
        seeds = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("seeds")]))
        marked = np.zeros(slots, bool)
        marked[seeds[1:][seeds[1:] == seeds[:-1]] % np.uint32(slots)] = True
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(marked, bitorder="little").tobytes()], pa.binary())})

    sent = docs.select("text").mapInArrow(send, "block long, seeds binary")
    for block, bits in sent.groupBy("block").applyInArrow(mark, "block long, bits binary").collect():
        found.bits[block] = np.frombuffer(bits, np.uint8)
    return found


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges of each document (doc_id, text) covered by strings of documents with a smaller doc_id."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_bytes = _text_bytes(docs)
    n_parts = max(8, n_bytes // SEARCH_BYTES)
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_seeds(docs, n_bytes))

    def packed(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc, offset, count, seed, data = (np.concatenate(x) for x in zip(*found, strict=True))
        size = count + MATCH_BYTES - 1
        start = np.cumsum(size) - size
        part = (seed % np.uint64(n_parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        doc, offset, count, seed, size, start, part = (x[order] for x in (doc, offset, count, seed, size, start, part))
        ends = np.flatnonzero(np.diff(part, append=-1)) + 1
        codec, rows = pa.Codec(_CODEC, compression_level=TEXT_LEVEL), []
        for a, b in zip([0, *ends[:-1]], ends, strict=True):
            body = data[_spans(start[a:b], size[a:b])]
            rows.append((int(part[a]), int(b - a), pack_places(doc[a:b], offset[a:b], count[a:b], seed[a:b]), len(body), codec.compress(body.tobytes(), asbytes=True)))
        return pa.record_batch(dict(zip(("part", "n", "places", "size", "body"), map(list, zip(*rows, strict=True)), strict=True)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, bounds in text_slices(batch.column(1)):
                start, count, seed, text = pieces(data, bounds)
                kept = repeated.value.holds(seed)
                if not kept.any():
                    continue
                start, count, seed, text = (x[kept] for x in (start, count, seed, text))
                waiting.append((ids[first + text], start - bounds[text], count, seed, data[_spans(start, count + MATCH_BYTES - 1)]))
                n_waiting += len(waiting[-1][-1])
                if n_waiting >= PACKED_BYTES:
                    yield packed(waiting)
                    waiting, n_waiting = [], 0
        if waiting:
            yield packed(waiting)

    def search(table: pa.Table) -> pa.Table:
        places = np.concatenate([unpack_places(p.as_py(), n.as_py()) for p, n in zip(table.column("places"), table.column("n"), strict=True)], axis=1)
        text = np.concatenate([np.frombuffer(pa.decompress(b.as_py(), n.as_py(), _CODEC, asbytes=True), np.uint8)
                               for b, n in zip(table.column("body"), table.column("size"), strict=True)])
        begin = np.cumsum(places[2] + MATCH_BYTES - 1) - (places[2] + MATCH_BYTES - 1)
        step = places[3] * SEARCH_STEPS >> 32
        return pa.concat_tables([covered(text, begin[step == i], *places[:, step == i]) for i in np.unique(step)])

    cuts = docs.mapInArrow(cut, "part long, n long, places binary, size long, body binary")
    return cuts.groupBy("part").applyInArrow(search, "doc_id long, start long, end long")


def covered(text: np.ndarray, begin: np.ndarray, doc: np.ndarray, offset: np.ndarray, count: np.ndarray, seed: np.ndarray) -> pa.Table:
    """Ranges (doc_id, start, end) of the strings of pieces that a smaller document has too; a piece's text is at ``begin``."""
    order = np.lexsort((doc, seed))
    groups = np.flatnonzero(np.diff(seed[order], prepend=~seed[order[:1]]))
    several = doc[order][groups] != doc[order][np.append(groups[1:], len(order)) - 1]
    kept = np.sort(order[np.repeat(several, np.diff(np.append(groups, len(order))))])
    if not len(kept):
        return pa.table({n: pa.array([], pa.int64()) for n in ("doc_id", "start", "end")})
    doc, offset, count, begin = (x[kept] for x in (doc, offset, count, begin))
    size = count + MATCH_BYTES - 1
    text = text[_spans(begin, size)]
    begin = np.cumsum(size) - size
    # equal pieces are sorted once, and not at all where no other piece has their k-mer
    distinct, one, same = np.unique(np.stack([seed[kept].astype(np.uint64), range_hashes(text, begin, begin + size)], axis=1).view("u8,u8").ravel(),
                                    return_index=True, return_inverse=True)
    new = np.diff(distinct["f0"], prepend=~distinct["f0"][:1], append=~distinct["f0"][-1:]) != 0
    mixed = ~(new[:-1] & new[1:])
    starts = np.cumsum(size[one]) - size[one]
    ranks = np.arange(size[one].sum(), dtype=np.uint64)
    sorted_at = _spans(starts[mixed], size[one][mixed])
    if len(sorted_at):
        ranks[sorted_at] = suffix_ranks(text[_spans(begin[one][mixed], size[one][mixed])]) + np.uint64(len(ranks))
    ranks = ranks[_spans(starts[same], count)]
    holder = np.repeat(doc, count)
    owner = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, ranks, holder)
    hit = np.concatenate([[False], owner[ranks] < holder, [False]])
    at = np.repeat(offset, count) + _spans(np.zeros_like(count), count)
    piece = np.repeat(np.arange(len(count)), count)
    joined = np.concatenate([[False], piece[1:] == piece[:-1], [False]])
    first = np.flatnonzero(hit[1:-1] & ~(hit[:-2] & joined[:-1]))
    last = np.flatnonzero(hit[1:-1] & ~(hit[2:] & joined[1:]))
    return pa.table({"doc_id": holder[first], "start": at[first], "end": at[last] + MATCH_BYTES})


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) without the bytes that strings of earlier documents cover.

    Returns doc_id, n_bytes, n_removed, n_spans (separate removed stretches)
    and ``kept``, the other bytes; a cut may fall inside a character.  What
    is removed depends on the input alone, not on other removals.  A null
    text is empty.  doc_id must be unique.  Other columns are ignored.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(8, _text_bytes(docs) // PART_BYTES)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bucket.alias("bucket"))
    ranges = repeated_ranges(docs).withColumn("bucket", bucket)

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        doc, start, end = (right.column(n).to_numpy() for n in ("doc_id", "start", "end"))
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], end[order]
        rows = []
        for doc_id, text in zip(left.column("doc_id").to_pylist(), left.column("text"), strict=True):
            a, b = np.searchsorted(doc, [doc_id, doc_id + 1])
            data = np.frombuffer(text.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start[a:b], 1)
            np.add.at(change, end[a:b], -1)
            gone = np.cumsum(change)[:-1] > 0
            rows.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.table({n: pa.array([r[i] for r in rows], kinds[i]) for i, n in enumerate(names)})

    return texts.groupBy("bucket").cogroup(ranges.groupBy("bucket")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones byte by byte, with a digest of what is left."""
    left = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
