"""Shards of the weighted hash tree: balance, stable slots, and movement only into what changed."""

import zlib

from pyspark.sql import functions as F

from telestore.llm.sharding import assign_shards, even_tree, shard_documents, with_region

SCHEMA = "doc_id long, text string, lang string, shard string"


def test_every_row_gets_a_gapless_slot_and_its_digest(spark):
    rows = [(i, None if i % 7 == 0 else "é" * (i % 5), "en", "x") for i in range(900)] + [(3, "again", None, "y")]
    out = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    by_shard = {}
    for r in out:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert set(by_shard) == set(range(16))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    texts = {i: (t or "").encode() for i, t, *_ in rows[:-1]}
    for r in out:
        if r.doc_id != 3:
            assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    out = shard_documents(spark.range(20_000).selectExpr("id as doc_id", "'a' as text")).collect()
    moved = [r for r in out if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16}
    assert 0.04 < len(moved) / len(out) < 0.08
    sizes = [sum(r.shard == s for r in out) for s in range(16)]
    assert max(sizes) < 1.2 * min(sizes)


def test_a_changed_weight_moves_nothing_between_other_regions(spark):
    tree = even_tree(3, 2, 2)
    keys = spark.range(5_000).withColumnRenamed("id", "doc_id")
    before = assign_shards(keys, tree, out="before")
    both = assign_shards(before, with_region(tree, 12, weight=4.0), out="after")
    stray = both.where((F.col("before") != F.col("after")) & (F.col("after") != 12))
    assert stray.count() == 0
    assert 0.2 < both.where("after = 12").count() / 5_000 < 0.3


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
