"""The corpus pipeline on a made-up corpus: what each stage drops and keeps."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("aeioustrnlm") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    question = text(30)
    docs = [[i, text(rng.randrange(40, 120)), "en", f"s{i % 3}", 1] for i in range(300)]
    for i in range(0, 60):
        docs[i][1] += " grobnik " + text(3)  # an invented insult
    for i in range(290, 300):
        docs[i][1] = docs[200][1] + " end"
    docs[250][1] = question + " " + text(20)
    docs += [[900, None, None, None, None], [901, "", "en", "s1", 0]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60)) for i in range(0, 300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_in_turn(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {*range(300), 900, 901}
    assert kept[0] == everything - set(range(60))
    assert kept[1] == kept[0] - set(range(290, 300))
    assert kept[2] == kept[1] - {250}


def test_whole_run_puts_documents_in_shards(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*DOCS.replace(",", "").split()[::2], "shard"]
    rows = out.collect()
    assert {900, 901} <= {r.doc_id for r in rows} and all(0 <= r.shard < 16 for r in rows)
    assert max(sum(r.doc_id == i for r in rows) for i in range(60, 290)) == 2
