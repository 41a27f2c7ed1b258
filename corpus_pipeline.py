"""From raw documents to training shards, one stage after another.

Every stage takes the documents its predecessor kept; between stages they
are written to the session's shared folder as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.llm.decontamination import contaminated_documents
from telestore.llm.mixing import WHOLE_DOCUMENT, draw_blocks
from telestore.llm.neardup import near_duplicates
from telestore.llm.sharding import assign_shards, even_tree
from telestore.llm.storing import stored
from telestore.llm.toxicity import THRESHOLD, toxicity_scores, train_model
from telestore.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model trained on the labelled ones does not call toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = toxicity_scores(docs.select("doc_id", "text"), train_model(docs, labels))
    return docs.join(scored.where(F.col("toxicity") >= THRESHOLD).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one of smallest doc_id."""
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    tests = spark.read.parquet(table_path(sf_dir, "benchmark"))
    hit = contaminated_documents(docs, tests).where("contaminated").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents drawn to their source's target; one drawn twice comes twice.

    Documents without words have no share in a mix of words and stay once.
    """
    drawn = draw_blocks(docs, block_words=WHOLE_DOCUMENT).select("doc_id")
    mixed = docs.join(drawn, "doc_id")
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return mixed.select(*docs.columns).union(wordless.select(*docs.columns))


def shard_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents with the number of their shard."""
    return assign_shards(docs, even_tree())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
