"""Quality rules: keep documents that read more like trusted text than like the raw corpus.

Two multinomial models over hashed words and word pairs are counted, one on
documents labelled good and one on every document.  A document's score is
the mean log-likelihood ratio of its n-grams, so its length does not matter,
and one fixed threshold decides.  A few counts of repetition and length,
taken over the whole text, reject what no language model should judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.sources.tables import table_path

#: N-grams are counted in this many hash buckets; the model is one number a bucket at any corpus size.
BUCKETS = 1 << 16
#: The target model is fitted on at most this many good documents, those of least hashed doc_id.
TRUSTED_DOCUMENTS = 20_000
#: Mean log-likelihood ratio a kept document reaches at least.
LEAST_RATIO = -0.1
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

SPACE = " \t\n\x0b\f\r"
SYMBOL = "[#*$%&|<>]"


def _words(text: Column) -> Column:
    """Words of a text, parted by ASCII white space."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+"))


def _hashes(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _buckets(word: Column, following: Column) -> tuple[Column, Column]:
    """Hash buckets of a word and of its pair with the next one, from their hashes; the last word's next is null."""
    last = F.lit(BUCKETS - 1).cast("long")
    return word.bitwiseAND(last).cast("int"), F.xxhash64(word, following).bitwiseAND(last).cast("int")


def _repeated_words(windows: str, by_hash: str) -> Column:
    """Words inside those of the hashed 3-word ``windows`` that occur twice or more.

    Most texts repeat none, which a set of the hashes shows.  For others,
    ``by_hash`` holds half of each hash above the window's place, sorted.
    Windows that share the half with a neighbour are compared whole, put back
    in order of place, and each adds the words that the one before did not
    cover.
    """
    return F.expr(f"""
        case when size({windows}) = size(array_distinct({windows})) then 0L else aggregate(
          sort_array(flatten(transform(
            array(sort_array(transform(
              filter({by_hash}, (x, k) -> x - get({by_hash}, k - 1) < 4294967296 or get({by_hash}, k + 1) - x < 4294967296),
              x -> struct(get({windows}, cast(x & 2147483647 as int)) as h, cast(x & 2147483647 as int) as i)))),
            s -> transform(filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h), x -> x.i)))),
          struct(-3 as last, 0L as n),
          (a, i) -> struct(i as last, a.n + least(3, i - a.last) as n),
          a -> a.n) end""")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds the base counts of each whole text and ``_hashes`` of its words; a null text counts as empty.

    n_words; word_chars, the code points in words; n_symbols, characters such
    as ``#`` or ``|``; n_dup_lines, lines with a word that equal an earlier
    line; n_repeat_words, words in runs of three that the text holds twice.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.withColumn("_text", text)
        .withColumn("_words", _words(F.col("_text")))
        .withColumn("_hashes", _hashes("_words"))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
        .withColumn("_windows", F.expr(
            "transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (h, i) -> xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)))"))
        .withColumn("_by_hash", F.expr("sort_array(transform(_windows, (h, i) -> shiftleft(shiftrightunsigned(h, 33), 32) | i))"))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words("_windows", "_by_hash"),
        })
        .drop("_text", "_words", "_lines", "_windows", "_by_hash")
    )


def ngram_ratios(docs: DataFrame, trusted: DataFrame, most_trusted: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """One row per hash bucket: ``bucket`` and ``ratio``, log of its share in trusted text over its share in all text.

    ``trusted`` holds the doc_ids of good documents.  The trusted counts are
    smoothed with one expected n-gram a bucket, spread as in the whole corpus,
    so an n-gram that says nothing has a ratio near 0.
    """
    known = F.broadcast(
        trusted.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted).withColumn("_trusted", F.lit(1)))
    pairs = (
        docs.select("doc_id", _words(F.coalesce(F.col("text"), F.lit(""))).alias("_words"))
        .join(known, "doc_id", "left")
        .select(F.coalesce("_trusted", F.lit(0)).alias("_trusted"), _hashes("_words").alias("_hashes"))
        .select("_trusted", F.expr("inline(arrays_zip(_hashes, slice(_hashes, 2, size(_hashes) + 1)))").alias("word", "following"))
    )
    grams = pairs.select("_trusted", F.explode(F.array(*_buckets(F.col("word"), F.col("following")))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("_trusted").alias("t"))
    total = counts.agg(F.sum("n").alias("n_all"), F.sum("t").alias("t_all"))
    share = F.col("n") / F.col("n_all")
    return counts.join(F.broadcast(total)).select(
        "bucket", F.log((F.col("t") + BUCKETS * share) / (F.col("t_all") + BUCKETS) / share).alias("ratio"))


def judge_documents(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO, **options) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its counts, its ``score`` and whether it is ``kept``.

    ``base_failed`` marks texts of under LEAST_WORDS words and those of which
    repeated runs make up more than MOST_REPEATED_PERCENT percent; null and
    empty texts are such.  Others are kept if their score, the mean ratio of
    their n-grams, is ``least_ratio`` or more.  Equal rows get equal results.
    Without trusted documents every score is 0.  Other columns are ignored.
    """
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    ratios = every.join(ngram_ratios(docs, trusted, **options), "bucket", "left").fillna(0.0, ["ratio"])
    model = ratios.agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))), lambda x: x["ratio"]))
    return (
        text_statistics(docs.select("doc_id", "text"))
        .withColumn("_model", model.scalar())
        .withColumn("_ratios", F.transform("_hashes", lambda h, i: sum(F.get("_model", b) for b in _buckets(h, F.get("_hashes", i + 1)))))
        .withColumn("_sum", F.aggregate("_ratios", F.lit(0.0), lambda s, r: s + r))
        .withColumn("score", F.coalesce(F.try_divide(F.col("_sum"), 2 * F.size("_hashes")), F.lit(0.0)))
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_ratio))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, against the documents labelled as good."""
    good = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1")
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents")), good)
