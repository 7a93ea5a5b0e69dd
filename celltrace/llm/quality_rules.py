"""Quality rules: text statistics, and how much more a text resembles trusted text than the raw corpus.

Word and word-pair hashes fall into a fixed number of buckets.  Two multinomials
over the buckets, one of trusted documents and one of the whole corpus, give each
bucket a log-likelihood ratio; a document's score is its mean ratio.  A fixed
threshold turns the score into a verdict, the same at every run.

Everything is column expressions.  The ratios are one array of bounded length,
sent to every task; the only shuffle holds bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.llm.corpus import SPACES, WORD, read_table

BUCKETS = 1 << 15
TRUSTED_DOCUMENTS = 20_000
PRIOR_GRAMS = 50_000.0
LEAST_SCORE = -0.1
WINDOW = 5


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.coalesce(F.filter(F.split(text, SPACES), lambda w: w != ""), F.array().cast("array<string>"))


def _runs(items: Column, n: int) -> Column:
    """Hash of every run of ``n`` consecutive items."""
    starts = F.sequence(F.lit(0), F.size(items) - n)
    return F.when(F.size(items) >= n, F.transform(starts, lambda i: F.xxhash64(*(F.get(items, i + k) for k in range(n))))) \
        .otherwise(F.array().cast("array<bigint>"))


def gram_buckets(hashes: Column, buckets: int = BUCKETS) -> Column:
    """Buckets of a document's words and pairs of neighbouring words."""
    return F.transform(F.concat(hashes, _runs(hashes, 2)), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def with_hashes(docs: DataFrame) -> DataFrame:
    return (docs.withColumn("_words", words_of(F.col("text")))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))


def bucket_ratios(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, trusted: int = TRUSTED_DOCUMENTS,
                  prior: float = PRIOR_GRAMS) -> DataFrame:
    """One row holding log(trusted share / corpus share) of every bucket, as an array.

    Corpus shares count all of ``docs``.  Trusted shares count documents labelled
    quality 1, at most ``trusted`` of them, chosen by a hash of their id.  They
    start from ``prior`` grams spread like the corpus, so buckets without
    evidence get a ratio near 0, and so does everything without trusted text.
    """
    good = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted).withColumn("_trusted", F.lit(1)))
    grams = (with_hashes(docs.select("doc_id", "text")).join(F.broadcast(good), "doc_id", "left")
             .select("_trusted", F.explode(gram_buckets(F.col("_hashes"), buckets)).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("n_trusted"))
    # One row per bucket meets here, of which there are ``buckets``.
    everything = Window.partitionBy(F.lit(0))
    share = F.col("n") / F.sum("n").over(everything)
    ratio = F.log((F.col("n_trusted") + prior * share) / (F.sum("n_trusted").over(everything) + prior) / share)
    every_bucket = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    ratios = every_bucket.join(counts.select("bucket", ratio.alias("ratio")), "bucket", "left")
    return ratios.agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("ratio", F.lit(0.0)).alias("ratio")))),
                                  lambda r: r["ratio"]).alias("_ratios"))


def _covered(pairs: Column, window: int) -> Column:
    """Number of words inside the windows of ``pairs`` (hash, start; sorted) whose hash occurs twice."""
    twice = F.filter(pairs, lambda p, i: F.coalesce(p["hash"] == F.get(pairs, i - 1)["hash"], F.lit(False))
                     | F.coalesce(p["hash"] == F.get(pairs, i + 1)["hash"], F.lit(False)))
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda p: p["start"])),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-window).alias("last")),
        lambda a, start: F.struct((a["words"] + F.least(F.lit(window), start - a["last"])).alias("words"), start.alias("last")),
        lambda a: a["words"])


def text_statistics(hashed: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    The starts of repeated windows are sorted only for texts that have any.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (
        hashed
        .withColumn("_runs", _runs(F.col("_hashes"), WINDOW))
        .withColumn("_sorted", F.sort_array("_runs"))
        .withColumn("_repeats", F.exists(F.transform("_sorted", lambda h, i: F.coalesce(h == F.get("_sorted", i + 1), F.lit(False))),
                                         lambda same: same))
        .withColumn("_pairs", F.when(F.col("_repeats"), F.sort_array(
            F.transform("_runs", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))))
        .withColumn("_lines", lines)
        .select("*",
                F.size("_words").cast("long").alias("n_words"),
                F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(F.when(F.col("_repeats"), _covered(F.col("_pairs"), WINDOW)), F.lit(0)).cast("long").alias("n_repeat_words")))


def judge(docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Statistics, score and verdict of every row: the base rules first, then the likelihood ratio.

    A text fails the base rules with fewer than 10 words, or with over 20 % of
    its words in repeated five-word windows.  Null texts have no words and fail.
    """
    ratios = bucket_ratios(docs, labels).withColumn("_all", F.lit(0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    grams = gram_buckets(F.col("_hashes"))
    score = F.aggregate(grams, F.lit(0.0), lambda total, b: total + F.get("_ratios", b)) / F.greatest(F.size(grams), F.lit(1))
    return (text_statistics(with_hashes(docs.select("doc_id", "text")))
            .withColumn("_all", F.lit(0)).join(F.broadcast(ratios), "_all")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), score.alias("score"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with documents labelled as good for trusted text."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
