"""Benchmark items that documents hold, found with DataFrame functions only.

Windows of a document, each the size of a benchmark item, get a SimHash of their word
shingles. Fingerprints are cut in one block more than the radius, so two within the radius
agree in a block; the windows found are confirmed by the exact similarity of their weighted
shingles. Only windows that begin with a shingle of the item are tried: moving any other
window forward to its first such shingle can't lower its similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.tables import corpus_table, free_name, if_small, stored

RADIUS = 24  # of 64 bits; similar windows at 0.8 differ in about 10, with a deviation of 3


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingle_hashes(words: Column, size: Column | int) -> Column:
    """Hashes of the shingles of ``size`` words, in order; a shorter text has none."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))),
                       lambda i: F.when(i + size - 1 <= F.size(words), F.xxhash64(F.slice(words, i, size))))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit over the hashes; repeated shingles weigh more."""
    def majority(out: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return out.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b))
                             .otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), majority)


def within_radius(a: Column, b: Column) -> Column:
    """Fingerprints that agree in one of RADIUS + 1 blocks and differ in RADIUS bits at most."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    masks = [((1 << hi) - (1 << lo)) - ((1 << 64) if hi == 64 else 0) for lo, hi in zip(edges, edges[1:])]
    differing = a.bitwiseXOR(b)
    block = F.exists(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: differing.bitwiseAND(m) == 0)
    return block & (F.bit_count(differing) <= RADIUS)


def shared_weight(a: Column, b: Column) -> Column:
    """Shingles that two lists have in common, each as often as in the list that has it less."""
    def times(hashes: Column, x: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == x))
    return F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Passages of documents that are nearly a benchmark item.

    Returns one row per document and item: doc_id, text_key (a hash of the text), item_id,
    similarity, and start_word, the place of the best passage (from 0, the first of equal
    ones). Case, white space and punctuation make no difference. An item of fewer words than a
    shingle has to occur as a whole; one without words, or a null text, has no hits. Repeated
    rows give one. Documents are read once for each shingle length, normally once.
    """
    items = stored(
        benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn("hashes", shingle_hashes(F.col("words"), F.col("width")))
        .select("item_id", "width", "hashes", F.size("hashes").alias("n_item"), F.xxhash64("item_id", "hashes").alias("item"))
        .withColumn("item_print", simhash(F.col("hashes"))))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    hits = None
    for (width,) in items.select("width").distinct().collect():  # shingle_words values at most
        own = items.where(F.col("width") == width)
        shingles = if_small(own.select("item", "n_item", F.explode("hashes").alias("hash")).distinct())
        anchors = (texts.select("text_key", F.posexplode(shingle_hashes(F.col("words"), width)).alias("at", "hash"))
                   .join(shingles, "hash").groupBy("text_key", "item", "n_item")
                   .agg(F.sort_array(F.collect_set("at")).alias("at")))
        # a window needs this many shingles of the item, its first one included
        needed = F.ceil(F.col("n_item") * percent / 100).cast("int")
        starts = F.filter("at", lambda p, i: F.get("at", i + needed - 1) < p + F.col("n_item"))
        found = stored(anchors.select("text_key", "item", starts.alias("starts")).where(F.size("starts") > 0))
        windows = (texts.join(if_small(found), "text_key").join(if_small(own), "item")
                   .withColumn("all", shingle_hashes(F.col("words"), width))
                   .select("doc_id", "text_key", "item_id", "item", "n_item", "hashes", "item_print",
                           F.explode(F.transform("starts", lambda p: F.struct(
                               p.alias("start_word"), F.slice("all", p + 1, F.col("n_item")).alias("window")))).alias("w"))
                   .select("*", "w.*"))
        near = (windows.withColumn("print", simhash(F.col("window"))).where(within_radius(F.col("print"), F.col("item_print")))
                .withColumn("shared", shared_weight(F.col("hashes"), F.col("window")))
                .withColumn("union", F.size("window") + F.col("n_item") - F.col("shared"))
                .where(100 * F.col("shared") >= percent * F.col("union"))
                .select("doc_id", "text_key", "item_id", "item", (F.col("shared") / F.col("union")).alias("similarity"), "start_word"))
        hits = near if hits is None else hits.union(near)
    if hits is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, text_key long, item_id long, similarity double, start_word int")
    best = F.max(F.struct("similarity", -F.col("start_word"))).alias("best")
    return hits.groupBy("doc_id", "text_key", "item_id", "item").agg(best).select(
        "doc_id", "text_key", "item_id", "best.similarity", (-F.col("best.col2")).alias("start_word"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    key = free_name(docs, "_hit")
    hit = benchmark_hits(docs, benchmark).select(F.col("text_key").alias(key)).distinct()
    return docs.join(if_small(stored(hit)), F.xxhash64("text") == F.col(key), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    hits = benchmark_hits(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"),
                          corpus_table(spark, tables_dir, "benchmark"))
    return hits.drop("text_key")
