"""Ranked full-text search over advert texts.

The texts are prepared once: each word's occurrences are stored in the partition that the
word's hash names, so a search reads a few small partitions and no text. New and revised
texts are appended as a further batch. A text's newest batch counts; what older batches hold
of it is passed over, so nothing is ever rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.sources.tables import Warehouse

POSTINGS, INDEXED = "text_postings", "indexed_texts"
#: Partitions of the stored words.
BUCKETS = 64


def words_of(text: Column) -> Column:
    """Runs of letters and digits of any script, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)), F.lower)


def word_counts(texts: DataFrame, words: str) -> DataFrame:
    """(id, word, times) of each different word in an array of a text's words. A word's occurrences
    lie side by side once the array is sorted, so a text is counted by itself, whatever else a task holds."""
    in_order = texts.select("id", F.sort_array(words).alias("w"))
    first = F.transform("w", lambda word, at: F.when(~word.eqNullSafe(F.get("w", at - 1)), at))
    starts = in_order.select("id", "w", F.array_compact(first).alias("starts"))
    counted = F.transform("starts", lambda start, n: F.struct(
        F.get("w", start).alias("word"), (F.coalesce(F.get("starts", n + 1), F.size("w")) - start).alias("times")))
    return starts.select("id", F.inline(counted))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def current_texts(wh: Warehouse) -> DataFrame:
    """(id, batch, version, words) of each text's newest batch."""
    newest = wh.read(INDEXED).groupBy("id").agg(F.max(F.struct("batch", "version", "words")).alias("t"))
    return newest.select("id", "t.*")


def index_texts(wh: Warehouse, texts: DataFrame) -> None:
    """Add the ``texts`` (id, text; one row per id) that are new or differ from what is
    indexed. A text that became empty or null is no longer found."""
    given = texts.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    batch = 0
    if wh.exists(INDEXED):
        batch = wh.read(INDEXED).agg(F.max("batch")).first()[0]
        batch = 0 if batch is None else batch + 1
        given = given.join(current_texts(wh).select("id", "version"), ["id", "version"], "left_anti")
    split = given.select("id", "version", words_of(F.col("text")).alias("w"), (F.col("text") != "").alias("filled"))
    wh.append(word_counts(split, "w").select("word", "id", "times", F.lit(batch).alias("batch"), _bucket(F.col("word")).alias("bucket")), POSTINGS, ["bucket"])
    # This table comes last: postings of a stopped run are in no text's newest batch until the run is repeated.
    wh.append(split.select("id", "version", F.when(F.col("filled"), F.size("w")).alias("words"), F.lit(batch).alias("batch")), INDEXED)


def ranked_search(wh: Warehouse, words: Sequence[str], among: DataFrame, most: int = 20) -> DataFrame:
    """(rank, id, score): the ``most`` best texts among the given ids by BM25. Rare words weigh
    more, repetition ever less, long texts less. Word frequencies rest on all indexed texts."""
    spark = wh.spark
    wanted = sorted({w.lower() for w in words})
    texts = current_texts(wh).where("words is not null").select("id", "batch", "words")
    totals = texts.agg(F.count(F.lit(1)).alias("N"), F.avg("words").alias("avg"))
    buckets = [r[0] for r in spark.createDataFrame([(w,) for w in wanted] or [("",)], "w string").select(_bucket(F.col("w"))).distinct().collect()]
    hits = wh.read(POSTINGS).where(F.col("bucket").isin(buckets) & F.col("word").isin(wanted)).join(texts, ["id", "batch"]).select("word", "id", "times", "words")
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    count, average = totals.select("N").scalar(), totals.select("avg").scalar()
    weight = F.log(1 + (count - F.col("n") + 0.5) / (F.col("n") + 0.5)) * 2.2 * F.col("times") / (
        F.col("times") + 1.2 * (0.25 + 0.75 * F.col("words") / average))
    scored = hits.join(among.select("id").distinct(), "id", "left_semi").join(F.broadcast(holding), "word") \
                 .groupBy("id").agg(F.round(F.sum(weight), 6).alias("score")).where("score > 0")
    best = scored.orderBy(F.desc("score"), "id").limit(most)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "id")).alias("rank"), "id", "score")
