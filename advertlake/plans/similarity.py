"""Near-duplicate advert texts: MinHash with banded locality-sensitive hashing.

A text's shingles are its runs of 5 consecutive words (lower-cased, split on
white space; a shorter text is one shingle). Each shingle is hashed to 64
bits once; ``bands * rows`` MinHash values are minima of re-hashes of those,
computed inside the row. Two texts become candidates when all ``rows`` values
of some band agree; candidates get their exact Jaccard index from the two
shingle-hash sets, and only pairs at or above the threshold are reported.

Texts with identical shingle sets are collapsed to one representative before
the band join, so a group of copies (however large) costs one candidate row
per band, and its pairs are produced only when the output is written, block
by block, so that the pairs of one very common text are spread over many tasks. With
10 bands of 4 rows a pair at similarity 0.9 is a candidate with probability
above 0.9999, at 0.7 about 0.94.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 10
ROWS = 4
#: Copies of one text that are paired in one piece of work.
BLOCK = 1000


def words_of(text: Column) -> Column:
    """Lower-cased words of a text, split on (Unicode) white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+", -1), lambda w: w != "")


def shingle_hashes(tokens: Column, words: int = SHINGLE_WORDS) -> Column:
    """Distinct 64-bit hashes of the word shingles of a word array (a column
    reference, so the lambdas below do not recompute it)."""
    n = F.size(tokens)
    starts = F.sequence(F.lit(1), F.greatest(n - words + 1, F.lit(1)))
    shingles = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, words), " "))
    return F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))


def _rehash(seed: int):
    return lambda h: F.xxhash64(F.lit(seed), h)


def minhash(hashes: Column, count: int) -> Column:
    """``count`` MinHash values of a hash set (one re-hash seed per value)."""
    return F.array(*[F.array_min(F.transform(hashes, _rehash(seed))) for seed in range(count)])


def near_duplicates(texts: DataFrame, threshold: float = 0.7, bands: int = BANDS, rows: int = ROWS,
                    id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Pairs (id_a < id_b) of texts whose shingle sets have Jaccard index at
    least ``threshold``, with that index."""
    tokens = texts.where(F.col(text_col).isNotNull() & (F.col(text_col) != "")).select(
        F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("w"))
    sets = tokens.select("id", F.array_sort(shingle_hashes(F.col("w"))).alias("s"))
    sets = sets.withColumn("group", F.xxhash64("s"))
    # One representative per group of identical shingle sets.
    groups = sets.groupBy("group").agg(F.min("id").alias("rep"), F.first("s").alias("s"),
                                       F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    signed = groups.select("rep", "s", minhash(F.col("s"), bands * rows).alias("m"))
    keyed = signed.select("rep", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice(F.col("m"), b * rows + 1, rows)))).alias("band", "key"))
    a = keyed.select(F.col("rep").alias("rep_a"), "band", "key")
    b = keyed.select(F.col("rep").alias("rep_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("rep_a") < F.col("rep_b")) \
                  .select("rep_a", "rep_b").distinct()
    sa = groups.select(F.col("rep").alias("rep_a"), F.col("s").alias("sa"), F.col("blocks").alias("blocks_a"))
    sb = groups.select(F.col("rep").alias("rep_b"), F.col("s").alias("sb"), F.col("blocks").alias("blocks_b"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jaccard = inter / (F.size("sa") + F.size("sb") - inter)
    similar = candidates.join(sa, "rep_a").join(sb, "rep_b") \
                        .select("rep_a", "rep_b", "blocks_a", "blocks_b", jaccard.alias("similarity")) \
                        .where(F.col("similarity") >= F.lit(threshold))
    itself = groups.select(F.col("rep").alias("rep_a"), F.col("rep").alias("rep_b"), F.col("blocks").alias("blocks_a"),
                           F.col("blocks").alias("blocks_b"), F.lit(1.0).alias("similarity"))
    members = sets.join(groups.select("group", "rep", "blocks"), "group").select(
        "rep", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "id")
    return _member_pairs(similar.unionByName(itself), members)


def _member_pairs(linked: DataFrame, members: DataFrame) -> DataFrame:
    """Every pair of ids behind linked representatives. Each link is divided into
    pairs of blocks of its two groups; a group linked to itself pairs each two of
    its members once."""
    same_group = F.col("rep_a") == F.col("rep_b")
    blocks = (linked.withColumn("block_a", F.explode(F.sequence(F.lit(0), F.col("blocks_a") - 1)))
                    .withColumn("block_b", F.explode(F.sequence(F.when(same_group, F.col("block_a")).otherwise(0),
                                                                F.col("blocks_b") - 1))))
    left = members.select(F.col("rep").alias("rep_a"), F.col("block").alias("block_a"), F.col("id").alias("x"))
    right = members.select(F.col("rep").alias("rep_b"), F.col("block").alias("block_b"), F.col("id").alias("y"))
    once = ~same_group | (F.col("block_a") < F.col("block_b")) | (F.col("x") < F.col("y"))
    return (blocks.join(left, ["rep_a", "block_a"]).join(right, ["rep_b", "block_b"]).where(once)
                  .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"))
