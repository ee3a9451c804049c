"""Mining hard negatives: for an anchor and another vector of its label (a positive),
the nearest vectors of other labels that score clearly below the positive.

Every anchor meets every vector, but only in tiles: anchors and vectors are dealt into
blocks of bounded size, and one task multiplies one block of each. The products are
whole numbers, multiplied by Strassen's recursion: seven half-size products instead of
eight, which the cheaper additions pay for.

A tile keeps the best few entries per anchor, and those of several tiles merge by keeping
the best few again, as bounded heaps do; Spark does so before and after the shuffle. The
first round of tiles lies within each label and finds the positives. Their scores open one
window each for the second round, over all labels.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.llm.vectors import as_matrix, whole_vectors
from advertlake.llm.words import stored

#: Rows of a tile's two sides.
ANCHOR_BLOCK = 4096
VECTOR_BLOCK = 4096
#: Anchors whose scores a task holds at a time.
SCORE_ROWS = 512
#: Side from which on halving a matrix no longer pays.
LEAF = 32
NONE = np.iinfo(np.int64).min


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's recursion, with odd sides filled up with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        # Floating-point units give the same whole numbers as long as no sum reaches 2**53.
        if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * k < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2, p3 = exact_product(a11 + a22, b11 + b22), exact_product(a21 + a22, b11), exact_product(a11, b12 - b22)
    p4, p5 = exact_product(a22, b21 - b11), exact_product(a11 + a12, b22)
    p6, p7 = exact_product(a21 - a11, b11 + b12), exact_product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def heap_entries(scores: np.ndarray, allowed: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``keep`` highest allowed scores; columns that
    tie with the last of them stay too, for the merge to decide."""
    held = np.where(allowed, scores, NONE)
    last = max(0, held.shape[1] - keep)
    bound = np.partition(held, last, axis=1)[:, last]
    return np.nonzero(allowed & (held >= bound[:, None]))


def _in_tiles(anchors: DataFrame, vectors: DataFrame, group: Column, tile: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``tile`` over each pair of an anchor block and a vector block of one group."""
    keyed_anchors, keyed = anchors.withColumn("g", group), vectors.withColumn("g", group)
    blocks = keyed.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / VECTOR_BLOCK).alias("across")).join(
        keyed_anchors.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / ANCHOR_BLOCK).alias("down")), "g")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        placed = df.join(blocks, "g").withColumn(f"{own}_block", F.pmod(F.xxhash64("vec_id"), F.col(own)))
        return placed.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("across", "down")

    keys = ["g", "down_block", "across_block"]
    return dealt(keyed_anchors, "down", "across").groupBy(*keys).cogroup(dealt(keyed, "across", "down").groupBy(*keys)).applyInArrow(tile, schema)


def _scores(anchors: pa.Table, vectors: pa.Table):
    """(first row, scores) of the tile's anchors, some rows at a time."""
    width = max(int(np.max(t["v"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), initial=1)) for t in (anchors, vectors))
    a, b = as_matrix(anchors["v"], width), as_matrix(vectors["v"], width).T
    for start in range(0, len(a), SCORE_ROWS):
        yield start, exact_product(a[start:start + SCORE_ROWS], b)


def _best(rows: DataFrame, keys: list[str], score: str, tie: str, keep: int) -> DataFrame:
    """The merged heaps: rows ranked 1 to ``keep`` within their keys."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors by these
    columns. A score is the inner product of two vectors of whole numbers, ``floor(scale * x)``.
    An anchor's positives are its highest-scoring other vectors of the same label. For each,
    the negatives are the highest-scoring vectors of other labels that reach ``window`` percent
    of its score. Ties go to the smaller vec_id. A positive without any such vector gives no row.

    Rows without vec_id or label take no part, nor do unusable vectors (see
    :func:`whole_vectors`). Of rows that repeat a vec_id, the smallest by label, then vector,
    counts. Vectors of different lengths count as filled up with zeros. Other columns are ignored;
    an empty table gives an empty result."""
    low, high = window
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    whole = whole_vectors(vectors.where("vec_id is not null and label is not null"), scale)
    usable = stored(whole.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.*"), "whole-vectors")
    anchors = usable.where(is_anchor).toDF(*usable.columns)  # columns of their own, as both meet again below

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        out, ids, others = [], left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if len(ids) and len(others):
            for start, scores in _scores(left, right):
                row, column = heap_entries(scores, ids[start:start + len(scores), None] != others, positives)
                out.append(pa.table({"vec_id": ids[start + row], "positive_id": others[column], "score": scores[row, column]}))
        return pa.concat_tables(out) if out else pa.table({"vec_id": left["vec_id"][:0], "positive_id": left["vec_id"][:0], "score": pa.array([], pa.int64())})

    found = _in_tiles(anchors, usable, F.col("label"), same_label, f"vec_id {id_type}, positive_id {id_type}, score long")
    best = _best(found, ["vec_id"], "score", "positive_id", positives).groupBy("vec_id").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    opened = stored(anchors.join(best, "vec_id"), "anchors-with-positives")

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        out, ids, others = [], left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if len(ids) and len(others):
            listed = left["positives"].combine_chunks()
            counts, flat = listed.value_lengths().to_numpy(), listed.flatten()
            first = np.cumsum(counts) - counts
            positive_ids, positive_scores = (flat.field(i).to_numpy() for i in range(2))
            labels, other = (t["label"].combine_chunks().to_numpy(zero_copy_only=False) for t in (left, right))
            for start, scores in _scores(left, right):
                rows = slice(start, start + len(scores))
                differs = labels[rows, None] != other
                for k in range(int(counts[rows].max())):
                    at = np.minimum(first[rows] + k, len(positive_scores) - 1)
                    score = positive_scores[at][:, None]
                    inside = differs & (100 * scores >= low * score) & (100 * scores <= high * score) & (counts[rows] > k)[:, None]
                    row, column = heap_entries(scores, inside, negatives)
                    out.append(pa.table([ids[rows][row], positive_ids[at[row]], positive_scores[at[row]], others[column], scores[row, column]], names=names))
        if not out:
            return pa.table([left["vec_id"][:0]] * 2 + [pa.array([], pa.int64()), left["vec_id"][:0], pa.array([], pa.int64())], names=names)
        return pa.concat_tables(out)

    schema = f"anchor_id {id_type}, positive_id {id_type}, positive_score long, negative_id {id_type}, negative_score long"
    found = _in_tiles(opened, usable, F.col("vec_id").isNotNull(), other_labels, schema)  # one group of all
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
