"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' 64-bit hashes have it set. Documents whose fingerprints differ in a
few bits at most are linked, and linked documents form groups.

Links are searched among distinct fingerprints only:

1. Two fingerprints at most d bits apart agree on at least one of d + 1 blocks
   of bits, so each fingerprint joins one bucket per block, named by the mask
   and the shared bits. A bucket that is too large is divided again in the same
   way over its free bits, until every bucket fits a task. No pair is lost.
2. Within a bucket the fingerprints are sorted by Gray rank, which puts similar
   bit patterns next to each other, and a hierarchical index is built over
   them: a node holds the bits that all fingerprints below it share. A search
   goes down from the bucket's root, adds up differences against the newly
   shared bits of each node, and leaves a whole subtree once the sum exceeds d.
3. A bucket returns each linked fingerprint with one representative instead of
   all pairs; connected components over these links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.llm.words import slices, split_words, stored, utf8
from advertlake.plans.graphs import connected_components

SEED = 42
#: Largest bucket that one task searches at once.
BUCKET_ROWS = 2000
#: Children per node of the hierarchical index.
FANOUT = 8
#: Most (fingerprint, node) pairs held at a time during a search.
FRONTIER = 2_000_000


# ---------------------------------------------------------------------------
# Fingerprints


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number with the bits that more than half of the hashes have set."""
    counts = np.zeros(64, np.int64)
    step = 255 * 256
    for start in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[start:start + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Add 255 rows at a time as bytes inside 64-bit numbers: no byte overflows.
        packed = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
        counts += packed.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included, A-Z lower-cased.
    A text with fewer words is one shingle; a text without words gives 0."""
    words = split_words(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) for every row; fp is the fingerprint as a signed long."""
    def run(batches):
        for part in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in utf8(part.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema[0].dataType.simpleString()}, fp long")


# ---------------------------------------------------------------------------
# Search within buckets


def _index(fps: np.ndarray, bucket_starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of the index from the leaves up: (shared mask, shared bits, first
    child) per node, the last level holding one root per bucket."""
    full = np.full(len(fps), ~np.uint64(0))
    levels = [(full, fps, np.arange(len(fps) + 1))]
    low, high, starts = fps, fps, bucket_starts
    while True:
        sizes = np.diff(np.append(starts, len(low)))
        nodes = -(-sizes // FANOUT)
        first_node = np.concatenate(([0], np.cumsum(nodes)[:-1]))
        within = np.arange(nodes.sum()) - np.repeat(first_node, nodes)
        children = np.repeat(starts, nodes) + within * FANOUT
        low, high = np.bitwise_and.reduceat(low, children), np.bitwise_or.reduceat(high, children)
        shared = ~(low ^ high)
        levels.append((shared, low & shared, np.append(children, len(levels[-1][0]))))
        starts = first_node
        if (nodes == 1).all():
            return levels


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets that hold a[i] and b[i]; parent maps each item to its set's smallest."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(parent, b, a)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def link_buckets(fps: np.ndarray, bucket_starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of its set's first member, where sets
    are what links of at most max_bits join inside each bucket. Fingerprints
    must be in Gray order within their bucket."""
    levels = _index(fps, bucket_starts)
    sizes = np.diff(np.append(bucket_starts, len(fps)))
    root_of = np.repeat(np.arange(len(bucket_starts)), sizes)
    weight = np.cumsum(np.repeat(sizes, sizes))
    cuts = np.unique(np.searchsorted(weight, np.arange(0, weight[-1] + FRONTIER, FRONTIER)))
    parent = np.arange(len(fps))
    for begin, end in zip(cuts, np.append(cuts[1:], len(fps))):
        query = np.arange(begin, end)
        node = root_of[query]
        shared, bits, _ = levels[-1]
        apart = np.bitwise_count((fps[query] ^ bits[node]) & shared[node]).astype(np.int64)
        for (mask, bits, _), (above, _, children) in zip(levels[-2::-1], levels[:0:-1]):
            count = children[node + 1] - children[node]
            first = np.repeat(children[node] - np.concatenate(([0], np.cumsum(count)[:-1])), count)
            child = first + np.arange(count.sum())
            query, node, apart = np.repeat(query, count), np.repeat(node, count), np.repeat(apart, count)
            apart = apart + np.bitwise_count((fps[query] ^ bits[child]) & mask[child] & ~above[node])
            near = apart <= max_bits
            query, node, apart = query[near], child[near], apart[near]
        other = node != query
        parent = _merge(parent, query[other], node[other])
    return parent


def _bucket_links(max_bits: int):
    """Task function: rows (mask, bits, fp) sorted by bucket and Gray rank give
    (a, b): a fingerprint and the representative it is linked to."""
    def solve(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        parent = link_buckets(fps, starts, max_bits)
        linked = np.flatnonzero(parent != np.arange(len(fps)))
        signed = fps.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[parent[linked]])], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, bits, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            keys = np.concatenate((keys, np.stack((mask, bits), axis=1)))
            fps = np.concatenate((fps, fp.view(np.uint64)))
            # The last bucket may go on in the next batch.
            changes = np.flatnonzero((keys != keys[-1]).any(axis=1))
            whole = changes[-1] + 1 if len(changes) else 0
            if whole:
                yield solve(keys[:whole], fps[:whole])
                keys, fps = keys[whole:], fps[whole:]
        if len(fps):
            yield solve(keys, fps)
    return run


# ---------------------------------------------------------------------------
# Buckets


def block_masks(free: int, parts: int) -> list[int]:
    """Divide the set bits of ``free`` into so many runs of nearly equal size."""
    bits = [i for i in range(64) if free >> i & 1]
    cuts = [len(bits) * k // parts for k in range(parts + 1)]
    masks = [sum(1 << i for i in bits[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [m for m in masks if m]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _in_buckets(fps: DataFrame, masks: list[int]) -> DataFrame:
    mask = F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in masks)))
    return fps.select("fp", mask.alias("mask")).select("mask", F.col("mask").bitwiseAND(F.col("fp")).alias("bits"), "fp")


def similar_links(fps: DataFrame, max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(a, b) links over distinct fingerprints ``fp`` whose connected components
    are those of all pairs at most ``max_bits`` apart."""
    everything = (1 << 64) - 1
    if max_bits >= 64:
        raise ValueError("max_bits must be below 64")
    level = _in_buckets(fps, block_masks(everything, max_bits + 1))
    ready = None
    while True:
        sizes = level.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n"))
        large = stored(sizes.where(F.col("n") > bucket_rows).select("mask", "bits"), "large-buckets")
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]
        fits = level.join(large, ["mask", "bits"], "left_anti") if masks else level
        ready = fits if ready is None else ready.unionByName(fits)
        if not masks:
            break
        # Divide large buckets over their free bits; few masks exist, as they depend on the level alone.
        finer = F.create_map(*(x for m in masks for x in (
            F.lit(m), F.array(*(F.lit(_signed((m % 2**64) | p)) for p in block_masks(everything ^ (m % 2**64), max_bits + 1))))))
        inside = level.join(large, ["mask", "bits"])
        level = inside.select("fp", F.explode(finer[F.col("mask")]).alias("mask"), F.col("mask").alias("from"),
                              F.col("bits").alias("from_bits")) \
                      .select("mask", F.col("mask").bitwiseAND(F.col("fp")).alias("bits"), "fp").distinct()
    # A number's rank in Gray order is the prefix XOR of its bits.
    rank = F.col("fp")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    ordered = ready.repartition("mask", "bits").sortWithinPartitions("mask", "bits", rank)
    return ordered.mapInArrow(_bucket_links(max_bits), "a long, b long")


# ---------------------------------------------------------------------------
# The operator


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``; component_id is the
    smallest doc_id that links of at most ``max_bits`` differing bits reach.

    Null and empty texts share fingerprint 0 and are linked like any other. Rows
    with a null id get the smallest id of their group, null if it has none.
    Repeated rows come back as often as they went in. An empty table gives an
    empty table; other columns are ignored."""
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(similar_links(distinct.select("fp"), max_bits), "a", "b")
    placed = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
                     .withColumn("component", F.coalesce("component", "fp"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate
    group, with their columns unchanged. Rows that repeat a doc_id with the same
    text count as one document and stay or go together; a null id stays only in
    a group without any other id."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi")
