"""Removing passages that documents repeat from each other, word for word.

A passage counts as repeated where 20 consecutive words (a window) also start
earlier in the corpus. Every window is the beginning of a suffix, so repeats are the
inner nodes of a suffix tree at a depth of 20 words or more. One tree over a whole
corpus fits no machine; it is built in parts, each holding the suffixes with one
prefix:

1. Identical texts are set aside; only the first of them is searched.
2. A window's prefix group is named by the smallest hash among its runs of six words.
   Equal windows always share it, and neighbouring windows mostly do, so a run of
   windows travels as one short stretch of text.
3. Stretches are counted per group. A group of one holds no repeat and ends here,
   which is most of the corpus. Of the others the text is sent to their group.
4. Each group grows its subtree from the top, a few words at a time. Suffixes that
   are alone in their node leave it; what is together at full depth is repeated.
5. A group with too many stretches for a task is divided by longer prefixes, up to
   the whole window. Such a group is a single node, and an aggregation finds its
   first member, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.llm.words import slices, split_words, stored, utf8

WINDOW = 20
PREFIX = 6
#: Words by which a subtree grows at a time; divides WINDOW.
STRIDE = 4
#: Most stretches of one prefix that a task builds a subtree of.
GROUP_ROWS = 5000
#: Text that a task gathers before it builds the subtrees of complete groups.
BATCH_CHARS = 8_000_000
LAST = 2**63 - 1

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words], np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring parts from their hashes; order matters."""
    mixed = (left ^ (left >> np.uint64(31))) * _FACTOR + right
    return mixed ^ (mixed >> np.uint64(29))


def _spans(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, by doubling."""
    done, spans, power, at = None, words, 1, 0
    while length:
        if length & 1:
            tail = spans if done is None else spans[at:]
            done = tail if done is None else _joined(done[:len(tail)], tail[:len(done)])
            at += power
        length >>= 1
        if length:
            spans = _joined(spans[:-power], spans[power:])
            power *= 2
    return done


def stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(group, first window, windows, weight) of each run of windows with one
    group. The weight is above 1 if the group's prefix stands more than once in
    the text, as windows of one stretch may then equal each other."""
    if len(words) < WINDOW:
        return (np.empty(0, np.int64),) * 4
    prefixes = _spans(words, PREFIX)
    choices = WINDOW - PREFIX + 1
    least, reach = prefixes, 1
    while 2 * reach <= choices:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < choices:
        least = np.minimum(least[:len(least) - (choices - reach)], least[choices - reach:])
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    known, often = np.unique(prefixes, return_counts=True)
    weight = often[np.searchsorted(known, least[starts])]
    return least[starts].view(np.int64), starts, np.diff(np.append(starts, len(least))), weight


def _list_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found = [stretches(_hashes(split_words(t))) for t in utf8(part.column(2))]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        group, start, windows, weight = (np.concatenate([f[i] for f in found]) for i in range(4))
        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)), pa.array(group),
                                          pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(weight.astype(np.int32))],
                                         ["doc", "version", "group", "start", "windows", "weight"])


def _cut_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc, version, text, stretches) to one row per stretch with its words."""
    for part in slices(batches, 64):
        rows, groups, starts, texts = [], [], [], []
        for row, (text, wanted) in enumerate(zip(utf8(part.column(2)), part.column(3).to_pylist())):
            words = split_words(text)
            for s in wanted:
                rows.append(row)
                groups.append(s["group"])
                starts.append(s["start"])
                texts.append(b" ".join(words[s["start"]:s["start"] + s["windows"] + WINDOW - 1]))
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([part.column(0).take(at), part.column(1).take(at), pa.array(groups, pa.int64()), pa.array(starts, pa.int32()),
                                          pa.array(texts, pa.binary()).cast(pa.string())], ["doc", "version", "group", "start", "words"])


def repeated_suffixes(nodes: np.ndarray, words: np.ndarray, at: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which suffixes share their first WINDOW words with an earlier one. They
    start at ``at`` in ``words`` and hang below ``nodes``; ``order`` ranks them."""
    edges = _spans(words, STRIDE)
    alive = np.arange(len(at))
    for depth in range(0, WINDOW, STRIDE):
        step = _joined(nodes, edges[at[alive] + depth])
        _, nodes, members = np.unique(step, return_inverse=True, return_counts=True)
        stay = members[nodes] > 1
        alive, nodes = alive[stay], nodes[stay].astype(np.uint64)
        if not len(alive):
            return alive
    by_node = np.lexsort((order[alive], nodes))
    later = np.concatenate(([False], nodes[by_node][1:] == nodes[by_node][:-1]))
    return alive[by_node[later]]


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (group, doc, version, start, words) sorted by group to the ranges of
    repeated windows: (doc, version, start, windows)."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        group, doc, version, start = (rows.column(i).to_numpy() for i in range(4))
        split = [split_words(t) for t in utf8(rows.column(4))]
        sizes = np.array([len(s) for s in split])
        words = _hashes([w for s in split for w in s])
        windows = sizes - WINDOW + 1
        row = np.repeat(np.arange(len(sizes)), windows)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = np.repeat(np.cumsum(sizes) - sizes, windows) + inside
        begin = start[row] + inside
        rank = np.empty(len(row), np.int64)
        rank[np.lexsort((version[row], begin, doc[row]))] = np.arange(len(row))
        found = np.sort(repeated_suffixes(group.view(np.uint64)[row], words, at, rank))
        # Neighbouring windows of one stretch make one range.
        new = np.flatnonzero(np.concatenate(([True], (np.diff(found) != 1) | (np.diff(row[found]) != 0)))) if len(found) else found
        first = found[new]
        return pa.RecordBatch.from_arrays([pa.array(doc[row[first]]), pa.array(version[row[first]]), pa.array(begin[first].astype(np.int32)),
                                           pa.array(np.diff(np.append(new, len(found))).astype(np.int32))], ["doc", "version", "start", "windows"])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > BATCH_CHARS:
            rows = pa.Table.from_batches(held).combine_chunks()
            group = rows.column(0).to_numpy()
            whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
            if whole:
                yield solve(rows.slice(0, whole))
                rows = rows.slice(whole)
            held, size = rows.to_batches(), 0
    if held:
        yield solve(pa.Table.from_batches(held))


def _remove_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, text, copy, ranges) to (row, n_words, n_removed, kept)."""
    for part in slices(batches, 64):
        counts, removed, kept = [], [], []
        for text, copy, ranges in zip(utf8(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist()):
            words = split_words(text)
            covered = np.zeros(len(words) + 1, np.int64)
            if copy and len(words) >= WINDOW:
                ranges = [{"start": 0, "windows": len(words) - WINDOW + 1}]
            for r in ranges or ():
                covered[r["start"]] += 1
                covered[r["start"] + r["windows"] + WINDOW - 1] -= 1
            gone = np.cumsum(covered[:-1]) > 0
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)]))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def _windows(cut: DataFrame) -> DataFrame:
    """Every window of the stretches as a row of its own, named by its hash."""
    words = F.split("words", " ")
    listed = cut.select("doc", "version", "start", words.alias("w"))
    each = listed.select("doc", "version", "start", "w", F.posexplode(F.sequence(F.lit(0), F.size("w") - WINDOW)).alias("i", "_"))
    window = F.array_join(F.slice("w", F.col("i") + 1, WINDOW), " ")
    return each.select("doc", "version", (F.col("start") + F.col("i")).alias("start"), F.xxhash64(window).alias("h1"), F.xxhash64(F.lit(1), window).alias("h2"))


def remove_repeated_passages(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id,
    text): its text without the words of windows that also start earlier, in a
    smaller doc_id or further up in the same document. Kept words are joined by
    single spaces. Windows are judged on the input, not on what is left.

    Null and empty texts have no words. Null ids count as larger than all others.
    Rows that repeat an id and its text are one document and get the same result;
    other columns are ignored; an empty table gives an empty table."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    keyed = docs.select("doc_id", "text", order.alias("doc"), F.xxhash64("text").alias("version"), F.xxhash64(F.lit(1), "text").alias("version2"))
    first = stored(keyed.groupBy("version", "version2").agg(F.min("doc").alias("doc"), F.count_distinct("doc").alias("copies")), "first-copies")
    repeated = first.where(F.col("copies") > 1).select("version", "version2", F.col("doc").alias("first_doc"))
    marked = keyed.join(repeated, ["version", "version2"], "left")
    copy = F.col("first_doc").isNotNull() & (F.col("first_doc") != F.col("doc"))

    listed = stored(marked.where(~copy).select("doc", "version", "text").mapInArrow(
        _list_stretches, "doc long, version long, group long, start int, windows int, weight int"), "stretches")
    sizes = listed.groupBy("group").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")).where(F.col("weight") > 1)
    shared = stored(sizes.select("group", (F.col("n") > group_rows).alias("large")), "shared-prefixes")
    wanted = listed.join(shared, "group").groupBy("doc", "version").agg(
        F.collect_list(F.when(~F.col("large"), F.struct("group", "start", "windows"))).alias("small"),
        F.collect_list(F.when(F.col("large"), F.struct("group", "start", "windows"))).alias("large"))
    wanted = stored(wanted, "wanted-stretches")

    def cut(kind: str) -> DataFrame:
        texts = keyed.select("doc", "version", "text").join(wanted.where(F.size(kind) > 0).select("doc", "version", kind), ["doc", "version"])
        return texts.select("doc", "version", "text", kind).mapInArrow(
            _cut_stretches, "doc long, version long, group long, start int, words string").select("group", "doc", "version", "start", "words")

    from_trees = cut("small").distinct().repartition("group").sortWithinPartitions("group").mapInArrow(
        _subtrees, "doc long, version long, start int, windows int")
    windows = _windows(cut("large"))
    # Of each window all but the first place go; taking the first ones away needs no join on a frequent window.
    earliest = windows.groupBy("h1", "h2").agg(F.min(F.struct("doc", "start", "version")).alias("at")).select("at.*")
    from_nodes = windows.select("doc", "version", "start").distinct().join(earliest, ["doc", "version", "start"], "left_anti") \
                        .withColumn("windows", F.lit(1))
    ranges = from_trees.unionByName(from_nodes).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
    ranges = stored(ranges, "repeated-ranges")

    result = marked.withColumn("copy", copy).join(ranges, ["doc", "version"], "left").select("doc_id", "text", "copy", "ranges")
    return result.mapInArrow(_remove_ranges, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")
