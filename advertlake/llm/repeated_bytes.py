"""Removing strings of bytes that documents repeat from earlier documents.

A window of 50 bytes is repeated if it also starts in a document with a smaller id.
Each window is the beginning of a suffix, so repeats are neighbours once the suffixes are
sorted. Few suffixes need sorting, and never all in one place:

1. Identical texts are set aside; only the first of them is searched.
2. Neighbouring windows with the same smallest hash among their runs of 16 bytes make a
   piece; that hash names the piece's group. Equal windows always meet in one group.
3. Groups found in one document only end here, which is most of the corpus. A piece whose
   whole content also stands in an earlier document is repeated as it is.
4. What is left are pieces that differ but may share windows. Suffixes whose window no other
   document seems to hold, by its hash, are left out; the others are sorted group by group in
   :func:`sorted_suffixes`: a merge sort that finds how far two suffixes agree by binary
   search over prefix hashes, and whose order is then checked byte by byte.
5. A group with too many different pieces for one task is settled by an aggregation over its
   windows, however many there are.

Whether a window is repeated depends on its document's id and its content alone, so
results travel as pairs of a document and a piece's content, without positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertlake.llm.words import slices, stored, utf8

WINDOW = 50
PREFIX = 16
#: Most windows of a piece; its first and last window then cover all of it.
PIECE = 50
#: Bytes of text hashed at a time.
BLOCK = 1 << 18
#: Most different pieces of one group that a task sorts: about as much text as it gathers anyway.
GROUP_ROWS = 40_000
#: Text that a task gathers before it sorts the suffixes of complete groups.
BATCH_BYTES = 4_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(17).integers(0, 2**64, 256, np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring parts from their hashes; order matters."""
    mixed = (left ^ (left >> np.uint64(31))) * _FACTOR + right
    return mixed ^ (mixed >> np.uint64(29))


def _runs(data: np.ndarray) -> np.ndarray:
    """Hash of each run of PREFIX bytes."""
    runs, length = _BYTES[data], 1
    while length < PREFIX:
        runs = _joined(runs[:-length], runs[length:])
        length *= 2
    return runs


def _window_hashes(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the window that starts at each place, from the hashes of the runs it is made of."""
    return _joined(_joined(runs[at], runs[at + 16]), _joined(runs[at + 32], runs[at + 34]))


def _found_in_several(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places of the hashes that more than one document has. Hashes are compared without their
    lowest bits, which hold the place while sorting, so a few places too many may be named."""
    low = np.uint64(2 ** len(hashes).bit_length() - 1)
    ordered = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    place, hashes = (ordered & low).astype(np.int64), ordered & ~low
    again = hashes[1:] == hashes[:-1]
    repeated = np.append(again, False) | np.append(False, again)
    place, hashes = place[repeated], hashes[repeated]
    if not len(place):
        return place
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    several = np.minimum.reduceat(doc[place], first) < np.maximum.reduceat(doc[place], first)
    return place[np.repeat(several, np.diff(np.append(first, len(place))))]


def pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, windows, group, content) of each piece of the texts."""
    found, held, size = [], [], 0
    blocks = [(i, at) for i, text in enumerate(texts) for at in range(0, len(text) - WINDOW + 1, BLOCK)]
    for n, (i, at) in enumerate(blocks):
        part = texts[i][at:at + BLOCK + WINDOW - 1]
        held.append((i, at, part))
        size += len(part)
        if size >= BLOCK or n == len(blocks) - 1:
            found.append(_pieces_of_blocks(held))
            held, size = [], 0
    if not found:
        return (np.empty(0, np.int64),) * 5
    return tuple(np.concatenate(column) for column in zip(*found))


def _pieces_of_blocks(blocks: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(part) for _, _, part in blocks])
    runs = _runs(np.frombuffer(b"".join(part for _, _, part in blocks), np.uint8))
    choices, least, reach = WINDOW - PREFIX + 1, runs, 1
    while 2 * reach <= choices:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(least) - (choices - reach)], least[choices - reach:])

    ends = np.cumsum(lengths)
    new = np.empty(len(least) + 1, bool)
    new[0] = new[-1] = True
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    new[ends[:-1]] = True
    new[np.minimum(ends - WINDOW + 1, len(least))] = True  # windows behind reach into the next block
    starts = np.flatnonzero(new)
    sizes = np.diff(starts)
    starts = starts[:-1]
    if sizes.max(initial=0) > PIECE:
        cut = -(-sizes // PIECE)
        order = np.arange(cut.sum()) - np.repeat(np.cumsum(cut) - cut, cut)
        starts, sizes = np.repeat(starts, cut) + order * PIECE, np.minimum(np.repeat(sizes, cut) - order * PIECE, PIECE)
    block = np.searchsorted(ends, starts, side="right")
    inside = starts < ends[block] - WINDOW + 1
    starts, sizes, block = starts[inside], sizes[inside], block[inside]

    content = _joined(_joined(_window_hashes(runs, starts), _window_hashes(runs, starts + sizes - 1)), sizes.astype(np.uint64))
    text, first = np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])
    return text[block], first[block] + starts - (ends - lengths)[block], sizes, least[starts].view(np.int64), content.view(np.int64)


def _list_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc, text) to (content, group, doc, known). A piece that an earlier document of the same
    batch holds too is known to be repeated; its group is then of no use and only spreads the rows."""
    for part in slices(batches, 4096):
        text, _, _, group, content = pieces(utf8(part.column(1)))
        doc = part.column(0).to_numpy()[text]
        order = np.lexsort((doc, content))
        content, group, doc = content[order], group[order], doc[order]
        new = np.concatenate(([True], content[1:] != content[:-1])) if len(doc) else np.empty(0, bool)
        earliest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        again = np.concatenate(([False], ~new[1:] & (doc[1:] == doc[:-1]))) if len(doc) else new
        content, group, doc, known = (x[~again] for x in (content, group, doc, doc > earliest))
        yield pa.RecordBatch.from_arrays([pa.array(content), pa.array(np.where(known, content ^ (doc * np.int64(0x9E3779B97F4A7C1)), group)), pa.array(doc), pa.array(known)],
                                         ["content", "group", "doc", "known"])


def _cut_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc, text, wanted contents) to (group, doc, content, bytes) of the wanted pieces."""
    for part in slices(batches):
        texts, wanted = utf8(part.column(1)), part.column(2)
        text, start, size, group, content = pieces(texts)
        asked = np.zeros(len(text), bool)
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        for i in range(len(texts)):
            own = slice(edges[i], edges[i + 1])
            first = np.zeros(edges[i + 1] - edges[i], bool)
            first[np.unique(content[own], return_index=True)[1]] = True
            asked[own] = first & np.isin(content[own], wanted[i].values.to_numpy())
        text, start, size, group, content = (x[asked] for x in (text, start, size, group, content))
        held = [texts[t][s:s + n + WINDOW - 1] for t, s, n in zip(text.tolist(), start.tolist(), size.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(group), part.column(0).take(pa.array(text)), pa.array(content), pa.array(held, pa.binary())],
                                         ["group", "doc", "content", "bytes"])


class _Prefixes:
    """Polynomial hashes of all prefixes of a text; those of its substrings follow from them."""

    def __init__(self, data: np.ndarray, base: int):
        power = np.full(len(data) + 1, np.uint64(base))
        power[0] = 1
        inverse = np.full(len(data) + 1, np.uint64(pow(base, -1, 2**64)))
        inverse[0] = 1
        self._back = np.cumprod(inverse)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * np.cumprod(power)[:-1])))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the next WINDOW bytes at ``a`` and ``b`` agree from the start, by binary search."""
        agreed = np.zeros(len(a), np.int64)
        sums_a, sums_b, back_a, back_b = self._sums[a], self._sums[b], self._back[a], self._back[b]
        step = 32
        while step:
            longer = np.minimum(agreed + step, WINDOW)
            same = (self._sums[a + longer] - sums_a) * back_a == (self._sums[b + longer] - sums_b) * back_b
            agreed = np.where(same, longer, agreed)
            step //= 2
        return agreed


def _differing_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, agreed: np.ndarray) -> np.ndarray:
    """Sign of the order of two suffixes that agree in so many bytes; 0 for whole windows."""
    at = np.minimum(agreed, WINDOW - 1)
    return np.where(agreed == WINDOW, 0, np.sign(data[a + at].astype(np.int64) - data[b + at]))


def sorted_suffixes(data: np.ndarray, at: np.ndarray, bucket: np.ndarray, base: int = 0x5851F42D4C957F2D) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``data`` that start at ``at`` by bucket and first WINDOW
    bytes, and which of them equal the one before.

    All buckets are merge-sorted at once: in each pass, every suffix finds its place in the
    neighbouring run by binary search. If hashes of different strings ever agree, two suffixes
    claim one place or the check of the result fails; the sort is then done again with another base."""
    def again() -> tuple[np.ndarray, np.ndarray]:
        return sorted_suffixes(data, starts, buckets, base * 5 + 8)

    starts, buckets = at, bucket
    order = np.argsort(bucket, kind="stable")
    bucket, at = bucket[order], at[order]
    new = np.concatenate(([True], bucket[1:] != bucket[:-1])) if len(at) else np.empty(0, bool)
    first = np.flatnonzero(new)
    number = np.cumsum(new) - 1
    begin, end = first[number], np.append(first[1:], len(at))[number]
    prefixes, place, width = _Prefixes(data, base), np.arange(len(at)), 1
    while width < (end - begin).max(initial=0):
        run = begin + (place - begin) // width * width
        left = (run - begin) // width % 2 == 0
        low = np.where(left, np.minimum(run + width, end), run - width)
        other, high = low.copy(), np.where(left, np.minimum(low + width, end), run)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            a, b = at[middle], at[open_]
            sign = _differing_bytes(data, a, b, prefixes.common(a, b))
            before = (sign < 0) | ((sign == 0) & ~left[open_])
            low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        target = np.where(left, run, run - width) + (place - run) + (low - other)
        source = np.full(len(at), -1)
        source[target] = place
        if (source < 0).any():
            return again()
        at, order, width = at[source], order[source], 2 * width

    same = np.zeros(len(at), bool)
    for start in range(1, len(at), 65536):
        rows = np.arange(start, min(start + 65536, len(at)))
        rows = rows[~new[rows]]
        differ = data[at[rows - 1, None] + np.arange(WINDOW)] != data[at[rows, None] + np.arange(WINDOW)]
        agreed = np.where(differ.any(axis=1), differ.argmax(axis=1), WINDOW)
        sign = _differing_bytes(data, at[rows - 1], at[rows], agreed)
        if (sign > 0).any():
            return again()
        same[rows] = sign == 0
    return order, same


def _windows_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, window, row of the window, place in its piece) of rows with ``bytes``."""
    column = rows["bytes"].combine_chunks()
    sizes = pc.binary_length(column).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    windows = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    return data, np.repeat(np.cumsum(sizes) - sizes, windows) + place, row, place


def _as_ranges(rows: pa.Table, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Repeated windows as rows (doc, content, start, windows) of neighbouring ones."""
    order = np.lexsort((place, row))
    row, place = row[order], place[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(place) != 1)))) if len(row) else row
    return pa.RecordBatch.from_arrays([rows["doc"].combine_chunks().take(pa.array(row[new])), rows["content"].combine_chunks().take(pa.array(row[new])),
                                       pa.array(place[new].astype(np.int32)), pa.array(np.diff(np.append(new, len(row))).astype(np.int32))], ["doc", "content", "start", "windows"])


def _sort_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (group, doc, content, bytes) sorted by group to the ranges of repeated windows."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        data, at, row, place = _windows_of(rows)
        # Equal windows have equal hashes, so only suffixes whose window several documents seem to hold need sorting.
        likely = _found_in_several(_window_hashes(_runs(data), at), rows["doc"].to_numpy()[row])
        at, row, place = at[likely], row[likely], place[likely]
        group, doc = rows["group"].to_numpy()[row], rows["doc"].to_numpy()[row]
        order, same = sorted_suffixes(data, at, group.view(np.uint64))
        starts = np.flatnonzero(~same)
        earliest = np.minimum.reduceat(doc[order], starts)[np.cumsum(~same) - 1] if len(order) else doc
        found = order[doc[order] > earliest]
        return _as_ranges(rows, row[found], place[found])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > BATCH_BYTES:
            rows = pa.Table.from_batches(held).combine_chunks()
            group = rows.column(0).to_numpy()
            whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
            if whole:
                yield solve(rows.slice(0, whole))
                rows = rows.slice(whole)
            held, size = rows.to_batches(), 0
    if held:
        yield solve(pa.Table.from_batches(held))


def _list_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (group, doc, content, bytes) to one row per window: (window, doc, content, start)."""
    for part in slices(batches):
        rows = pa.Table.from_batches([part])
        data, at, row, place = _windows_of(rows)
        text = data[at[:, None] + np.arange(WINDOW)].tobytes()
        offsets = pa.array(np.arange(0, len(text) + 1, WINDOW, dtype=np.int32))
        windows = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets.buffers()[1], pa.py_buffer(text)])
        yield pa.RecordBatch.from_arrays([windows, part.column(1).take(pa.array(row)), part.column(2).take(pa.array(row)), pa.array(place.astype(np.int32))],
                                         ["window", "doc", "content", "start"])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, copy, ranges) to (doc_id, n_bytes, n_removed, n_spans, kept)."""
    for part in slices(batches):
        texts, ranges = utf8(part.column(1)), part.column(3)
        text, start, size, _, content = pieces([t if r.is_valid else b"" for t, r in zip(texts, ranges)])
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        removed, spans, kept = [], [], []
        for i, (data, copy) in enumerate(zip(texts, part.column(2).to_pylist())):
            change = np.zeros(len(data) + 1, np.int64)
            if copy and len(data) >= WINDOW:
                change[0], change[-1] = 1, -1
            elif ranges[i].is_valid:
                own = slice(edges[i], edges[i + 1])
                listed = ranges[i].values
                what, offset, windows = (listed.field(k).to_numpy() for k in range(3))
                order = np.argsort(content[own], kind="stable")
                known = content[own][order]
                low, high = np.searchsorted(known, what), np.searchsorted(known, what, side="right")
                times = high - low
                piece = order[np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
                begin = start[own][piece] + np.repeat(offset, times)
                length = np.where(np.repeat(windows, times) == 0, size[own][piece], np.repeat(windows, times))
                np.add.at(change, begin, 1)
                np.add.at(change, begin + length + WINDOW - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text): its
    UTF-8 bytes without those covered by a window of 50 bytes that also starts in a document
    with a smaller doc_id. ``n_spans`` counts the removed stretches. Windows are judged on the
    input, not on what is left, and never reach from one document into the next. What is kept
    may begin or end inside a character and is therefore binary.

    Null texts are empty. Rows that repeat a doc_id are one document, whether their texts are the
    same or not. A row without doc_id is a document of its own behind all others, though rows
    with the same text are one. Other columns are ignored; an empty table gives an empty table."""
    alone = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), alone).alias("doc"),
                        F.xxhash64("text").alias("version"), F.xxhash64(F.lit(1), "text").alias("version2"))
    copies = keyed.groupBy("version", "version2").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    copies = stored(copies.where("first_doc < last_doc").drop("last_doc"), "copied-texts")
    marked = keyed.join(copies, ["version", "version2"], "left").select(
        "doc_id", "doc", "text", F.coalesce(F.col("doc") > F.col("first_doc"), F.lit(False)).alias("copy"))

    listed = marked.where(~F.col("copy")).select("doc", "text").mapInArrow(_list_pieces, "content long, group long, doc long, known boolean").repartition("group")
    same, near = Window.partitionBy("group", "content"), Window.partitionBy("group")
    listed = listed.withColumn("again", F.col("known") | (F.col("doc") > F.min("doc").over(same)))
    listed = listed.select("*", (F.min("content").over(near) < F.max("content").over(near)).alias("mixed"), (F.min("doc").over(near) < F.max("doc").over(near)).alias("shared"),
                           F.count(F.when(~F.col("again"), 1)).over(near).alias("kinds"))
    judged = stored(listed.where(F.col("again") | (F.col("mixed") & F.col("shared"))).select(
        "doc", "content", "again", (F.col("kinds") > group_rows).alias("large")), "shared-pieces")

    texts = marked.repartition("doc")

    def cut(large: bool) -> DataFrame:
        wanted = judged.where(~F.col("again") & (F.col("large") == large)).groupBy("doc").agg(F.collect_set("content").alias("wanted"))
        return texts.where(~F.col("copy")).join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(
            _cut_pieces, "group long, doc long, content long, bytes binary")

    found = "doc long, content long, start int, windows int"
    from_sort = cut(False).repartition("group").sortWithinPartitions("group").mapInArrow(_sort_groups, found)
    windows = cut(True).mapInArrow(_list_windows, "window binary, doc long, content long, start int")
    earliest = windows.groupBy("window").agg(F.min("doc").alias("first_doc"))
    from_windows = windows.join(earliest, "window").where("doc > first_doc").select("doc", "content", "start", F.lit(1).alias("windows"))
    whole = judged.where("again").select("doc", "content", F.lit(0).alias("start"), F.lit(0).alias("windows"))  # 0 windows: all of the piece
    ranges = whole.unionByName(from_sort).unionByName(from_windows).groupBy("doc").agg(F.collect_list(F.struct("content", "start", "windows")).alias("ranges"))
    return texts.join(ranges, "doc", "left").select("doc_id", "text", "copy", "ranges").mapInArrow(
        _remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
