"""Packing tokenised documents into as few fixed-length sequences as possible.

Packing only depends on how many pieces there are of each length, and there are
at most as many lengths as a sequence has tokens. So a small plan is made from
that histogram, whatever the number of documents:

1. Linear grouping: long pieces, in order of length, are divided into groups of
   equal cardinality and rounded up to the longest of their group.
2. For these few sizes, sequence configurations are chosen one after another,
   each the fullest that the remaining pieces allow, used as often as they last.
3. Actual pieces take the places of their group's size. Their true lengths leave
   room, which short pieces fill, longest first, each where it leaves least.

The plan says which ranks of each length go where. Spark ranks the pieces of
each length and joins them with the plan. Pieces of full length are sequences
of their own and need no plan.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from advertlake.llm.tokens import word_bpe
from advertlake.llm.words import slices, stored, utf8

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Sizes that long pieces are rounded to.
GROUPS = 400
#: Pieces of one length are ranked in so many parts, so that a frequent length is no task of its own.
RANK_PARTS = 256


# ---------------------------------------------------------------------------
# The plan, from a histogram of lengths


def _fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size fill a sequence best, holding one of the largest size left."""
    first = next(i for i, n in enumerate(counts) if n)
    best, reached = 0, {0: None}
    limit = room - sizes[first]
    for i in range(first, len(sizes)):
        spare = counts[i] - (i == first)
        for total in sorted(reached, reverse=True):
            for k in range(1, min(spare, (limit - total) // sizes[i]) + 1):
                if total + k * sizes[i] not in reached:
                    reached[total + k * sizes[i]] = (total, i, k)
                    best = max(best, total + k * sizes[i])
        if best == limit:
            break
    used = [0] * len(sizes)
    used[first] += 1
    while reached[best]:
        best, i, k = reached[best]
        used[i] += k
    return used


def plan_sequences(histogram: dict[int, int], room: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces as (length, first rank, number of ranks, first sequence,
    offset): the pieces of that length with these ranks (from 0) go to
    consecutive sequences at that offset. Lengths are from 1 to ``room`` - 1."""
    long_from = room // 3
    long = sorted(((size, n) for size, n in histogram.items() if size >= long_from), reverse=True)
    total = sum(n for _, n in long)
    # Groups of equal cardinality: (longest length, pieces as [length, count] in order of length).
    queues: list[list[list[int]]] = []
    each = -(-total // groups) if total else 1
    space = 0
    for size, n in long:
        while n:
            if not space:
                queues.append([])
                space = each
            take = min(n, space)
            queues[-1].append([size, take])
            n, space = n - take, space - take
    sizes = [q[0][0] for q in queues]
    counts = [sum(n for _, n in q) for q in queues]

    ranks: dict[int, int] = defaultdict(int)
    places, sequences = [], 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs (first sequence, number)

    def put(size: int, number: int, sequence: int, offset: int) -> None:
        places.append((size, ranks[size], number, sequence, offset))
        ranks[size] += number

    while any(counts):
        used = _fullest(sizes, counts, room)
        times = min(counts[i] // k for i, k in enumerate(used) if k)
        slots = [i for i, k in enumerate(used) for _ in range(k)]
        counts = [n - k * times for n, k in zip(counts, used)]
        # Each slot takes the next pieces of its group; a run ends where some slot's length changes.
        taken = []
        for i in slots:
            runs, need = [], times
            while need:
                size, n = queues[i][0]
                take = min(n, need)
                runs.append([size, take])
                need -= take
                if take == n:
                    queues[i].pop(0)
                else:
                    queues[i][0][1] -= take
            taken.append(runs)
        done = 0
        while done < times:
            step = min(runs[0][1] for runs in taken)
            offset = 0
            for runs in taken:
                put(runs[0][0], step, sequences + done, offset)
                offset += runs[0][0]
                runs[0][1] -= step
                if not runs[0][1]:
                    runs.pop(0)
            rooms[room - offset].append((sequences + done, step))
            done += step
        sequences += times

    free = [r for r in rooms if r]
    heapq.heapify(free)
    for size, n in sorted(((s, n) for s, n in histogram.items() if s < long_from), reverse=True):
        too_small = []
        while n:
            while free and free[0] < size:
                too_small.append(heapq.heappop(free))
            if not free:
                fit = room // size
                full, rest = divmod(n, fit)
                for number, k in ((full, fit), (int(rest > 0), rest)):
                    if number:
                        for j in range(k):
                            put(size, number, sequences, j * size)
                        left = room - k * size
                        if left and left not in rooms:
                            heapq.heappush(free, left)
                        rooms[left].append((sequences, number))
                        sequences += number
                break
            least = free[0]
            first, number = rooms[least].pop()
            if not rooms[least]:
                del rooms[least]
                heapq.heappop(free)
            fit = min(n, least // size)
            take = min(number, n // fit)
            for j in range(fit):
                put(size, take, first, room - least + j * size)
            n -= fit * take
            for left, run in ((least - fit * size, (first, take)), (least, (first + take, number - take))):
                if left and run[1]:
                    if left not in rooms:
                        heapq.heappush(free, left)
                    rooms[left].append(run)
        for r in too_small:
            heapq.heappush(free, r)
    return places


# ---------------------------------------------------------------------------
# Spark


def token_pieces(docs: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row: its token ids, closed by
    the end-of-document id and cut into pieces of ``room`` tokens where longer.
    ``ids`` holds little-endian unsigned 32-bit numbers. Null and empty texts
    consist of the closing id."""
    closing = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches):
        encode = word_bpe(vocabulary).encode
        for part in slices(batches):
            keys, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(utf8(part.column(1))):
                data = encode(text) + closing
                for k, at in enumerate(range(0, len(data), 4 * room)):
                    cut = data[at:at + 4 * room]
                    keys.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(cut) // 4)
                    ids.append(cut)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(keys, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies. Pieces need
    doc_id, piece and length (from 1 to ``room``); a sequence's pieces follow each
    other without a gap from offset 0. The table is read several times, so pass
    a stored one. Repeated rows are packed as often as they occur. Other columns stay
    as they are, but for earlier ones named sequence_id or offset."""
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    placed = pieces.select("doc_id", "piece", F.col("length").cast("long").alias("length"), F.struct("*").alias("row"), part.alias("part"))
    sizes = stored(placed.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    # At most one row per possible length reaches the driver.
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    alone = histogram.pop(room, 0)
    plan = [(size, first, first + number, alone + sequence, offset)
            for size, first, number, sequence, offset in plan_sequences(histogram, room)]
    plan.append((room, 0, alone, 0, 0))
    # Each range of ranks is cut where it crosses a multiple of its length's step, so that an equi-join finds it.
    steps = {size: max(1, n // 8) for size, n in histogram.items()} | {room: max(1, alone)}
    ranges = [(size, step, max(first, step * steps[size]), min(end, (step + 1) * steps[size]), sequence - first, offset)
              for size, first, end, sequence, offset in plan if end > first
              for step in range(first // steps[size], (end - 1) // steps[size] + 1)]
    places = spark.createDataFrame(ranges, "length long, step long, low long, high long, shift long, offset long")
    widths = spark.createDataFrame(list(steps.items()), "length long, width long")

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("length", "part", before.alias("before")).join(F.broadcast(widths), "length")
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = placed.withColumn("in_part", in_part).join(offsets, ["length", "part"]) \
                   .withColumn("rank", F.col("before") + F.col("in_part")) \
                   .withColumn("step", F.floor(F.col("rank") / F.col("width")))
    found = ranked.join(F.broadcast(places), ["length", "step"]) \
                  .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    given = [F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return found.select(*given, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def sequence_ids(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of whole sequences, for writing training
    files. ``pieces`` come from :func:`token_pieces`, ``packed`` from :func:`pack`."""
    keys = ["doc_id", "piece"]
    rows = packed.select(*keys, "sequence_id", "offset").distinct().join(pieces.select(*keys, "ids"), keys)
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(F.aggregate(inside, F.lit(b""), lambda all_ids, x: F.concat(all_ids, x["ids"])).alias("ids"))
