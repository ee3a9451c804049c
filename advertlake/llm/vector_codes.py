"""Compressing embedding vectors to short codes.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook for its position. Codebooks are learned with Lloyd's
algorithm on all vectors, in whole numbers, so that the result does not depend on
how the table is split.

From round to round, more and more entries stay where they are. Each part's entry and
exact distance are therefore stored. If the entry did not move, the stored distance
still holds and only the moved entries can be nearer; only parts whose own entry moved
are compared with the whole codebook. A round reads the table of the round before and
writes its own, with each task's sums per entry as further rows: what the next
codebooks need comes from finished tasks only, however often one had to be repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.llm.vectors import as_matrix, whole_vectors
from advertlake.llm.words import slices
from advertlake.session import run_dir
from advertlake.sources.tables import remove_own_folder


def nearest_entries(v: np.ndarray, book: np.ndarray, moved: np.ndarray | None = None,
                    code: np.ndarray | None = None, error: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for each row of ``v`` and the squared distance;
    ties go to the lower entry. ``code`` and ``error`` are the result for the
    book before some entries moved."""
    def best(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = ((v[rows, None] - book[None, entries]) ** 2).sum(axis=2)
        least = distances.argmin(axis=1)
        return entries[least], distances[np.arange(len(rows)), least]

    if code is None:
        return best(np.arange(len(v)), np.arange(len(book)))
    code, error = code.copy(), error.copy()
    stale = moved[code]
    if stale.any():
        code[stale], error[stale] = best(np.flatnonzero(stale), np.arange(len(book)))
    active, rows = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(active) and len(rows):
        entry, distance = best(rows, active)
        nearer = (distance < error[rows]) | ((distance == error[rows]) & (entry < code[rows]))
        code[rows[nearer]], error[rows[nearer]] = entry[nearer], distance[nearer]
    return code, error


def _assigned(table: DataFrame, books: np.ndarray, moved: np.ndarray, first: bool) -> DataFrame:
    """One round over ``table``: rows with new codes and errors, then sums per entry."""
    parts, entries, width = books.shape
    kinds = {"vec_id": table.schema["vec_id"].dataType.simpleString(), "label": table.schema["label"].dataType.simpleString(), "v": "array<int>",
             "codes": "array<int>", "errors": "array<long>", "part": "int", "entry": "int", "n": "long", "sums": "array<long>"}

    def lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        id_type = label_type = None
        for batch in slices(batches, 4096):
            id_type, label_type = batch.column(0).type, batch.column(1).type
            v = as_matrix(batch.column(2), parts * width).reshape(-1, parts, width)
            codes, errors = (np.zeros((len(v), parts), np.int64), np.zeros((len(v), parts), np.int64)) if first else (
                as_matrix(batch.column(3), parts), as_matrix(batch.column(4), parts))
            for p in range(parts):
                known = () if first else (moved[p], codes[:, p], errors[:, p])
                codes[:, p], errors[:, p] = nearest_entries(v[:, p], books[p], *known)
                chosen = (codes[:, p] == np.arange(entries)[:, None]).astype(np.int64)
                counts[p] += chosen.sum(axis=1)
                sums[p] += chosen @ v[:, p]
            empty = [pa.nulls(len(v), t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists(codes, pa.int32()), lists(errors, pa.int64()), *empty], list(kinds))
        part, entry = np.nonzero(counts)
        if len(part):
            empty = [pa.nulls(len(part), t) for t in (id_type, label_type, pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                                              lists(sums[part, entry], pa.int64())], list(kinds))

    rows = table if first else table.where("n is null").select("vec_id", "label", "v", "codes", "errors")
    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def _moved_books(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the floored mean of its parts; unused entries stay."""
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])]
    after = books.copy()
    for row in table.where("n is not null").groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        after[row["part"], row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(books.shape[2])]
    return after


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` (vec_id, embedding, label), and the codebooks
    (part, entry, component) they refer to.

    The first frame has vec_id, label, codes (one entry number per part) and error
    (squared distances summed over the parts). A codebook starts as the parts of the
    vectors with the smallest ids; where ids repeat, of the smallest vector. With fewer
    vectors than ``entries``, codebooks are smaller. Rows that repeat are coded each;
    rows without an id are coded but never start a codebook.

    Null vectors and those with a null, non-finite or huge component are left out (see
    :func:`whole_vectors`). If lengths differ or are no multiple of ``parts``, vectors count as
    filled up with zeros. Other columns are ignored; an empty table gives no codes."""
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "vector-codes")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    table = written(whole_vectors(vectors, scale), "round-0")
    longest = table.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    ids = [r[0] for r in table.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries).collect()]
    seeds = table.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").collect()
    books = np.zeros((parts, max(1, len(seeds)), width), np.int64)
    for k, row in enumerate(seeds):
        books[:, k].flat[:len(row["v"])] = row["v"]

    moved = np.ones(books.shape[:2], bool)
    for number in range(1, rounds + 1):
        table = written(_assigned(table, books, moved, first=number == 1), f"round-{number}")
        remove_own_folder(spark, f"{folder}/round-{number - 1}")
        after = _moved_books(table, books)
        moved, books = (after != books).any(axis=2), after
    coded = _assigned(table, books, moved, first=not rounds).where("n is null")
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e)
    codes = written(coded.select("vec_id", "label", "codes", error.alias("error")), "codes")
    remove_own_folder(spark, f"{folder}/round-{rounds}")
    return codes, books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, comma-separated."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
