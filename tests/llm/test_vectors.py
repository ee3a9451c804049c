"""Vector codes and hard negatives against plain computations; vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from advertlake.llm import hard_negatives
from advertlake.llm.hard_negatives import exact_product, mine_hard_negatives
from advertlake.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, label int, embedding array<float>, v string, n string"


def made_up(seed, count=300, width=16, step=8):
    """Coarse components, so that many distances and scores tie."""
    rng = np.random.default_rng(seed)
    rows = [(int(i), int(rng.integers(4)), (rng.integers(-step, step, width) / step).tolist(), "x", "y") for i in range(count)]
    odd = [(1000, 1, None, "x", "y"), (1001, 1, [None] * width, "x", "y"), (1002, 2, [math.nan] * width, "x", "y"),
           (1003, 2, [math.inf] + [0.0] * (width - 1), "x", "y"), (1004, None, [0.5] * width, None, None), (1005, 0, [0.0] * width, "x", None)]
    return rows + odd


def usable(rows, scale):
    return [(i, label, [math.floor(scale * x) for x in v]) for i, label, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def plain_codes(rows, parts, entries, rounds, scale):
    kept = sorted(usable(rows, scale))
    width = len(kept[0][2]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            chosen = [nearest(c[p], books[p])[1] for c in cut]
            for k in range(len(books[p])):
                mine = [c[p] for c, e in zip(cut, chosen) if e == k]
                books[p][k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else books[p][k]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(r[0], r[1], [k for _, k in f], sum(d for d, _ in f)) for r, f in zip(kept, found)], books


@pytest.mark.parametrize("seed", [1, 2])
def test_codes_equal_plain_rounds(spark, seed):
    rows = made_up(seed)
    codes, books = compress_vectors(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), parts=4, entries=6, rounds=5, scale=16)
    want, want_books = plain_codes(rows, 4, 6, 5, 16)
    assert sorted((r["vec_id"], r["label"], r["codes"], r["error"]) for r in codes.collect()) == want
    assert books.tolist() == want_books


def test_stored_distances_stand_in_for_a_full_search():
    rng = np.random.default_rng(5)
    for _ in range(50):
        v, before = rng.integers(0, 6, (200, 3)), rng.integers(0, 6, (9, 3))
        moved = rng.random(9) < rng.random()
        after = np.where(moved[:, None], rng.integers(0, 6, (9, 3)), before)
        known = nearest_entries(v, before)
        for got, want in zip(nearest_entries(v, after, moved, *known), nearest_entries(v, after)):
            assert (got == want).all()


def test_codes_of_odd_tables(spark):
    empty, _ = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0
    rows = [(7, 1, [1.0, 2.0], "", ""), (7, 1, [1.0, 2.0], "", ""), (None, 2, [1.0, 2.0, 3.0], "", ""), (9, None, [], "", "")]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r["vec_id"] or 0, r["error"]) for r in codes.collect()) == [(0, 0), (7, 0), (7, 0), (9, 0)]
    assert books.shape == (2, 2, 2)


def test_exact_product():
    rng = np.random.default_rng(3)
    for m, k, n in ((1, 64, 5), (67, 65, 131), (128, 64, 200), (90, 33, 77), (0, 64, 9)):
        for most in (300, 2**28):
            a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
            assert (exact_product(a, b) == a @ b).all()


def plain_negatives(rows, every, positives, negatives):
    kept = [r for r in usable(rows, 256) if r[0] is not None and r[1] is not None]
    out = []
    for i, label, v in kept:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in kept if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(s, k) for s, k, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(i, j, rank + 1, k, -p, -s) for rank, (s, k) in enumerate(inside[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 40])
def test_negatives_equal_plain_search(spark, monkeypatch, block):
    for name in ("ANCHOR_BLOCK", "VECTOR_BLOCK", "SCORE_ROWS"):
        monkeypatch.setattr(hard_negatives, name, block)
    rows = made_up(block, width=40, step=3)
    vectors = spark.createDataFrame([*rows, rows[3], (None, *rows[4][1:])], SCHEMA).repartition(3)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    want = plain_negatives(rows, 5, 5, 3)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_negatives_of_an_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
