"""Repeated bytes against a direct search over all windows; texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

from advertlake.llm import repeated_bytes
from advertlake.llm.repeated_bytes import WINDOW, remove_repeated_bytes, sorted_suffixes


def direct(rows):
    """(id, bytes, removed, spans, kept) per row, each id once or with one text."""
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - WINDOW + 1):
            w = data[i:i + WINDOW]
            first[w] = min(first.get(w, key), key)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - WINDOW + 1):
            if first[data[i:i + WINDOW]] < key:
                gone.update(range(i, i + WINDOW))
        out.append((key, len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out)


def made_up(seed):
    rng = np.random.default_rng(seed)
    letters = list("abcdefgh é漢.\n")
    shared = ["".join(rng.choice(letters, int(n))) for n in rng.integers(30, 300, 8)]
    texts = [None, "", "short", "z" * 49, "z" * 50, "z" * 400, "xy" * 100, "abc" * 200, "y" + "xy" * 90]
    for _ in range(150):
        parts = []
        for _ in range(int(rng.integers(1, 6))):
            parts.append("".join(rng.choice(letters, int(rng.integers(0, 200)))))
            passage = shared[int(rng.integers(8))]
            at = int(rng.integers(0, 20))
            parts.append(passage[at:at + int(rng.integers(20, 300))] * int(rng.integers(0, 3)))
        texts.append("".join(parts))
    texts += [texts[20], texts[21] + " end", texts[20], " " + texts[22]]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]


@pytest.mark.parametrize(("group_rows", "block"), [(5000, 1 << 18), (3, 100), (0, 1 << 18)])
def test_equals_direct_search(spark, monkeypatch, group_rows, block):
    monkeypatch.setattr(repeated_bytes, "BLOCK", block)
    rows = made_up(group_rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, content string").repartition(5)
    got = sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_bytes(docs, group_rows=group_rows).collect())
    assert got == direct(rows)


def test_suffixes_are_sorted_even_if_hashes_collide():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1200] = data[200:400]
    at, bucket = rng.permutation(2900), rng.integers(0, 3, 2900).astype(np.uint64)
    want = sorted(range(2900), key=lambda i: (bucket[i], data[at[i]:at[i] + WINDOW].tobytes()))
    for base in (0x5851F42D4C957F2D, 1):  # with base 1, all orders of the same bytes have one hash
        order, same = sorted_suffixes(data, at, bucket, base)
        text = [(bucket[i], data[at[i]:at[i] + WINDOW].tobytes()) for i in order]
        assert text == [(bucket[i], data[at[i]:at[i] + WINDOW].tobytes()) for i in want]
        assert same.tolist() == [False] + [a == b for a, b in zip(text, text[1:])]


def test_only_suffixes_that_may_repeat_are_sorted(monkeypatch):
    """Of two pieces that share 60 bytes and 200 that share nothing, 11 suffixes each repeat."""
    rng, sizes = np.random.default_rng(8), []

    def counted(data, at, bucket):
        sizes.append(len(at))
        return sorted_suffixes(data, at, bucket)
    monkeypatch.setattr(repeated_bytes, "sorted_suffixes", counted)
    shared = rng.bytes(60)
    held = [shared + rng.bytes(39), rng.bytes(39) + shared] + [rng.bytes(99) for _ in range(200)]
    n = len(held)
    rows = pa.RecordBatch.from_arrays([pa.array([5] * n), pa.array(range(n)), pa.array(range(n)), pa.array(held, pa.binary())], ["group", "doc", "content", "bytes"])
    found = [r for part in repeated_bytes._sort_groups([rows]) for r in part.to_pylist()]
    assert found == [{"doc": 1, "content": 1, "start": 39, "windows": 11}] and sizes == [22]


def test_odd_rows(spark):
    text = "".join(f"word{i} " for i in range(30))
    rows = [(4, text), (4, text), (None, text), (None, text), (7, f"{text}more"), (9, "long " * 300_000), (4, text[:100])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 99, r["n_bytes"], r["n_removed"]) for r in remove_repeated_bytes(docs).collect())
    n = len(text)
    assert got == [(4, 100, 0), (4, n, 0), (4, n, 0), (7, n + 4, n), (9, 1_500_000, 0), (99, n, n), (99, n, n)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
