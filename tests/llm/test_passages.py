"""Repeated passages against a direct search over all windows; texts are made up."""

import numpy as np
import pytest

from advertlake.llm.passages import remove_repeated_passages


def direct(rows, window=20):
    """(id, n_words, n_removed, kept) per row; rows in order of id, each id once."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            w = tuple(words[i:i + window])
            if w in seen:
                gone.update(range(i, i + window))
            seen.add(w)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((key, len(words), len(gone), kept))
    return out


def made_up(seed):
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "The", "the"]
    passages = [list(rng.choice(words, int(n))) for n in rng.integers(15, 70, 8)]
    texts = [None, "", "one two", " ".join(["same"] * 23), " ".join(["a", "b"] * 40), " ".join(["same"] * 19), " ".join(["x", "y", "z"] * 200)]
    for _ in range(120):
        parts = []
        for _ in range(int(rng.integers(1, 6))):
            parts += list(rng.choice(words, int(rng.integers(0, 50))))
            parts += passages[int(rng.integers(8))] if rng.random() < 0.6 else []
        texts.append("\n".join(parts))
    texts += [texts[20], texts[21] + " end", texts[20], " " + texts[22]]
    return [(int(i), texts[i]) for i in range(len(texts))]


@pytest.mark.parametrize("group_rows", [5000, 3, 0])
def test_equals_direct_search(spark, group_rows):
    rows = made_up(group_rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows][::-1], "doc_id long, text string, version string").repartition(5)
    got = remove_repeated_passages(docs, group_rows=group_rows).collect()
    assert sorted(tuple(r) for r in got) == direct(rows)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(4, text), (4, text), (None, text), (7, f"{text} more"), (9, "long " * 300_000)]
    got = sorted(((r["doc_id"] or 99, r["n_words"], r["n_removed"]) for r in remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == [(4, 30, 0), (4, 30, 0), (7, 31, 30), (9, 300_000, 299_999), (99, 30, 30)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
