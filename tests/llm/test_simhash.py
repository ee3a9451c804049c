"""SimHash groups against a direct computation over all pairs; texts are made up."""

import numpy as np
import pytest
import xxhash

from advertlake.llm import simhash


def direct_fingerprint(text):
    words = ("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(fps, max_bits):
    """Smallest position reachable from each position."""
    group = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)] + ["É", "ß", "ÀB"]
    texts = [None, "", " \n", "one", "One", "two words", "a b c"]
    for _ in range(40):
        base = list(rng.choice(words, int(rng.integers(5, 400))))
        texts.append(" ".join(base))
        for _ in range(3):
            base[int(rng.integers(len(base)))] = "changed"
            texts.append("\t".join(base))
    texts += texts[10:14]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()}
    fps = [direct_fingerprint(t) for t in texts]
    assert [got[i]["fp"] % 2**64 for i in range(len(texts))] == fps
    assert [got[i]["component_id"] for i in range(len(texts))] == direct_groups(fps, 3)
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, a string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(direct_groups(fps, 3)))


def test_large_buckets_are_divided_without_losing_links(spark):
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 2**64, 6, np.uint64)
    fps = {int(c) for c in centres}
    while len(fps) < 500:
        c, flips = int(rng.choice(centres[:2])), rng.integers(0, 64, int(rng.integers(1, 6)))
        for f in flips:
            c ^= 1 << int(f)
        fps.add(c)
    fps = sorted(fps)
    df = spark.createDataFrame([(f - 2**64 if f >> 63 else f,) for f in fps], "fp long")
    group = list(range(len(fps)))
    at = {f: i for i, f in enumerate(fps)}
    for r in simhash.similar_links(df, bucket_rows=40).collect():
        a, b = sorted((group[at[r["a"] % 2**64]], group[at[r["b"] % 2**64]]))
        group = [a if g == b else g for g in group]
    assert group == direct_groups(fps, 3)


@pytest.mark.parametrize("rows", [[], [(None, "some text here"), (None, None), (5, "some text here"), (5, "some text here")]])
def test_odd_tables(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash.near_duplicate_groups(df).collect()
    assert len(got) == len(rows)
    assert {r["component_id"] for r in got if r["fp"]} <= {5}


def test_long_text():
    text = ("alpha beta gamma delta " * 60_000).encode()
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in (b"alpha beta gamma", b"beta gamma delta", b"gamma delta alpha", b"delta alpha beta")]
    want = simhash.majority_bits(np.array(hashes * 59_999 + hashes[:2], np.uint64))
    assert simhash.fingerprint(text) == want == sum(
        1 << b for b in range(64) if 2 * (59_999 * sum(h >> b & 1 for h in hashes) + sum(h >> b & 1 for h in hashes[:2])) > 239_998)
