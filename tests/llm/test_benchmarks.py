"""Benchmark items in documents against a plain edit-distance table; texts are made up."""

import numpy as np

from advertlake.llm.benchmarks import best_distance, drop_contaminated, find_benchmark_items, letter_places, normalise, unspecific_items


def table_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = np.random.default_rng(4)
    for _ in range(400):
        pattern = "".join(rng.choice(list("abc "), int(rng.integers(1, 90))))
        text = "".join(rng.choice(list("abc "), int(rng.integers(0, 120))))
        want, most = table_distance(pattern, text), int(rng.integers(0, 60))
        assert best_distance(letter_places(pattern), len(pattern), text, most) == min(want, most + 1)


def test_finds_every_item_within_its_budget(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefgh"), int(rng.integers(2, 8)))) for _ in range(60)]

    def prose(n):
        return " ".join(rng.choice(words, n))
    items = [(i, prose(20)) for i in range(12)] + [(12, "short"), (13, None), (14, ""), (3, None)]
    docs = [(None, items[1][1]), (1, None), (2, ""), (3, "x " * 50_000 + items[2][1].upper().replace(" ", ",\n"))]
    for i in range(4, 60):
        body = list(items[i % 12][1])
        for _ in range(int(rng.integers(0, 12))):
            body[int(rng.integers(len(body)))] = rng.choice(["", "z", "zz"])
        docs.append((i, f"{prose(30)} {''.join(body)} {prose(30)}" if i % 5 else prose(80)))
    docs.append(docs[4])
    found = find_benchmark_items(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    want = []
    for key, text in docs:
        for item, passage in items[:12]:
            p, t = normalise(passage), normalise(text or "")
            if len(t) < 2000 or item == 2:
                distance = table_distance(p, t[-400:] if len(t) > 2000 else t)
                if distance <= int(len(p) * 0.05):
                    want.append((key or -1, item, distance > 0))
    assert sorted((r["doc_id"] or -1, r["item_id"], r["distance"] > 0) for r in found.collect()) == sorted(want)
    kept = drop_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] or -1 for r in kept.collect()} == {d or -1 for d, _ in docs} - {w[0] for w in want}


def test_short_items_are_found_as_written(spark):
    items = [(1, "What is the capital of Peru?"), (2, "水的化学式是什么？"), (3, "x^2 + 3x - 4 = 0"), (4, "of the"), (5, "-" * 30), (6, "print(a[::-1])"), (7, None)]
    docs = [(1, "Quiz: what is the\ncapital of Peru"), (2, "请问水的化学式是什么呢"), (3, "Solve x^2 + 3x - 4 = 0."), (4, "Solve x^2 - 3x + 4 = 0 of the " + "-" * 40),
            (5, "What is the capital of Peruvia?"), (6, "Solve 2x^2 + 3x - 4 = 0"), (7, "use print(a[::-1]) here"), (8, None)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, find_benchmark_items(docs, items).collect())) == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (7, 6, 0)]
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [4, 5, 6, 8]
    assert sorted(r["item_id"] for r in unspecific_items(items).collect()) == [4, 5]


def test_one_share_of_edits_for_every_length(spark):
    words = "alpha bravo delta gamma omega sigma kappa theta"
    items = [(n, words[:n].strip()) for n in (19, 29, 36, 40, 46)]
    edited = [(n, f"before {t[:8]}x{t[9:]} after") for n, t in items]
    docs, items = spark.createDataFrame(edited, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    own = {(r["doc_id"], r["distance"]) for r in find_benchmark_items(docs, items).where("doc_id = item_id").collect()}
    assert own == {(29, 1), (36, 1), (40, 1), (46, 1)}  # 5 % of 19 characters are less than one


def test_no_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, items).count() == 0
    assert drop_contaminated(docs, items).count() == 1
    assert drop_contaminated(docs.limit(0), items).count() == 0
