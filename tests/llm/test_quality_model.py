"""The quality classifier on made-up texts: held-out accuracy and odd rows."""

import numpy as np

from advertlake.llm.quality_model import fit_on_labels, score_documents, train


def made_up(rng, good):
    words = ["".join(rng.choice(list("aeioulnrst"), int(rng.integers(2, 9)))) for _ in range(int(rng.integers(20, 200)))]
    if good:
        return " ".join(words)
    return rng.choice(["$$$ ", "!! ", " "]).join(words).upper() if rng.random() < 0.5 else " ".join(w for w in words[:20] for _ in range(9))


def test_held_out_accuracy(spark):
    rng = np.random.default_rng(2)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "text"), (902, "long text " * 200_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(1, 1), (900, None), (None, 1), (901, 7)], "doc_id long, quality int")
    model = fit_on_labels(docs, labels)
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, model).collect()}
    assert len(got) == 804 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows if i >= 600]) >= 0.97
    assert got[900] == got[901]


def test_extra_columns_and_no_labels(spark):
    docs = spark.createDataFrame([("x", "some text", 1)], "score string, text string, doc_id long")
    model = fit_on_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scored = score_documents(docs, model)
    assert scored.columns == ["text", "doc_id", "score"] and scored.first()["score"] == 0.5
    assert score_documents(docs.limit(0), model).count() == 0
    assert train([b"a", b"b"], [1, 1]).score(b"anything") > 0.5
