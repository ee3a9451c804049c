"""Shared-line removal against a direct computation; texts are made up."""

import re
from collections import defaultdict

from advertlake.llm.lines import drop_shared_lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def direct(rows, min_docs=5, min_chars=40):
    docs = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                docs[key(line)].add(i)
    keeper = {k: max(x for x in ids if x is not None) for k, ids in docs.items() if len(ids - {None}) >= min_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in keeper or keeper[key(x)] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_equals_direct_computation(spark):
    notice = "Subscribe to our newsletter to stay up to date"
    menu = "ÉCOLE home | about us | contact | terms and more"
    rows = [(i, f"own line {i}\n  {notice.upper() if i % 2 else notice}\t\n\n{menu}\nlast") for i in range(7)]
    rows += [(20, None), (21, ""), (22, notice), (22, f"{menu}\n{notice}\n{notice}"), (23, "\n\n"), (None, notice),
             (24, "short\nshort"), (25, menu.replace("É", "é")), (26, "x" * 300_000 + "\n" + notice), (27, notice[:39])]
    rows += [(30 + i, "seen in four documents only, so it has to stay\r") for i in range(4)] + [(33, "seen in four documents only, so it has to stay\r")]
    df = spark.createDataFrame([(*r, "kept", i) for i, r in enumerate(rows)], "doc_id long, text string, gone string, id int")
    got = sorted((r["id"], r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in drop_shared_lines(df).collect())
    assert [r[1:] for r in got] == direct(rows)
    assert drop_shared_lines(df).columns == ["doc_id", "text", "gone", "id", "n_lines", "n_dropped"]


def test_many_common_lines_in_one_document(spark):
    common = [f"common line number {i} that is long enough to count" for i in range(3000)]
    rows = [(i, "\n".join(common)) for i in range(6)]
    got = {r["doc_id"]: r for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["n_dropped"] for i in range(6)] == [3000] * 5 + [0]
    assert got[0]["text"] == "" and re.match("common line number 0 ", got[5]["text"])


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
