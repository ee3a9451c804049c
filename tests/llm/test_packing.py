"""Packing: every token lands once, sequences have no gaps, few sequences are used."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from advertlake.llm.packing import pack, plan_sequences, sequence_ids, token_pieces
from advertlake.llm.tokens import vocabulary


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_each_piece_once_without_gaps(seed):
    rng = np.random.default_rng(seed)
    room = [16, 64, 4096][seed % 3]
    lengths = np.clip(rng.lognormal(np.log(room / 5), 1, int(rng.integers(1, 900))).astype(int), 1, room - 1)
    histogram = Counter(int(x) for x in lengths)
    content, used = defaultdict(list), Counter()
    for size, first, number, sequence, offset in plan_sequences(histogram, room):
        assert first == used[size]
        used[size] += number
        for k in range(number):
            content[sequence + k].append((offset, size))
    assert used == histogram
    for pieces in content.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= room
    # First-fit decreasing as the yardstick.
    bins = []
    for size in sorted(lengths, reverse=True):
        i = next((i for i, b in enumerate(bins) if b + size <= room), None)
        if i is None:
            bins.append(size)
        else:
            bins[i] += size
    assert len(content) <= len(bins) * 1.02 + 1


def test_sequences_hold_all_documents(spark):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "a", "Some Text, with 123 marks!!", "ÀÉ straße ΟΔΟΣ ﬁ é <|endoftext|>", "\x85 x y", "don't we'LL", "a<|startoftext|><|endoftext|> B<|ENDOFTEXT|>x <|endoftext",
             "lorem ipsum dolor " * 9000] + [f"short text {i} " * (i % 40) for i in range(300)]
    texts += texts[:4]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = token_pieces(docs, path, room=512).cache()
    packed = pack(pieces.drop("ids"), room=512)
    want = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    rows = packed.collect()
    assert sum(r["length"] for r in rows) == sum(map(len, want))
    tokens = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in sequence_ids(pieces, packed).collect()}
    for r in rows:
        assert tokens[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == want[r["doc_id"]][r["start"]:r["start"] + r["length"]]
    assert all(r["length"] == 512 or r["start"] + r["length"] == len(want[r["doc_id"]]) for r in rows)
    assert max(map(len, tokens.values())) <= 512
    assert len(tokens) <= -(-sum(map(len, want)) // 512) + 1


def test_columns_of_any_name_stay(spark):
    names = ["low", "part", "step", "rank", "width", "n", "before", "row", "offset"]
    pieces = spark.createDataFrame([(i, 0, 5 + i % 7, *[f"{name}{i}" for name in names]) for i in range(40)],
                                   f"doc_id long, piece int, length long, {', '.join(f'{name} string' for name in names)}")
    packed = pack(pieces, room=16)
    assert packed.columns == ["doc_id", "piece", "length", *names[:-1], "sequence_id", "offset"]
    assert all(r[name] == f"{name}{r['doc_id']}" for r in packed.collect() for name in names[:-1])


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "same words"), (1, "same words"), (1, "same words")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert sorted(r["offset"] for r in pack(token_pieces(docs, path)).collect()) == [0, 3, 6]
    assert pack(token_pieces(docs.limit(0), path)).count() == 0
