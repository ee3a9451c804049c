"""Quality rules: counts against a direct computation, junk rejected, prose kept; texts are made up."""

from collections import Counter

import numpy as np

from advertlake.llm.quality_rules import apply_quality_rules, base_counts
from advertlake.llm.tokens import RANKS_PATTERN, byte_bpe, piece_bpe, vocabulary

VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]


def direct_counts(text):
    words = text.encode().split()
    grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            repeats += line in seen
            seen.add(line)
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), repeats, len(again)


def test_counts():
    rng = np.random.default_rng(6)
    texts = ["", " \n\n", "a", "a a a", "a a a a", "é ü 漢字 😀 b", "x\ty\x0bz\r\n\r\n", "# a|b\n# a|b\n \n "]
    texts += ["".join(rng.choice(["a ", "b ", "ç ", "\n", "# ", "cd "], 40)) for _ in range(200)]
    for text in texts:
        assert base_counts(text.encode(), text.encode().split()) == direct_counts(text), repr(text)


def test_word_ids_equal_whole_text_ids():
    import sentencepiece
    path = vocabulary("piece_bpe_32k.model")
    text = "Some ordinary words, größer 漢字 and more 😀 <s> of them."
    assert piece_bpe(path).encode(text.encode().split()).tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)


def test_byte_level_ids_equal_whole_text_ids():
    import base64
    import tiktoken
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = "Some ordinary words, größer 漢字 and more 😀 <s> it's 12,5 of them."
    model = byte_bpe(path)
    assert model.encode(text.encode().split()).tolist() == whole.encode_ordinary(" " + text)
    assert not model.is_byte[model.encode([b"ordinary"])].any() and model.is_byte[model.encode(["⠓".encode()])].all()


def test_measures_equal_a_direct_computation(spark):
    """All six measures of a text from the ids that the libraries give for it."""
    text = "Ein größeres Haus am Fluss, 漢字 und mehr 😀 " * 9
    got = apply_quality_rules(spark.createDataFrame([(1, text, "de")], "doc_id long, text string, lang string"), [vocabulary(n) for n in VOCABULARIES]).first()
    words = text.encode().split()
    for model, end in ((piece_bpe(vocabulary(VOCABULARIES[0])), ""), (byte_bpe(vocabulary(VOCABULARIES[1])), "_2")):
        ids = model.encode(words).tolist()
        shares = [n / len(ids) for n in Counter(ids).values()]
        want = (len("".join(text.split())) / len(ids), sum(bool(model.is_byte[i]) for i in ids) / len(ids),
                -sum(p * np.log2(p) for p in shares) / np.log2(len(ids)))
        assert np.allclose([got[m + end] for m in ("chars_per_token", "byte_share", "token_entropy")], want)


def test_rejects_junk_and_keeps_prose(spark):
    rng = np.random.default_rng(9)
    words = "the a of river mountain people walked slowly towards their old house because winter was near and nobody had any bread left today".split()

    def prose(n):
        return " ".join(rng.choice(words, n))
    rows = [(i, prose(int(rng.integers(60, 300))), "en", 1.0) for i in range(200)]
    rows += [(300, " ".join("".join(chr(int(c)) for c in rng.integers(0x2800, 0x28FF, 8)) for _ in range(80)), "en", 1.0),
             (301, " ".join("".join(rng.choice(list("#$%&0x9fQZ"), 12)) for _ in range(80)), "en", 1.0),
             (302, "few words", "en", 1.0), (303, None, None, 1.0), (304, "", "xx", 1.0), (305, "same words again " * 50_000, "en", 1.0),
             (306, prose(100), None, 1.0), (306, prose(100), "rare", 1.0), (None, prose(100), "en", 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words double")
    paths = [vocabulary(name) for name in VOCABULARIES]
    got = apply_quality_rules(df, paths).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"] for r in got if not r["kept"]} == {300, 301, 302, 303, 304, 305}
    assert {r["doc_id"] for r in got if r["base_failed"]} == {302, 303, 304, 305}
    assert apply_quality_rules(df.limit(0), paths).count() == 0
    assert not apply_quality_rules(df.where("doc_id = 302"), paths).first()["kept"]


def test_rare_languages_have_their_own_band(spark):
    rng = np.random.default_rng(3)
    english = "the a of river mountain people walked slowly towards their old house because winter was near and nobody had any bread left today".split()
    greek = "το ένα ποτάμι βουνό άνθρωποι περπατούσαν αργά προς παλιό σπίτι γιατί χειμώνας ήταν κοντά και κανείς δεν είχε ψωμί σήμερα".split()

    def text(words):
        return " ".join(rng.choice(words, 120))
    junk = " ".join("".join(chr(int(c)) for c in rng.integers(0x2800, 0x28FF, 8)) for _ in range(120))
    rows = [(i, text(english), "en") for i in range(200)] + [(i, text(greek), "el") for i in range(200, 220)]
    rows += [(i, text(greek), None) for i in range(220, 230)] + [(i, text(english), None) for i in range(230, 300)] + [(300, junk, "el")]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), [vocabulary(name) for name in VOCABULARIES])
    assert {r["doc_id"] for r in got.where("not kept and doc_id >= 200").collect()} == {300}
