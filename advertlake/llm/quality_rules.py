"""Rules that tell ordinary prose from junk by how well public vocabularies fit it.

A subword vocabulary made from ordinary text spells ordinary text in few, varied
tokens. Codes, tables, repeated words and broken encodings need more tokens per
character, fall back to bytes, or use few different tokens. Three measures per
document say so: characters per token, the share of byte tokens and the entropy of
its tokens. Each vocabulary gives its own three, as one made from English says little about
languages that it spells in bytes. What is ordinary differs between languages and scripts, so each
language's band comes from its own documents: so many spreads around the median.
Documents without a language are grouped by script. Few documents tell little about
the spread, so the band widens as they get fewer. Measures of short texts scatter more,
with the root of their length, and get a wider band too. A document outside of its band
in any measure is rejected.

Basic counts of words, symbols and repetitions come along, with two fixed rules.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.llm.tokens import subwords
from advertlake.llm.words import slices, split_words, stored, utf8

SYMBOLS = b"#*$%&|<>"
#: Documents with fewer words, or a larger percentage of repeated ones, fail the fixed rules.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Width of a band on either side of the median, in spreads between the quartiles.
BAND_WIDTH = 3.0
#: Least width, so that very uniform languages reject nothing ordinary.
LEAST_WIDTH = {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.1}
#: A band from n documents is wider by this / n. Of normally distributed measures, at most 0.6 % then lie outside, however
#: few the documents; without it, 4 % of those in groups of five would.
FEW_DOCS = 10

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


def base_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines with a word, and words
    in three-word windows that the text holds more than once."""
    chars = sum(map(len, words)) - len(text.translate(None, bytes(range(0x80)) + bytes(range(0xC0, 0x100))))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        known: dict[bytes, int] = {}
        ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
        # Numbers below the count of different words, so three of them fit into 64 bits up to two million words.
        pairs = ids[:-1] * len(known) + ids[1:]
        if len(known) > 2_000_000:
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, often = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
        again = often[window] > 1
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k:k + len(again)] |= again
        repeated = int(covered.sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def token_measures(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and entropy of the tokens in
    bits, as a share of what so many different tokens could reach."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    most = np.log2(min(len(ids), len(is_byte)))
    return chars / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum() / most) if most else 1.0


@lru_cache(maxsize=65536)
def letter_script(char: str) -> str:
    """Script of a letter, as its Unicode name begins; empty for other characters."""
    return unicodedata.name(char, "").split(" ")[0] if char.isalpha() else ""


def main_script(text: str) -> str:
    """Script of most letters, empty for a text without letters."""
    scripts: Counter[str] = Counter()
    for char, n in Counter(text).items():
        scripts[letter_script(char)] += n
    del scripts[""]
    return max(scripts, key=lambda s: (scripts[s], s), default="")


def measure_names(vocabularies: Sequence[str]) -> list[str]:
    """The measures of the first vocabulary, then those of the others with their number."""
    return [m if k == 0 else f"{m}_{k + 1}" for k in range(len(vocabularies)) for m in MEASURES]


def measure(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """(doc_id, lang, script, counts, measures) for every row of ``docs`` (doc_id, text,
    lang); the script is only given where the language is null."""
    measures = measure_names(vocabularies)

    def run(batches):
        models = [subwords(path) for path in vocabularies]
        for part in slices(batches):
            rows, texts = [], utf8(part.column(2))
            scripts = [None if known else main_script(text.decode()) for known, text in zip(part.column(1).is_valid().to_pylist(), texts)]
            for text in texts:
                words = split_words(text)
                counts = base_counts(text, words)
                rows.append((*counts, *chain.from_iterable(token_measures(m.encode(words), counts[1], m.is_byte) for m in models)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(scripts, pa.string()), *(pa.array(c, pa.int64()) for c in columns[:5]),
                                              *(pa.array(c, pa.float64()) for c in columns[5:])], ["doc_id", "lang", "script", *COUNTS, *measures])
    source = docs.select("doc_id", "lang", "text")
    kinds = [f"doc_id {source.schema[0].dataType.simpleString()}", "lang string", "script string", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in measures)]
    return source.mapInArrow(run, ", ".join(kinds))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def tokens() -> Column:
    return F.greatest(F.lit(1.0), F.try_divide(F.col("word_chars"), F.col("chars_per_token")))


def least_width(measure: str) -> float:
    return next(width for name, width in LEAST_WIDTH.items() if measure.startswith(name))


def language_bands(measured: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(band_lang, band_script, typical_tokens, middle_*, width_*): the band of each
    language, or script where the language is null, from all of its documents that
    pass the fixed rules."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in measures]
    quartiles.append(F.percentile_approx(tokens(), 0.5, 1000).alias("typical_tokens"))
    own = measured.where(~base_failed()).groupBy("lang", "script").agg(F.count(F.lit(1)).alias("n"), *quartiles)
    limits = [F.col(m)[1].alias(f"middle_{m}") for m in measures]
    limits += [((1 + FEW_DOCS / F.col("n")) * F.greatest(BAND_WIDTH * (F.col(m)[2] - F.col(m)[0]), F.lit(least_width(m)))).alias(f"width_{m}")
               for m in measures]
    return own.select(F.col("lang").alias("band_lang"), F.col("script").alias("band_script"), "typical_tokens", *limits)


def apply_quality_rules(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """(doc_id, lang, counts, measures, base_failed, kept) for every row of ``docs``.
    ``kept`` is false if the fixed rules fail or a measure of any of the vocabularies (paths
    of their files) lies outside of its language's band.

    Null and empty texts have no words and fail. A document without a language is
    judged by those of its script that have none either. The only document of a
    language is the middle of its band, so the fixed rules alone decide. Repeated rows
    are judged alike, extra columns ignored."""
    measures = measure_names(vocabularies)
    measured = stored(measure(docs, vocabularies), "text-measures")
    bands = stored(language_bands(measured, measures), "language-bands")
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")) & F.col("script").eqNullSafe(F.col("band_script")), "left")
    scatter = F.greatest(F.lit(1.0), F.sqrt(F.col("typical_tokens") / tokens()))
    within = F.lit(True)
    for m in measures:
        # Without a band no document of the language passes the fixed rules.
        within = within & F.coalesce(F.abs(F.col(m) - F.col(f"middle_{m}")) <= F.col(f"width_{m}") * scatter, F.lit(True))
    return judged.withColumn("base_failed", base_failed()).select(
        *chain(("doc_id", "lang"), COUNTS, measures), "base_failed", (~F.col("base_failed") & within).alias("kept"))
