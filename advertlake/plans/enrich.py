"""Enrichment: skills of advert texts.

The offline extractor finds vocabulary terms in each description. A text is
cut into alternating pieces (runs of term characters: letters, digits, ``+``,
``#``, ``.``; and runs of anything else); a term is mentioned when some run of
1..k consecutive term-character pieces, with the exact separators between
them, equals the term. That is the rule "the term occurs bounded on both sides
by the start, the end or a character that is not a letter, digit, ``+``, ``#``
or ``.``" (so ``c++`` and ``.net`` match whole and ``r`` does not match inside
``rust``).

The n-grams of each text are generated inside its row (JVM higher-order
functions), de-duplicated, exploded and joined to the vocabulary, which is
broadcast only after its size is checked; the per-advert skill lists are one
aggregation by advert id. Few words of a text begin a term, so with a broadcast
vocabulary n-grams are only made of the short stretches that start with one.

A user-supplied extractor (for example a language-model client) can replace
the vocabulary: it is called on executors, one Arrow batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that may be part of a term's word: letters, digits, + # .
TERM_CHARS = r"\p{L}\p{N}+#."
PIECE_SPLIT = rf"(?<=[{TERM_CHARS}])(?=[^{TERM_CHARS}])|(?<=[^{TERM_CHARS}])(?=[{TERM_CHARS}])"
TERM_START = rf"^[{TERM_CHARS}]"
SEPARATOR = " | "
# Largest vocabulary broadcast to every task; a larger one is shuffle-joined.
BROADCAST_TERMS_LIMIT = 200_000


def text_pieces(col: Column) -> Column:
    """Alternating runs of term characters and of other characters."""
    return F.split(col, PIECE_SPLIT, -1)


def ngrams(pieces: Column, max_words: int) -> Column:
    """Distinct word n-grams (1..max_words words, exact separators kept) of a
    piece array."""
    size = F.size(pieces)
    first_is_word = F.coalesce(F.element_at(pieces, 1).rlike(TERM_START), F.lit(False))
    parity = F.when(first_is_word, F.lit(1)).otherwise(F.lit(0))
    grams = []
    for n in range(1, max_words + 1):
        width = 2 * n - 1
        starts = F.filter(F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
                          lambda i: ((i % 2) == parity) & (i + width - 1 <= size))
        grams.append(F.transform(starts, lambda i: F.array_join(F.slice(pieces, i, width), "")))
    return F.array_distinct(F.filter(F.flatten(F.array(*grams)), lambda g: g != ""))


def term_stretches(pieces: DataFrame, terms: DataFrame, max_words: int) -> DataFrame:
    """(__id, __p): of each text's pieces, the stretches of ``max_words`` words that start with
    the first word of a term. Every n-gram that equals a term lies in one of them."""
    first_words = terms.where(F.col("term").rlike(TERM_START)).select(F.get(text_pieces(F.col("term")), F.lit(0)).alias("__word")).distinct()
    placed = pieces.select("__id", "__p", F.posexplode("__p").alias("__i", "__word"))
    # Words and separators alternate, so words have the places of the first word's parity.
    words = placed.where(F.col("__i") % 2 == F.when(F.get("__p", F.lit(0)).rlike(TERM_START), 0).otherwise(1))
    stretch = F.slice("__p", F.col("__i") + 1, 2 * max_words - 1)
    return words.join(F.broadcast(first_words), "__word", "left_semi").select("__id", stretch.alias("__p"))


def prepare_terms(terms: DataFrame) -> DataFrame:
    """Vocabulary rows (term trimmed and lower-cased, skill, words), distinct."""
    t = terms.where(F.col("term").isNotNull() & F.col("skill").isNotNull()).select(
        F.lower(F.trim("term")).alias("term"), "skill").where(F.col("term") != "").distinct()
    words = F.size(F.filter(text_pieces(F.col("term")), lambda p: p.rlike(TERM_START)))
    return t.withColumn("words", words)


def _bounded(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def vocabulary_mentions(texts: DataFrame, terms: DataFrame, id_col: str = "id",
                        text_col: str = "text") -> DataFrame:
    """(id, skill) for every vocabulary skill mentioned by each text (distinct)."""
    vocab = prepare_terms(terms)
    max_words = vocab.agg(F.max("words")).first()[0] or 1
    # The pieces are a column of their own so that the n-gram lambdas read
    # them instead of splitting the text again for every position.
    pieces = texts.select(F.col(id_col).alias("__id"), text_pieces(F.lower(F.col(text_col))).alias("__p"))
    vocab = vocab.select("term", "skill")
    held = _bounded(vocab, BROADCAST_TERMS_LIMIT)
    if held:
        pieces = term_stretches(pieces, vocab, max_words)
    grams = pieces.select("__id", F.explode(ngrams(F.col("__p"), max_words)).alias("term"))
    side = F.broadcast(vocab) if held else vocab
    return grams.join(side, "term").select(F.col("__id").alias(id_col), "skill").distinct()


def vocabulary_replies(texts: DataFrame, terms: DataFrame, id_col: str = "id",
                       text_col: str = "text") -> DataFrame:
    """One reply per text: the distinct canonical skills it mentions, sorted by
    code point and joined with `` | ``; '' when none."""
    found = vocabulary_mentions(texts, terms, id_col, text_col)
    lists = found.groupBy(id_col).agg(F.array_join(F.array_sort(F.collect_list("skill")), SEPARATOR).alias("skill"))
    ids = texts.select(id_col)
    return ids.join(lists, id_col, "left").select(id_col, F.coalesce("skill", F.lit("")).alias("skill"))


def _apply_extractor(extract: Callable[[Sequence[str]], Sequence[str]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = list(extract([t if isinstance(t, str) else "" for t in pdf["text"]]))
            yield pd.DataFrame({"id": pdf["id"], "skill": pd.array(replies, dtype="string")})
    return run


def stage_skill_replies(descriptions: DataFrame, extractor, at=None,
                        batches: int | None = None) -> DataFrame:
    """The staged skill-reply batch: one raw reply per staged description.

    ``extractor`` is either a ``DataFrame -> DataFrame`` function mapping
    ``(id, text)`` to ``(id, skill)`` (such as a vocabulary over
    :func:`vocabulary_replies`), or a plain callable from a list of texts to a
    list of replies, run on executors per Arrow batch; ``batches`` then caps
    the number of concurrent callers (request rate). Every reply is stamped
    with ``at`` (default: the current time)."""
    texts = descriptions.select("id", F.col("full_description").alias("text"))
    if callable(extractor) and getattr(extractor, "spark_native", False):
        replies = extractor(texts)
    else:
        if batches:
            texts = texts.repartition(batches)
        replies = texts.mapInPandas(_apply_extractor(extractor), "id string, skill string")
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return replies.select("id", "skill", stamp.alias("extraction_time_utc"))


def vocabulary_extractor(terms: DataFrame):
    """A Spark-side extractor for :func:`stage_skill_replies` over a vocabulary."""
    def extract(texts: DataFrame) -> DataFrame:
        return vocabulary_replies(texts, terms)
    extract.spark_native = True
    return extract
