"""Removing lines that many documents share, such as menus, notices and
licence lines.

Only hashes of lines travel: lines are exploded with their position,
normalised and hashed; documents are counted per hash; and the positions to
drop go back to their document, which is put together again from what is left.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.llm.words import stored

#: ASCII white space that is cut from both ends of a line before comparing.
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                      id_col: str = "doc_id", text_col: str = "text", counts: bool = True) -> DataFrame:
    """``docs`` with ``text`` freed of shared lines, plus, with ``counts``, n_lines
    (before) and n_dropped, which take the place of columns of that name. Lines whose key (trimmed, A-Z lower-cased) has at least
    ``min_chars`` characters and occurs in at least ``min_docs`` documents stay
    only in the largest doc_id that holds them.

    A null or empty text is one empty line and comes back empty. Rows that
    repeat a doc_id count as one document; a row without an id counts towards no
    line and loses every shared one. Other columns pass through, whatever
    their names; an empty table gives an empty table."""
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.posexplode(lines).alias("at", "line"))
    keyed = rows.select("id", "version", "at", line_key(F.col("line")).alias("key")) \
                .where(F.char_length("key") >= min_chars) \
                .select("id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    counted = keyed.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
    # Stored, so that the join below shuffles both sides and can split a line that very many documents hold.
    shared = stored(counted.where(F.col("n") >= min_docs).select("h1", "h2", "keeper"), "shared-lines")
    gone = keyed.join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper"))) \
                .groupBy("id", "version").agg(F.collect_set("at").alias("gone"))

    found = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_version"))
    joined = found.join(gone, found["own_id"].eqNullSafe(gone["id"]) & (found["own_version"] == gone["version"]), "left") \
                  .select("doc", "gone", F.split(F.coalesce(F.col("doc")[text_col], F.lit("")), "\n").alias("lines"))
    # Set difference and look-up by position are linear in the number of lines.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.array_join("lines", "\n")) \
            .otherwise(F.array_join(F.transform(left, lambda i: F.col("lines")[i]), "\n"))
    kept = [text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if not (counts and c in ("n_lines", "n_dropped"))]
    if not counts:
        return joined.select(*kept)
    dropped = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    return joined.select(*kept, F.size("lines").cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped"))
