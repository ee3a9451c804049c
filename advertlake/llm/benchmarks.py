"""Finding benchmark items inside documents, copied with a few edits at most.

An item with an error budget of k edits is split into k + 1 pieces. An edited
copy leaves at least one piece as it was, so exact hits of pieces, found for all
items in one pass over a text, point to every copy. Around each hit, Myers'
bit-parallel algorithm computes the edit distance of the whole item.

The budget is the same share of an item's length for all items, so the shortest get
none. Copies begin and end with a word. Texts and items are compared in lower case, with
everything between words as one space; formulas and code, of which that would leave little,
are compared with their signs. The few items that ordinary text holds by chance are not looked
for; ``unspecific_items`` lists them. Items are matched in blocks of bounded size: each block is
small enough to send to every task, and any number of items needs only more blocks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.llm.words import slices, utf8

#: Edits allowed per normalised character of an item.
ERROR_RATE = 0.05
#: What a character adds to how specific an item is: a letter, a letter of a script without spaces, a digit or sign.
LETTER, UNSPACED_LETTER, SIGN = 2, 5, 4
#: Less specific items occur by chance in ordinary text: below 14 letters, 6 Chinese characters or 7 digits and signs.
MIN_SPECIFIC = 28
#: Characters of items that are matched in one pass.
BLOCK_CHARS = 4_000_000

_between_words = re.compile(r"[\W_]+")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_unspaced = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalise(text: str) -> str:
    return _between_words.sub(" ", text.lower()).strip()


def as_written(text: str) -> str:
    """Lower case with single spaces; signs stay."""
    return " ".join(text.lower().split())


def sought_form(text: str) -> tuple[Callable[[str], str], str] | None:
    """How texts are written to look for an item in them, and the item as it is looked for; None
    for an unspecific item. Copies often lack the mark that ends a sentence."""
    if specific(plain := normalise(text)):
        return normalise, plain
    signs = re.sub(r"\s*[.?。？]$", "", as_written(text))
    return (as_written, signs) if specific(signs) else None


def specific(text: str) -> bool:
    """Whether an item is unlikely to occur in text that wasn't copied from it."""
    if not normalise(text):
        return False
    total, last = 0, ""
    for c in text.replace(" ", ""):
        if c.isalpha():
            total += UNSPACED_LETTER if _unspaced.match(c) else LETTER
        elif c != last:  # a ruled line is no formula
            total += SIGN
        last = c
    return total >= MIN_SPECIFIC


def letter_places(pattern: str) -> dict[str, int]:
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    return places


def best_distance(places: dict[str, int], length: int, text: str, most: int, ends: Sequence[bool] | None = None) -> int:
    """Smallest edit distance between the pattern and any substring of the text,
    or ``most`` + 1 if all are above ``most``. Only substrings that end where ``ends``
    says so count, if given. Myers' algorithm keeps a column of the distance table as
    two bit vectors of differences."""
    every, last = (1 << length) - 1, 1 << length - 1
    up, down, score, best = every, 0, length, min(length, most + 1)
    for left, c in enumerate(text, 1 - len(text)):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & every, up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        if score < best and (ends is None or ends[left - 1]):
            best = score
        elif score + left > most:  # falls by one a character at most
            break
        rise, fall = rise << 1, fall << 1
        vertical = equal | down
        up, down = (fall | ~(vertical | rise)) & every, rise & vertical & every
    return best


def _in_word(left: str, right: str) -> bool:
    """Whether two neighbouring characters belong to one word."""
    return left.isalnum() and right.isalnum() and not _unspaced.match(left) and not _unspaced.match(right)


def _word_ends(text: str, after: str) -> list[bool]:
    """Whether a word may end behind each character of a text, ``after`` being the next one."""
    return [not _in_word(a, b) for a, b in zip(text, text[1:] + after)] + [True] * (not after)


class ItemMatcher:
    """Looks for many items in a text at once. ``items``: (item_id, text), in the form of the texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self._items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (key, text) in enumerate(items):
            budget = int(len(text) * error_rate)
            self._items.append((key, text, budget, letter_places(text), letter_places(text[::-1])))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((number, b))
        self._pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self._pieces.add_word(piece, owners)
        self._pieces.make_automaton()

    def _distance(self, number: int, text: str, start: int) -> int:
        """Edits between the item and a copy of whole words that begins near ``start``."""
        _, item, budget, letters, mirrored = self._items[number]
        a, b = max(0, start - budget), start + len(item) + 2 * budget
        window, before, after = text[a:b], text[a - 1:a] if a else "", text[b:b + 1]
        forward = best_distance(letters, len(item), window, budget, _word_ends(window, after))
        if forward > budget:
            return forward
        back = window[::-1]
        return max(forward, best_distance(mirrored, len(item), back, budget, _word_ends(back, before)))

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item_id, edit distance) of every item that the text holds."""
        places: dict[int, set[int]] = {}
        for end, owners in self._pieces.iter(text):
            for number, b in owners:
                places.setdefault(number, set()).add(end + 1 - b)
        found = []
        for number, starts in places.items():
            key, item, budget, *_ = self._items[number]
            best, reach = budget + 1, -1
            for start in sorted(starts):
                end = start + len(item)
                if start >= 0 and text.startswith(item, start) and not (
                        start and _in_word(text[start - 1], item[0]) or end < len(text) and _in_word(item[-1], text[end])):
                    best = 0
                    break
            for start in sorted(starts) if best and budget else ():
                if start <= reach:
                    continue  # the window before covers this copy as well
                reach = start + budget
                best = min(best, self._distance(number, text, start))
                if best <= 1:
                    break
            if best <= budget:
                found.append((key, best))
        return found


def _blocks(benchmark: DataFrame):
    """Items by the form of texts that they are looked for in, in blocks of bounded size
    and in order of item_id; the driver holds one block at a time."""
    block, size = {normalise: [], as_written: []}, 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct().orderBy("item_id", "text").toLocalIterator():
        if sought := sought_form(row["text"]):
            form, text = sought
            block[form].append((row["item_id"], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = {normalise: [], as_written: []}, 0
    if size:
        yield block


def unspecific_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, text) of the benchmark items that are not looked for, as ordinary
    text holds them by chance. Null texts are no items."""
    source = benchmark.select("item_id", "text").where(F.col("text").isNotNull())

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([sought_form(text) is None for text in batch.column(1).to_pylist()], pa.bool_()))
    return source.mapInArrow(run, source.schema)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, distance) for every benchmark item that a document holds
    with at most ``error_rate`` edits per character.

    Null and empty texts hold nothing, null items and ``unspecific_items`` are not
    looked for. Repeated rows are reported once per
    row, and documents without an id with a null one. No items or no documents
    give an empty table."""
    source = docs.select("doc_id", "text")
    kinds = f"doc_id {source.schema[0].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, distance int"
    item_type = benchmark.select("item_id").limit(0).toArrow().schema[0].type
    found = docs.sparkSession.createDataFrame([], kinds)
    for block in _blocks(benchmark):
        def run(batches, block=block):
            matchers = [(form, ItemMatcher(items, error_rate)) for form, items in block.items() if items]
            for part in slices(batches):
                rows, keys, distances = [], [], []
                for row, text in enumerate(utf8(part.column(1))):
                    text = text.decode()
                    for form, matcher in matchers:
                        for key, distance in matcher.find(form(text)):
                            rows.append(row)
                            keys.append(key)
                            distances.append(distance)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, item_type),
                                                  pa.array(distances, pa.int32())], ["doc_id", "item_id", "distance"])
        found = found.unionByName(source.mapInArrow(run, kinds))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an
    id go if any such row holds one."""
    held = find_benchmark_items(docs, benchmark, error_rate).select(F.col("doc_id").alias("held_id")).distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["held_id"]), "left_anti")
