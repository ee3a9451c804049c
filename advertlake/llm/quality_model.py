"""A quality classifier that learns from labelled documents.

Every word and every character n-gram of a text is hashed to a row of a table of
small vectors. A document is the average of its features' vectors; a linear layer
and a softmax turn it into class probabilities. Vectors and layer are learned
together by stochastic gradient descent in numpy.

Averaging and the linear layer are both linear, so a trained model shrinks to one
number per table row. Scoring the corpus looks these up and averages them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.llm.words import slices, utf8

TABLE_BITS = 18
TABLE_ROWS = 1 << TABLE_BITS
#: Labelled documents the model is fitted on at most. They are drawn by a hash of
#: their id, as many of each class as there are, up to half of this number.
SAMPLE_DOCS = 6000
#: Characters taken at a time from a long text, so that features of a very long one need no more memory.
BLOCK_CHARS = 1 << 18
#: Odd multipliers of the rolling hashes.
SPREAD, LETTER = np.uint32(0x9E3779B1), np.uint32(0x01000193)
#: White space counts as one kind of border between words.
_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """LETTER to the power of i and of -i, for each position in a block."""
    inverse = np.uint32(pow(int(LETTER), -1, 1 << 32))
    return tuple(np.multiply.accumulate(np.concatenate(([np.uint32(1)], np.full(BLOCK_CHARS, x))), dtype=np.uint32) for x in (LETTER, inverse))


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes * SPREAD) >> np.uint32(32 - TABLE_BITS)


def _block_features(codes: np.ndarray) -> list[np.ndarray]:
    up, down = _powers()
    pairs = codes[:-1] * SPREAD + codes[1:]
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * LETTER + codes[2:]
    letter = codes != 32
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    edges = np.concatenate(([0] if letter[0] else [], edges, [len(codes)] if letter[-1] else [])).astype(np.int64)
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate(([np.uint32(0)], np.cumsum(codes * up[:len(codes)], dtype=np.uint32)))
    words = (sums[ends] - sums[starts]) * down[starts]
    # A word that follows itself also counts as one and the same feature, whatever the word.
    repeats = np.full(np.count_nonzero(words[1:] == words[:-1]), 1, np.uint32)
    return [_rows(pairs), _rows(triples), _rows(words ^ (words >> np.uint32(15))), _rows(repeats)]


def features(text: bytes) -> np.ndarray:
    """Table rows of all words, character pairs and character triples of the
    text, and of each word's direct repetition."""
    codes = np.frombuffer(text.translate(_BLANKS).decode().encode("utf-32-le"), "<u4")
    found = [rows for i in range(0, len(codes), BLOCK_CHARS) for rows in _block_features(codes[i:i + BLOCK_CHARS])]
    return np.concatenate(found) if found else np.empty(0, np.uint32)


class QualityModel:
    """One weight per table row and a bias; ``score`` is the probability of class 1."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def score(self, text: bytes) -> float:
        rows = features(text)
        margin = self.bias + (float(self.weights[rows].mean(dtype=np.float64)) if len(rows) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def train(texts: list[bytes], labels: list[int], dim: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit vectors and output layer. With a single class, or none, every text
    scores that class's smoothed share."""
    ones = sum(labels)
    if not 0 < ones < len(labels):
        return QualityModel(np.zeros(TABLE_ROWS), float(np.log((ones + 1) / (len(labels) - ones + 1))))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (TABLE_ROWS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (2, dim)).astype(np.float32), np.zeros(2, np.float32)
    counted = []
    for text in texts:
        rows, n = np.unique(features(text), return_counts=True)
        counted.append((rows.astype(np.int32), (n / max(1, n.sum())).astype(np.float32)))
    steps = epochs * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = rng.permutation(len(texts))
        i = order[step % len(texts)]
        rows, share = counted[i]
        hidden = share @ vectors[rows]
        out = layer @ hidden + bias
        chance = np.exp(out - out.max())
        chance /= chance.sum()
        chance[labels[i]] -= 1
        pull = chance * np.float32(rate * (1 - step / steps))
        # Shares are small, so vectors take larger steps than the layer.
        vectors[rows] -= np.outer(share * np.float32(20), layer.T @ pull)
        layer -= np.outer(pull, hidden)
        bias -= pull
    towards = layer[1] - layer[0]
    return QualityModel(vectors @ towards, float(bias[1] - bias[0]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Train on the texts of labelled documents (``labels``: doc_id, quality of 0
    or 1). Rows with another or no label are left out. At most ``sample_docs``
    documents reach the driver, evenly from both classes."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    drawn = None
    for quality in (0, 1):
        part = marked.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs // 2)
        drawn = part if drawn is None else drawn.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return train(utf8(rows["text"]), rows["quality"].to_pylist())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is of
    class 1, judged by the whole text alone. Null texts count as empty, and an
    empty text gets the score of the bias."""
    weights, bias = model.weights, model.bias

    def run(batches):
        judge = QualityModel(weights, bias)
        for part in slices(batches):
            scores = [judge.score(t) for t in utf8(part.column(at))]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), pa.array(scores, pa.float64())], names)
    at = docs.columns.index("text")
    kept = [i for i, c in enumerate(docs.columns) if c != "score"]
    names = [docs.columns[i] for i in kept] + ["score"]
    schema = docs.select(*(f"`{docs.columns[i]}`" for i in kept)).withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)


def accepted_documents(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns
    as they are, one named score included."""
    weights, bias = model.weights, model.bias
    at = docs.columns.index("text")

    def run(batches):
        judge = QualityModel(weights, bias)
        for part in slices(batches):
            yield part.filter(pa.array([judge.score(t) >= threshold for t in utf8(part.column(at))], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
