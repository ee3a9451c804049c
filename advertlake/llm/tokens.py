"""Token ids of whole texts with public vocabularies, fast enough for a corpus.

The vocabularies used here treat the words of a text one by one, so the ids of
a text are those of its words in a row. Each worker remembers the ids of words
it has met, up to a bound, and only encodes new ones.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import regex

#: Words a worker remembers before it starts anew.
MEMORY_WORDS = 1_000_000

#: The split pattern that word_bpe_49k.json declares.
WORD_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: The split pattern that belongs to the byte-level vocabularies of ranks.
RANKS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class WordMemory(dict):
    """word -> result of ``encode``, filled on demand and emptied when full."""

    def __init__(self, encode, most: int = MEMORY_WORDS):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, word):
        if len(self) >= self._most:
            self.clear()
        value = self[word] = self._encode(word)
        return value


def _byte_letters() -> str:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class WordBpe:
    """Encodes with word_bpe_49k.json exactly as the tokenizers library does with
    add_special_tokens=False: none are added, but a text that spells one, such as
    ``<|endoftext|>``, gets its id."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True
        self._model = self._whole.model
        self._split = regex.compile(WORD_BPE_PATTERN).findall
        # Words of these letters need no Unicode normalisation; the library gets all others as they are.
        self._simple = regex.compile("[\x21-\x7e¡-¬®-įı-ɏ]+").fullmatch
        self._letters = _byte_letters()
        self._ids = [i.to_bytes(4, "little") for i in range(self._whole.get_vocab_size())]
        special = {token.content.encode(): self._ids[i] for i, token in self._whole.get_added_tokens_decoder().items()}
        self._special, self._at_special = special, re.compile(b"(" + b"|".join(map(re.escape, special)) + b")").split if special else None
        self._parts = WordMemory(self._part)
        self._words = WordMemory(self._word)

    def _part(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(self._letters)
        return b"".join([self._ids[t.id] for t in self._model.tokenize(spelled)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._simple(text):
            parts = self._parts
            return b"".join([parts[p] for p in self._split(text.lower())])
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        words = self._words
        if any(token in text for token in self._special):
            return b"".join([self._special.get(part) or b"".join([words[w] for w in part.split()]) for part in self._at_special(text)])
        return b"".join([words[w] for w in text.split()])


class PieceBpe:
    """Ids of words with piece_bpe_32k.model, a vocabulary that spells characters it
    lacks in bytes. They are those of the words separated by single spaces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        size = self._model.vocab_size()
        self.is_byte = np.array([self._model.is_byte(i) for i in range(size)])
        self._words = WordMemory(lambda word: np.array(self._model.encode(word.decode()), "<u2").tobytes())

    def encode(self, words: list[bytes]) -> np.ndarray:
        known = self._words
        return np.frombuffer(b"".join([known[w] for w in words]), "<u2")


class ByteBpe:
    """Ids of words with a byte-level vocabulary of ranks (``.tiktoken``). They are those of
    the words separated by single spaces, with one before the first."""

    def __init__(self, path: str):
        from tiktoken import Encoding
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        model = Encoding(os.path.basename(path), pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.zeros(max(ranks.values()) + 1, bool)
        self.is_byte[[rank for token, rank in ranks.items() if not _is_text(token)]] = True
        self._words = WordMemory(lambda word: np.array(model.encode_ordinary(" " + word.decode()), "<u2").tobytes())

    def encode(self, words: list[bytes]) -> np.ndarray:
        known = self._words
        return np.frombuffer(b"".join([known[w] for w in words]), "<u2")


def _is_text(token: bytes) -> bool:
    """Whether a token holds whole characters, not bytes of a character it lacks."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


@lru_cache(maxsize=2)
def piece_bpe(path: str) -> PieceBpe:
    return PieceBpe(path)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def subwords(path: str) -> PieceBpe | ByteBpe:
    """The vocabulary of a file, by its ending: ``.tiktoken`` ranks or a sentencepiece model."""
    return byte_bpe(path) if path.endswith(".tiktoken") else piece_bpe(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
