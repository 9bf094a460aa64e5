"""Encoding text by its space-separated pieces, each of which the tokenizer sees only once.

The tokenizers handled here never build a token across a space that has a visible character on
both sides, so a text's tokens are those of its pieces in a row. Workers keep the pieces that they
have seen, across tasks; a full cache starts afresh.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

CACHE_PIECES = 300_000
LONGEST_CACHED = 64
_SPACE_BEFORE_SPACE = re.compile(r" (?!\S)")
_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")

_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
# Byte-level tokenizers write every byte as one character: visible ones as themselves, the others in
# order from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_BYTE_CHARACTERS = "".join(chr(byte if byte in _VISIBLE else 0x100 + _HIDDEN.index(byte)) for byte in range(256))

_tokenizers: dict[int, object] = {}
_caches: dict[tuple, dict] = {}


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, to be sent to the executors with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    """The tokenizer of this worker process, built once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    key = hash(definition)
    if key not in _tokenizers:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        _tokenizers[key] = tokenizer
    return _tokenizers[key]


def word_encoder(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Encodes lower-case words, plain ones by the tokenizer's model alone.

    The steps before the model change nothing in a word of Latin letters but to write its bytes as
    characters. Probe words show whether that holds for this tokenizer.
    """
    model = tokenizer.model

    def direct(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word if word.isascii() else charmap_decode(word.encode(), "strict", _BYTE_CHARACTERS)[0])]

    def whole(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]

    probes = ["word", "straße", "été", "niño", "xqzvkj"]
    if [direct(w) for w in probes] != whole(probes):
        return whole

    def encode(words: list[str]) -> list[list[int]]:
        plain = [bool(_PLAIN_WORD.fullmatch(w)) for w in words]
        others = iter(whole([w for w, p in zip(words, plain, strict=True) if not p]))
        return [direct(w) if p else next(others) for w, p in zip(words, plain, strict=True)]

    return encode


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in parts whose texts a worker can hold as Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def worker_cache(*owner) -> dict:
    """A dictionary that lives in this worker process until another owner asks for one.

    A worker serves many jobs in turn, and its memory must hold the words of only one of them.
    """
    if owner not in _caches:
        _caches.clear()
        pa.default_memory_pool().release_unused()
    return _caches.setdefault(owner, {})


def pieces(text: str) -> list[str]:
    """The text split at spaces that end a token for certain; all but the first follow a space."""
    if _SPACE_BEFORE_SPACE.search(text):
        return _PLAIN_SPACE.split(text)
    return text.split(" ")


def fill(cache: dict, known, wanted: Iterable[str], encode: Callable[[list[str]], list]) -> dict:
    """Values of the wanted pieces that neither table has; short ones go to the cache."""
    missing = [w for w in wanted if w not in cache and w not in known]
    if len(cache) + len(missing) > CACHE_PIECES:
        cache.clear()
        missing = [w for w in wanted if w not in known]
    once = {}
    for at in range(0, len(missing), 20_000):
        part = missing[at : at + 20_000]
        for piece, value in zip(part, encode(part), strict=True):
            (cache if len(piece) <= LONGEST_CACHED else once)[piece] = value
    return once
