"""Splitting UTF-8 text into words and hashing word windows.

All operators read text as UTF-8 bytes: ``bytes.lower`` changes only A-Z and
``bytes.split`` splits at the six ASCII white-space characters, so words are
the same whatever the language of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Digits, lower-case letters and every byte of a non-ASCII character belong to
# a word; A-Z become lower-case; all other bytes separate words.
_PLAIN = bytes(
    b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80
    else b + 32 if b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 0x20
    for b in range(256)
)


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts of a column as bytes, without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


def lowered(text: bytes | None) -> bytes:
    """The text with A-Z in lower case; null is empty."""
    return (text or b"").lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_PLAIN).split() if text else []


def plain_text(text: bytes | None) -> bytes:
    """The words of ``plain_words`` with blanks for all that separates them."""
    return (text or b"").translate(_PLAIN)


_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0xD1342543DE82EF95)
#: The six byte values that separate words.
WHITE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


_SHORT = _powers(4096)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in order; equal words have equal hashes."""
    values, _, first = _word_bytes(text)
    return mixed(np.add.reduceat(values, first)) if len(first) else values


def word_and_stem_hashes(text: bytes | None, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """The words' hashes and, for each size, those of their first bytes."""
    values, place, first = _word_bytes(text)
    if not len(first):
        return [values]
    stems = [np.add.reduceat(np.where(place < n, values, 0), first) + np.uint64(n) for n in sizes]
    return [mixed(np.add.reduceat(values, first)), *map(mixed, stems)]


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in the text and where it ends."""
    inside = ~WHITE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside, [0])).astype(np.int8)))
    return edges[::2], edges[1::2]


def _word_bytes(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte inside words a value of byte and place, and the place; and
    where each word starts among them."""
    data = np.frombuffer(text or b"", np.uint8)
    inside = np.flatnonzero(~WHITE[data])
    if not len(inside):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(inside) > 1) + 1))
    sizes = np.diff(first, append=len(inside))
    powers = _SHORT if sizes.max() <= len(_SHORT) else _powers(sizes.max())
    place = np.arange(len(inside)) - np.repeat(first, sizes)
    return _BYTES[data[inside]] * powers[place], place, first


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    out = words[:n].copy()
    for i in range(1, size):
        out = mixed(out) + words[i:n + i]
    return mixed(out)
