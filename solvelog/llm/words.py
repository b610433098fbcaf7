"""Hashes of all words of many texts at once, without a Python object per word.

Words are runs of anything but ASCII white space, with A-Z folded to a-z. A word's hash is the sum
over its bytes of a random number for the byte times a power for its place, modulo 2**64. Running
sums over the bytes give every word's hash with one subtraction; a multiplication then removes the
word's place in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE = np.random.default_rng(20_260_109).integers(1, 1 << 63, 256, np.uint64)
BYTE[ord("A") : ord("Z") + 1] = BYTE[ord("a") : ord("z") + 1]
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed together; a longer word is hashed with all its bytes.
CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    factors = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    powers, inverse = np.multiply.accumulate(factors, axis=1)
    return powers, inverse


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(chars: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of many slices of `chars` (32-bit code points), from their starts and
    ends. Only hashes of slices of the same length can be compared."""
    powers, inverse = _powers(1 << max(20, int(len(chars)).bit_length()))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(mixed(chars.astype(np.uint64)) * powers[: len(chars)], out=sums[1:])
    return lambda starts, ends: (sums[ends] - sums[starts]) * inverse[starts]


def words_in(data: np.ndarray, gap: np.ndarray = SPACE, beginning: int | None = None) -> tuple[np.ndarray, ...]:
    """The hashes, starts and ends of all words in text that ends in a gap. `gap` tells for each byte whether
    it stands between words; only the first `beginning` bytes of a word are hashed."""
    gaps = np.flatnonzero(gap[data])
    found, start = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while start < len(data):
        stop = int(gaps[min(np.searchsorted(gaps, start + CHUNK), len(gaps) - 1)]) + 1  # after a gap
        part = data[start:stop]
        powers, inverse = _powers(1 << max(20, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE[part] * powers[: len(part)], out=sums[1:])
        edges = np.flatnonzero(np.diff(gap[part], prepend=True))
        first, last = edges[::2], edges[1::2]  # the part ends in a gap, so words are closed
        upto = np.minimum(last, first + beginning) if beginning else last
        found.append((mixed((sums[upto] - sums[first]) * inverse[first]), first + start, last + start))
        start = stop
    hashes, starts, ends = (np.concatenate(parts) for parts in zip(*found))
    return hashes, starts, ends


def word_hashes(texts: list[bytes | None], beginning: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, or of their first `beginning` bytes, and how many words each
    text has."""
    data = np.frombuffer(b"\n".join([text or b"" for text in texts]) + b"\n", np.uint8)
    hashes, starts, _ = words_in(data, beginning=beginning)
    ends = np.cumsum([len(text or b"") + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def joined(words: np.ndarray, counts: np.ndarray, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """One hash for the words at `places` after each word, (0, 1) being word pairs, as far as they
    lie in the same text; and how many each text has."""
    reach = places[-1]
    total = len(words) - reach
    value = np.zeros(max(0, total), np.uint64)
    for place in places:
        value = (value + words[place : place + len(value)]) * np.uint64(BASE + 2 * place)
    kept = np.ones(len(words), bool)
    ends = np.cumsum(counts)
    for k in range(1, reach + 1):
        at = ends - k
        kept[at[at >= np.maximum(ends - counts, 0)]] = False
    return mixed(value[kept[: len(value)]]), np.maximum(counts - reach, 0)
