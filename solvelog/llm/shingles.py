"""Sets of word shingles, and keys that any two similar sets share.

A set is the sorted array of its shingles' 64-bit hashes. Hashes are dealt into groups by size, so a
group is a slice of the array. If two sets differ in fewer shingles than there are groups, at least
one group is the same in both: its content, hashed, is a key. Sets of much different size can't be
similar, so keys are made per class of size. A group holds about five shingles; unlike a single
shingle it is seldom shared by texts that merely quote the same passage.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from solvelog.llm.words import joined, mixed, word_hashes

#: Sets up to this size have too few groups; their keys are their shingles instead.
SMALL = 32
GROWTH = 1.25
ALL = 1 << 64


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """The distinct shingles of `words` words of each text. A shorter text is one shingle as a whole;
    one without words has none."""
    hashes, counts = word_hashes(texts)
    shingles, numbers = joined(hashes, counts, tuple(range(words)))
    sets = [np.unique(part) for part in np.split(shingles, np.cumsum(numbers)[:-1])]
    ends = np.cumsum(counts)
    for k in np.flatnonzero((counts > 0) & (counts < words)):
        whole = np.array([counts[k]], np.uint64)
        for at in range(ends[k] - counts[k], ends[k]):
            whole = mixed(whole + hashes[at])
        sets[k] = whole
    return sets


def least_overlap(size: int, similar: tuple[int, int]) -> int:
    """Shingles that a set of this size must share with any similar one."""
    return -(-size * similar[0] // similar[1])


@lru_cache(maxsize=None)
def size_limit(k: int) -> int:
    """The largest size in class k; class 0 is SMALL."""
    return SMALL if k == 0 else max(size_limit(k - 1) + 1, int(size_limit(k - 1) * GROWTH))


def size_class(size: int) -> int:
    k = 0
    while size > size_limit(k):
        k += 1
    return k


@lru_cache(maxsize=None)
def groups_of(k: int, similar: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, int]:
    """For pairs whose smaller set is in class k: where groups begin, a number for each group, and how
    many groups may be empty before empty ones count as well.

    With `spare` more groups than needed, similar sets have more than `spare` groups in common. So one
    of these has content, unless both sets have more than `spare` empty groups, which is rare."""
    differ = size_limit(k) * (similar[1] - similar[0]) // similar[0]
    empty = (differ + 1) * math.exp(-size_limit(k - 1) / (differ + 1) * 0.95)
    spare = math.ceil(empty + 4 * math.sqrt(empty))
    count = differ + 1 + spare
    begins = np.array([g * ALL // count for g in range(count)], np.uint64)
    return begins, mixed(np.arange(count).astype(np.uint64) + np.uint64(k << 40)), spare


def keys_in_parts(shingles: np.ndarray, similar: tuple[int, int]) -> list[tuple[np.ndarray, int]]:
    """Keys of a set in parts, each with how many of its keys may be left out.

    Similar sets have more keys of a part in common than either may leave out. So if every set leaves out
    those that come last in one order of all keys, similar sets still share the first of their common ones."""
    size = len(shingles)
    if not size:
        return []
    least = least_overlap(size, similar)
    parts = [(shingles, least - 1)] if least <= SMALL else []
    if size > SMALL:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
        for k in range(max(1, size_class(least)), size_class(size) + 1):
            begins, numbers, spare = groups_of(k, similar)
            at = np.append(np.searchsorted(shingles, begins), size)
            found = mixed(np.diff(sums[at]) + numbers)
            full = at[1:] > at[:-1]
            empty = len(full) - np.count_nonzero(full)
            parts.append((found[full], spare - empty) if empty <= spare else (found, 0))
    return parts


def set_keys(shingles: np.ndarray, similar: tuple[int, int]) -> np.ndarray:
    """Keys of a set. Any two sets that are similar share at least one."""
    return np.concatenate([shingles[:0], *(keys for keys, _ in keys_in_parts(shingles, similar))])
