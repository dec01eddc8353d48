"""Word shingles of whole texts as sorted sets of 64-bit hashes, and the keys under which near-equal sets meet."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

SHELL = 1.25


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct shingles of `words` words with A-Z lower-cased; fewer words are one shingle, none give an empty set."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    keys = np.full(len(found) - size + 1, np.uint64(len(found) if len(found) < words else 0))
    for k in range(size):
        keys = mixed(keys + hashes[k:k + len(keys)])
    return np.unique(keys)


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared, len(both) - shared


@lru_cache(maxsize=None)
def shell_parts(shell: int, percent: int) -> tuple[int, int]:
    """Parts into which the shingles of a shell's sets are dealt, and how many of them a set may leave empty.

    Two near sets of the shell differ in fewer parts than there are besides the spare ones.
    """
    largest = SHELL ** (shell + 1)
    needed = int(2 * largest * (100 - percent) / (100 + percent)) + 1
    spare = 2
    while spare < 2 + 2 * (needed + spare) * np.exp(-largest / SHELL / (needed + spare)) and spare < needed:
        spare += 1
    return needed + spare, spare


def meeting_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set such that any two different sets with a Jaccard similarity of percent or more share one.

    The distance from the set of all shingles orders sets by size, in shells. By the triangle inequality a near set lies in the
    same shell or, for sets close to its edge, in the next; those are replicated there. Within
    a shell shingles are dealt into more parts than near sets can differ in, so they agree on a whole part. Parts without
    shingles say nothing: spare parts make up for them, and a set with more empty ones gets a key for that.
    """
    size = len(shingles)
    if not size or size * 100 < percent * (size + 1):
        return np.empty(0, np.uint64)
    shell = int(np.log(size) / np.log(SHELL))
    keys = []
    for own in (shell, shell + 1) if 100 * size >= percent * SHELL ** (shell + 1) else (shell,):
        parts, spare = shell_parts(own, percent)
        part = (shingles >> np.uint64(20)) % np.uint64(parts)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mixed(shingles + np.uint64(own)))
        full = np.bincount(part.astype(np.int64), minlength=parts) > 0
        keys.append(mixed(sums[full] + np.flatnonzero(full).astype(np.uint64)))
        if len(full) - full.sum() > spare:
            keys.append(mixed(np.array([own], np.uint64)))
    return np.concatenate(keys)
