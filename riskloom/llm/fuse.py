"""Static binary fuse filters: sets of 64-bit keys in about nine bits a key.

A filter never misses a key of its set and takes about one other key in 256 for
a member. It can't be changed, which suits snapshots that never change.
"""

from __future__ import annotations

import math

import numpy as np

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("starts", "<u4")])


def _places(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places of each key, in three neighbouring segments, and its 8-bit fingerprint."""
    h = keys + np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    h ^= h >> np.uint64(33)
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of unsigned 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, math.floor(math.log(n) / math.log(3.33) + 2.25))
    slots = round(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
    starts = max(1, math.ceil(slots / segment) - 2) * segment
    for seed in range(1, 1000):
        places, prints = _places(keys, seed, segment, starts)
        order = _peel(places, starts + 2 * segment)
        if order is not None:
            break
    else:
        raise RuntimeError("no seed gives a filter")
    table = np.zeros(starts + 2 * segment, np.uint8)
    for found, at in reversed(order):
        a, b, c = places[:, found]
        table[at] = prints[found] ^ table[a] ^ table[b] ^ table[c]
    return np.array([(seed, segment, starts)], _HEADER).tobytes() + table.tobytes()


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that have a place to themselves once earlier rounds are gone, with that place; None if some never have."""
    n = places.shape[1]
    count, mixed = np.bincount(places.ravel(), minlength=size), np.zeros(size, np.int64)
    np.bitwise_xor.at(mixed, places.ravel(), np.tile(np.arange(n), 3))  # where one key is left, its number
    rounds, left, at = [], n, np.flatnonzero(count == 1)
    while len(at):
        found, first = np.unique(mixed[at], return_index=True)
        rounds.append((found, at[first]))
        left -= len(found)
        touched = places[:, found].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(mixed, touched, np.tile(found, 3))
        at = np.unique(touched[count[touched] == 1])
    return None if left else rounds


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may belong to the filter's set."""
    seed, segment, starts = np.frombuffer(filter_bytes, _HEADER, 1)[0].item()
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.itemsize)
    (a, b, c), prints = _places(keys.astype(np.uint64), seed, segment, starts)
    return prints == table[a] ^ table[b] ^ table[c]
