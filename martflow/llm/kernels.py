"""Vectorised text hashing shared by the operators, for use inside Spark tasks.

Texts are handled in slices of about 260,000 code points, so the arrays
stay small however many or however long the texts of a batch are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

SLICE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = re.compile(r"\s")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def packed(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about SLICE code points together."""
    first = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t) > SLICE:
            yield first, i
            first, held = i, 0
        held += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjoining runs begins, and where the last one ends."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... inside each of some adjoining runs of the given lengths."""
    return np.arange(int(counts.sum())) - np.repeat(offsets(counts)[:-1], counts)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``width`` values from each position on; positions near the end count as followed by zeros.

    Windows are doubled: two neighbours of one width make one of twice the width.
    """
    part = mix(values.astype(np.uint64) + _BASE)
    total, done, size, power = np.zeros(len(part), np.uint64), 0, 1, _BASE
    while True:
        if width & size:
            if done < len(part):
                total[: len(part) - done] += part[done:] * np.uint64(pow(int(_BASE), done, 1 << 64))
            done += size
        size *= 2
        if size > width:
            return mix(total)
        grown = part.copy()
        grown[: max(0, len(part) - size // 2)] += part[size // 2:] * power
        part, power = grown, np.uint64(int(power) ** 2 % (1 << 64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, so that a word hashes alike wherever it stands."""
    ups, downs = np.full(n, _BASE, np.uint64), np.full(n, pow(int(_BASE), -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def is_not_space(codes: np.ndarray) -> np.ndarray:
    """Everything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return (codes != 32) & ((codes < 9) | (codes > 13))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def is_letter(codes: np.ndarray) -> np.ndarray:
    return _letters()[codes]


def _pieces(texts: list[str]) -> Iterator[tuple[int, str]]:
    """The texts, long ones cut at white space."""
    for i, t in enumerate(texts):
        at = 0
        while len(t) - at > SLICE and (m := _SPACE.search(t, at + SLICE)):
            yield i, t[at:m.start()]
            at = m.start()
        yield i, t[at:] if at else t


def word_hashes(texts: list[str], inside: Callable[[np.ndarray], np.ndarray] = is_not_space) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and where each text's words begin and end.

    A word is a longest run of code points for which ``inside`` holds.
    """
    owners, parts = zip(*_pieces(texts)) if texts else ((), ())
    owners, parts = np.array(owners, np.int64), list(parts)
    counts, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)]
    for a, b in packed(parts):
        codes = code_points("\n".join(parts[a:b]) + "\n")
        room = max(SLICE * 2, 1 << len(codes).bit_length())
        ups, downs = _powers(room)
        edge = np.diff(inside(codes).astype(np.int8), prepend=np.int8(0))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes + _BASE) * ups[: len(codes)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * downs[starts]))
        limits = offsets(np.fromiter(map(len, parts[a:b]), np.int64, b - a) + 1)
        np.add.at(counts, owners[a:b], np.diff(np.searchsorted(starts, limits)))
    return np.concatenate(found), offsets(counts)


def shingle_hashes(words: np.ndarray, limits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``width`` successive words; a text of fewer words has one shingle of all its words."""
    counts = np.diff(limits)
    made = np.where(counts > 0, np.maximum(1, counts - width + 1), 0)
    at = within(made) + np.repeat(limits[:-1], made)
    last = np.repeat(limits[1:], made)
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        spot = at + j
        here = np.where(spot < last, words[np.minimum(spot, max(0, len(words) - 1))], np.uint64(0)) if len(at) else total
        total = (total + here) * _BASE
    return mix(total), offsets(made)
