"""Hashes of words and word shingles, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
#: Bytes hashed at a time; longer texts are cut at white space, which changes no word.
_PIECE = 1 << 20
_POWER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_ANY_CASE = _BYTE.copy()
_BYTE_ANY_CASE[65:91] = _BYTE[97:123]


def _piece_hashes(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _POWER))
    letters = data[inside]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(codes[letters] * powers[place], firsts))


def word_hashes(text: str, any_case: bool = False) -> np.ndarray:
    """A 64-bit hash for each word, in order.  Words are separated by ASCII white space.

    ``any_case`` takes A-Z and a-z as equal.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    codes = _BYTE_ANY_CASE if any_case else _BYTE
    parts, start = [], 0
    while len(data) - start > _PIECE:
        gaps = np.flatnonzero(_SPACE[data[start + _PIECE :]])
        end = start + _PIECE + int(gaps[0]) if len(gaps) else len(data)
        parts.append(_piece_hashes(data[start:end], codes))
        start = end
    parts.append(_piece_hashes(data[start:], codes))
    return np.concatenate(parts)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS, any_case: bool = False) -> np.ndarray:
    """A hash for each run of ``words`` words; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(text, any_case)
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * _POWER + hashes[k : len(hashes) - size + 1 + k]
    return mix(total)
