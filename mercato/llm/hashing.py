"""Vectorised 64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power(sign: str, n: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse modulo 2**64."""
    if len(_powers.get(sign, ())) < n:
        base = _BASE if sign == "+" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, CHUNK), base, np.uint64)
        steps[0] = 1
        with np.errstate(over="ignore"):
            _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def word_hashes(texts: list[str], breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, A-Z taken as a-z, and each text's word count.

    `breaks` tells of each byte (of the lower-case text) whether it separates words; by default white space does.
    """
    hashes, counts, part, size = [], [], [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if part and size + len(raw) > CHUNK:
            _hash_part(part, hashes, counts, breaks)
            part, size = [], 0
        part.append(raw)
        size += len(raw) + 1
    if part:
        _hash_part(part, hashes, counts, breaks)
    return np.concatenate(hashes or [np.empty(0, _U)]), np.concatenate(counts or [np.empty(0, np.int64)])


def _hash_part(part: list[bytes], hashes: list, counts: list, breaks: np.ndarray) -> None:
    data = _LOWER[np.frombuffer(b" ".join(part) + b" ", np.uint8)]
    blank = breaks[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        sums = np.concatenate(([_U(0)], np.cumsum(_BYTES[data] * _power("+", len(data)), dtype=np.uint64)))
        hashes.append(mix((sums[ends] - sums[starts]) * _power("-", len(data))[starts]))
    borders = np.cumsum([len(x) + 1 for x in part])
    counts.append(np.diff(np.searchsorted(starts, borders), prepend=0))


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` neighbouring words; none if there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, _U)
    out = np.zeros(n, _U)
    with np.errstate(over="ignore"):
        for k in range(width):
            out = mix(out * _U(3) + words[k : k + n])
    return out
