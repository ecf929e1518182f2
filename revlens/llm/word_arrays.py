"""Words of a batch of texts as numpy arrays of 64-bit hashes.

A word is a run of bytes other than blanks, tabs and line breaks; A-Z count as a-z. The arrays are
computed straight from the Arrow buffers, without a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes worked on at once

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x9, 0xE)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = np.random.default_rng(2718).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (or byte strings) in a row, and the offsets where each begins and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _hash_piece(data: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data``; ``opens`` lists positions where a text begins."""
    inside = ~_WHITE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[opens] = inside[opens]
    at = np.flatnonzero(starts)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(at, np.diff(np.append(at, len(data)))) if at[0] == 0 else None
    if place is None:
        data, inside = data[at[0] :], inside[at[0] :]
        place = np.arange(len(data)) - np.repeat(at - at[0], np.diff(np.append(at - at[0], len(data))))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _FACTOR, np.uint64))
    terms = _BYTE[_LOWER[data]] * powers[place]
    terms[~inside] = 0
    return at, mix(np.add.reduceat(terms, at - at[0]))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (plus the end)."""
    data, offsets = text_bytes(texts)
    starts, hashes = [], []
    begin = 0
    while begin < len(data):
        end = min(begin + PIECE, len(data))
        while end < len(data) and not _WHITE[data[end]]:
            end += 1
        opens = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)]
        at, found = _hash_piece(data[begin:end], opens - begin)
        starts.append(at + begin)
        hashes.append(found)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position; the last ``n - 1`` positions have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * _FACTOR + hashes[k : len(hashes) - n + 1 + k]
    return mix(out)
