"""Word shingles and SuperMinHash signatures, over many documents at once."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

CHUNK = 16_384
"""Shingles whose permutation ranks are held at once."""
EMPTY = np.iinfo(np.uint64).max


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words, A-Z in lower case.

    Words are separated by ASCII white space. A shorter text is one shingle; a
    text without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    joined = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(joined)


def content_key(hashes: np.ndarray) -> bytes:
    """128 bits that stand for a whole set of shingles."""
    return xxh3_128_digest(hashes.tobytes())


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """SuperMinHash signature of each set, one row each.

    Every shingle deals out the ranks 0, 1, 2 ... over the places of the
    signature in an order of its own; a place keeps the smallest rank it is
    given, with a random fraction to break ties. As a shingle gives each place
    another rank, places are correlated in a way that lowers the variance. A
    rank is only dealt while some place of the document holds a larger one,
    so long documents need one or two ranks a shingle.
    """
    out = np.full((len(sets), length), EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if len(owner) else np.zeros(0, np.uint64)
    for start in range(0, len(owner), CHUNK):
        doc, x = owner[start : start + CHUNK], elements[start : start + CHUNK]
        order = np.tile(np.arange(length, dtype=np.uint16), (len(x), 1))
        lanes = np.arange(len(x))
        for rank in range(length):
            first, last = doc[0], doc[-1]
            wanting = out[first : last + 1].max(axis=1) >= np.uint64(rank << 32)
            keep = wanting[doc - first]
            if not keep.all():
                doc, x, lanes = doc[keep], x[keep], lanes[keep]
                if not len(doc):
                    break
            drawn = _mixed(x + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
            low = drawn & np.uint64(0xFFFFFFFF)
            at = rank + ((low * np.uint64(length - rank)) >> np.uint64(32)).astype(np.int64)
            place = order[lanes, at]
            order[lanes, at] = order[lanes, rank]
            np.minimum.at(out.reshape(-1), doc * length + place, np.uint64(rank << 32) | (drawn >> np.uint64(32)))
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of a signature; equal bands of equal number hash alike."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signature), 1))
    for i in range(parts.shape[2]):
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.astype(np.int64)
