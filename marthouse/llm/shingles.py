"""Hashed word shingles and MinHash signatures of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Bytes of text hashed at a time.
PIECE_BYTES = 1 << 21
_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: bytes) -> Iterator[bytes]:
    """Long texts in pieces that end between words."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        end = at + PIECE_BYTES
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        yield data[at:end]
        at = end
    yield data[at:] if at else data


def _hashes(data: np.ndarray, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word, or of its first ``prefix`` bytes, in some text."""
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    first = np.zeros(len(data), np.int64)
    first[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(first)  # of each byte in its word
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _BASE, np.uint64))
    values = np.where(inside[1:-1] & (place < (prefix or len(data))), _BYTES[data] * powers[np.minimum(place, len(powers) - 1)], np.uint64(0))
    return mixed(np.add.reduceat(values, starts)), starts


def word_hashes(texts: list[str], prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (of their first ``prefix`` bytes), text by text, and the number of words of each text."""
    found, counts, held, size = [], np.zeros(len(texts), np.int64), [], 0

    def flush():
        nonlocal held, size
        if held:
            words, starts = _hashes(np.frombuffer(b" ".join(p for _, p in held) + b" ", np.uint8), prefix)
            found.append(words)
            ends = np.cumsum([len(p) + 1 for _, p in held])
            np.add.at(counts, [i for i, _ in held], np.diff(np.searchsorted(starts, np.concatenate(([0], ends)))))
        held, size = [], 0

    for i, text in enumerate(texts):
        for piece in _pieces(text.encode()):
            held.append((i, piece))
            size += len(piece)
            if size >= PIECE_BYTES:
                flush()
    flush()
    return np.concatenate(found) if found else np.zeros(0, np.uint64), counts


def shingle_sets(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit shingle hashes, sorted within each text, and the end of each text's part.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    number = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), number)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    first, last = (ends - counts)[owner] + within, ends[owner]
    total = np.zeros(len(owner), np.uint64)
    for k in range(words):
        at = first + k
        here = hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else total
        total = total * np.uint64(_BASE) + np.where(at < last, here, np.uint64(0))
    keys = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (mixed(total) >> np.uint64(32)))
    return keys.astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts)), side="right")


def min_hashes(values: np.ndarray, starts: np.ndarray, functions: int) -> np.ndarray:
    """Row per hash function, column per set: the least hash of the set's values. Sets must not be empty."""
    random = np.random.Generator(np.random.PCG64(11))
    factors = random.integers(0, 1 << 31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = random.integers(0, 1 << 32, functions, dtype=np.uint32)
    return np.stack([np.minimum.reduceat((values ^ m) * f, starts) for f, m in zip(factors, masks, strict=True)])
