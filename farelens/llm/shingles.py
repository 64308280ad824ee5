"""Word shingles of UTF-8 texts as 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < count:
        size = max(count, 1 << 16)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def pieces(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > PIECE_BYTES:
        blank = WHITE_SPACE[np.frombuffer(data, np.uint8, min(PIECE_BYTES, len(data) - start), start)]
        cut = np.flatnonzero(blank)
        stop = start + (int(cut[-1]) + 1 if len(cut) else len(blank))
        while not len(cut) and stop < len(data) and not WHITE_SPACE[data[stop]]:
            stop += 1  # a word longer than a piece stays whole
        yield data[start:stop]
        start = stop
    yield data[start:]


def word_hashes(data: bytes) -> np.ndarray:
    """A hash for each word, in order."""
    found = []
    for piece in pieces(data):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = ~WHITE_SPACE[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        up, down = powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[codes] * up[: len(codes)], out=sums[1:])
        starts, stops = edges[::2], edges[1::2]
        found.append(mixed((sums[stops] - sums[starts]) * down[starts]))
    return np.concatenate(found)


def shingle_set(text: str, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `width` words, A to Z in lower
    case. Shorter texts have one, of all their words; texts without words none."""
    words = word_hashes(text.encode().lower())
    if not len(words):
        return words
    run = min(width, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total = mixed(total * np.uint64(BASE) + words[i : len(words) - run + 1 + i])
    return np.unique(total)
