"""Word and shingle hashes of whole texts, computed on arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at a time; bounds the memory a very long text takes.
BLOCK_BYTES = 1 << 20
_TABLE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(256, _BASE))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """The values spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _blocks(space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that don't cut a word."""
    start, n = 0, len(space)
    while start < n:
        end = min(n, start + BLOCK_BYTES)
        while end < n and not space[end]:
            gap = space[end : end + BLOCK_BYTES].argmax()
            end = min(n, end + (int(gap) or BLOCK_BYTES))
        yield start, end
        start = end


def words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per white-space separated word its hash, first byte and the byte after it."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    space = _SPACE[data]
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a, b in _blocks(space):
        # A block starts with white space and ends before some, or with the text.
        edges = np.flatnonzero(space[a : b - 1] != space[a + 1 : b]) + 1
        if len(edges) % 2:
            edges = np.append(edges, b - a)
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        places = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
        longest = int(lengths.max())
        powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _BASE))
        letters = _TABLE[data[a:b][~space[a:b]]] * powers[places]
        found.append((mixed(np.add.reduceat(letters, first)), starts + (a - 1), ends + (a - 1)))
    if len(found) == 2:
        return found[1]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of each run of ``size`` words; of all words where there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : len(hashes) - size + 1 + k]
    return mixed(total)


def windowed(x: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of each run of ``size`` values, by runs of doubling length."""
    width = 1
    while width < size:
        step = min(width, size - width)
        x = best(x[:-step], x[step:])
        width += step
    return x
