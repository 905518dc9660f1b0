"""CRC-32 of every run of words in a text, from running checksums of its prefixes.

A text is read once, with one space between words, and the checksum of each
prefix that ends at a word is kept.  CRC-32 is linear over bits: the checksum of
a prefix, moved on by the length of what follows and combined with the longer
prefix's checksum, leaves the checksum of what follows alone.  Any run of words
therefore costs one move, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np

#: Bytes of text read at a time; bounds the memory that a very long text takes.
BLOCK_BYTES = 1 << 20
#: Bytes that belong to words, A-Z as a-z; all others as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Moves are taken in digits of this base, one table for each digit.
BASE = 64


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The checksums after the move that ``table`` (4, 256) holds for each value of each byte."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _moves(step: np.ndarray) -> np.ndarray:
    """Tables (BASE, 4, 256) that apply the move ``step`` no times, once, twice and so on."""
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(BASE - 1):
        tables.append(_shifted(tables[-1], step))
    return np.array(tables)


#: The move by one byte: what a checksum adds to that of the byte after it.
ONE_BYTE = np.array([[crc32(b"\0", v << (8 * k)) ^ crc32(b"\0") for v in range(256)] for k in range(4)], np.uint32)


class Runs:
    """Checksums of the runs of one to ``longest`` words."""

    def __init__(self, longest: int):
        self.longest = longest
        self.digits = [_moves(ONE_BYTE)]

    def moved(self, crc: np.ndarray, by: np.ndarray) -> np.ndarray:
        """The checksums moved on by so many bytes each."""
        out, digit = crc.copy(), 0
        at = np.arange(len(by))
        while len(at):
            if digit == len(self.digits):
                last = self.digits[-1]
                self.digits.append(_moves(_shifted(last[-1], last[1])))
            table, c = self.digits[digit].ravel(), out[at]
            k = by % BASE * 1024
            c = table[k + (c & 255)] ^ table[k + 256 + (c >> 8 & 255)] ^ table[k + 512 + (c >> 16 & 255)] ^ table[k + 768 + (c >> 24)]
            out[at] = c
            by, digit = by // BASE, digit + 1
            at, by = at[by > 0], by[by > 0]
        return out

    def of(self, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per block of the texts: each word's text, each run's text (both by number) and each run's checksum.

        The words of all texts form one stream with a space before each word; runs that would reach from
        one text into the next are left out.
        """
        crc, at = 0, 0
        # Text, first byte and checksum before it, of earlier words that a block's runs can begin with.
        texts_of, places, starts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        for words, numbers in _blocks(texts):
            prefixes = accumulate(words, lambda c, w: crc32(w, crc32(b" ", c)), initial=crc)
            ends = np.fromiter(prefixes, np.uint32, len(words) + 1)
            stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) + at
            before = len(starts)
            texts_of = np.append(texts_of, numbers)
            places = np.append(places, np.append(at, stops[:-1]) + 1)
            spaced = ONE_BYTE[0][ends[:-1] & 255] ^ (ends[:-1] >> 8) ^ np.uint32(crc32(b" "))
            starts = np.append(starts, spaced)
            crc, at = int(ends[-1]), int(stops[-1])
            whose, found = [], []
            for size in range(1, self.longest + 1):
                last = np.arange(max(before, size - 1), len(starts))
                first = last - (size - 1)
                one = texts_of[first] == texts_of[last]
                last, first = last[one], first[one]
                whose.append(texts_of[last])
                found.append(ends[last - before + 1] ^ self.moved(starts[first], stops[last - before] - places[first]))
            yield numbers, np.concatenate(whose), np.concatenate(found)
            keep = max(0, len(starts) - self.longest + 1)
            texts_of, places, starts = texts_of[keep:], places[keep:], starts[keep:]


def _blocks(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and the numbers of their texts, about ``BLOCK_BYTES`` at a time."""
    words, counts, size = [], {}, 0
    for number, text in enumerate(texts):
        text, end = text.translate(LETTERS), 0
        while end < len(text):
            start, end = end, text.find(b" ", end + BLOCK_BYTES)
            end = len(text) if end < 0 else end
            found = text[start:end].split()
            words += found
            counts[number] = counts.get(number, 0) + len(found)
            size += end - start
            if size >= BLOCK_BYTES and words:
                yield words, np.repeat(list(counts), list(counts.values()))
                words, counts, size = [], {}, 0
    if words:
        yield words, np.repeat(list(counts), list(counts.values()))
