"""Packing of tokenised documents into sequences of fixed length.

The lengths of all pieces form a histogram, which is small whatever the number
of documents.  Patterns of one to three lengths that fill a sequence exactly
are fitted to it by non-negative least squares; how often each pattern is used
is rounded, and what remains is packed best fit first, longest pieces
first.  Pieces are then dealt to the places of their length in parallel.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabulary.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Parts in which equal lengths are numbered, so that a very common length is no single task's work:
#: one for so many pieces, within these bounds.
PIECES_IN_PART = 1 << 20
LEAST_PARTS, MOST_PARTS = 64, 512
#: Steps of the least-squares fit.
STEPS = 600


def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file: a base64 token and its id on each line.

    Its special tokens are those that the tokenizer file beside it adds to the vocabulary.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def pieces(docs: DataFrame, ranks_file: str, length: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's tokens with ``end_id`` after them.

    A longer document is cut into pieces of ``length``, the first one shorter.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks_file)
        for b in batches:
            out = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                ids = np.array([*tokens.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for k, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    out.append((doc_id, k, x, y - x, zlib.crc32(ids[x:y])))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)

    rows_type = "doc_id long, piece long, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(rows, rows_type)


def patterns(lengths: np.ndarray, full: int) -> np.ndarray:
    """All ways to fill a sequence with one to three of the lengths, zeros for no piece."""
    have = np.zeros(full + 1, bool)
    have[lengths] = True
    a, b = np.meshgrid(lengths, np.append(lengths, 0), indexing="ij")
    c = full - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], axis=1)[have[c] | (c == 0)]


def fitted(counts: np.ndarray, ways: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each pattern so that they use up ``counts``: non-negative least squares.

    Multiplicative updates keep the values non-negative and lower the error in each step.
    """
    size = len(counts)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(ways[:, k], x, size) for k in range(3))
        total[0] = 0
        return total

    wanted = counts.astype(float)
    wanted[0] = 0
    share = wanted / np.maximum(1, used(np.ones(len(ways))))
    x = share[ways].max(axis=1) / 3
    pull = wanted[ways].sum(axis=1)
    for _ in range(steps):
        x *= pull / np.maximum(1e-9, used(x)[ways].sum(axis=1))
    return x


def plan(counts: np.ndarray, full: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (lengths, zero-padded) and how often each is used; they use up ``counts`` exactly."""
    left = counts.astype(np.int64).copy()
    bins, times = [], []

    def use(pattern: list[int], n: int) -> None:
        bins.append(pattern)
        times.append(n)
        for size in pattern:
            left[size] -= n

    if left[full]:
        use([full], int(left[full]))
    lengths = np.flatnonzero(left)
    if len(lengths):
        ways = patterns(lengths, full)
        x = fitted(left, ways) if len(ways) else np.zeros(0)
        for k in np.argsort(-x, kind="stable"):
            way = [int(size) for size in ways[k] if size]
            most = min(left[size] // way.count(size) for size in way)
            if n := min(int(x[k] + 0.5), int(most)):
                use(way, n)
    # The rest goes longest first into the fullest sequence with room for it.
    # Sequences with the same pieces are handled together.
    room: dict[int, list[tuple[list[int], int]]] = {}
    for size in range(full, 0, -1):
        n = int(left[size])
        while n:
            space = next((r for r in range(size, full) if room.get(r)), full)
            pattern, have = room[space].pop() if space < full else ([], -(-n // (full // size)))
            fit = space // size if space == full else 1
            take = min(have, max(1, n // fit))
            if have > take and space < full:
                room[space].append((pattern, have - take))
            fit = min(fit, n // take)
            room.setdefault(space - fit * size, []).append((pattern + [size] * fit, take))
            n -= fit * take
    for held in room.values():
        for pattern, n in held:
            bins.append(pattern)
            times.append(n)
    widest = max(map(len, bins), default=1)
    return np.array([b + [0] * (widest - len(b)) for b in bins], np.int64).reshape(-1, widest), np.array(times, np.int64)


def places(ways: np.ndarray, times: np.ndarray, full: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: from which number on its pieces go to which first sequence, at which offset."""
    first = np.cumsum(times) - times
    offsets = np.cumsum(ways, axis=1) - ways
    way, column = np.nonzero(ways)
    sizes = ways[way, column]
    out = {}
    for size in np.unique(sizes):
        at = sizes == size
        n = times[way[at]]
        out[int(size)] = (np.cumsum(n) - n, first[way[at]], offsets[way[at], column[at]])
    return out


def packed(docs: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is the end token alone.  Every document is packed
    whole; only one longer than a sequence is cut.  An empty table gives an
    empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = pieces(docs, ranks_file, length, end_id)
    found = found.checkpoint()
    # A full piece is a sequence of its own, told apart by a negative number.
    full = found.filter(F.col("length") == length)
    full = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    found = found.filter(F.col("length") < length)
    salts = max(LEAST_PARTS, min(MOST_PARTS, found.count() // PIECES_IN_PART))
    found = found.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    # At most one row per length and salt.
    held = found.groupBy("length", "salt").count().orderBy("length", "salt").collect()
    counts, before = np.zeros(length + 1, np.int64), {}
    for size, salt, n in held:
        before[size, salt] = int(counts[size])
        counts[size] += n
    target = places(*plan(counts, length), length)
    by_salt = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    numbered = found.withColumn("number", F.row_number().over(by_salt) - 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, salts, numbers = (b.column(k).to_numpy() for k in (3, 5, 6))
            sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                number = numbers[at] + np.array([before[int(size), int(s)] for s in salts[at]])
                starts, first, offsets = target[int(size)]
                k = np.searchsorted(starts, number, "right") - 1
                sequence[at], offset[at] = first[k] + number - starts[k], offsets[k]
            arrays = [*b.columns[:5], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(arrays, [*b.schema.names[:5], "sequence_id", "offset"])

    rows_type = "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    rest = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "salt", F.col("number").cast("long"))
    return rest.mapInArrow(rows, rows_type).union(full)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
