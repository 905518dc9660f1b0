"""Encoding with a merge-type SentencePiece vocabulary, and decoding.

All adjacent pairs of symbols that form a piece wait in an agenda ordered by the
piece's score, equal scores from left to right; the best pair is merged and its
new neighbours join the agenda, until no pair forms a piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

#: Mark that stands for a space in pieces.
SPACE = "▁"
#: What texts are merged by: a word with the spaces before it, or the spaces at the end.
STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Longest stretch that is merged beside others.
SHORT = 64
#: Stretches whose ids are remembered; characters encoded at a time.
REMEMBERED, BLOCK_CHARS = 1 << 18, 1 << 20
#: Stands in an agenda for a pair that forms no piece.
NEVER = 1 << 60


class Merger:
    """Encodes texts by merging pairs of symbols in the order of their scores.

    No piece may go on after a word with a space, so that texts can be merged
    stretch by stretch; all short stretches of some texts are merged side by side.
    """

    def __init__(self, library: SentencePieceProcessor):
        numbers = range(library.get_piece_size())
        plain = [k for k in numbers if not (library.is_control(k) or library.is_unknown(k) or library.is_byte(k))]
        self.library, self.known = library, {}
        self.ids = {library.id_to_piece(k): k for k in plain}
        if library.normalize("a") != SPACE + "a" or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the vocabulary must put a space before each text and none inside a piece's word")
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        order = {score: k for k, score in enumerate(sorted({library.get_score(k) for k in plain}, reverse=True))}
        #: Place of each piece in the order of merging; equal scores share one.
        self.turns = {library.id_to_piece(k): order[library.get_score(k)] for k in plain}
        self._tabulate()

    def _tabulate(self) -> None:
        """The symbols and their pairs as arrays.  Symbol 0 is any character that no piece has."""
        symbols = ["", *self.ids, *sorted({c for piece in self.ids for c in piece} - self.ids.keys())]
        numbers = {symbol: k for k, symbol in enumerate(symbols)}
        self.piece_ids = np.array([self.ids.get(symbol, -1) for symbol in symbols])
        self.of_character = np.zeros(0x110000, np.int64)
        for symbol, k in numbers.items():
            if len(symbol) == 1:
                self.of_character[ord(symbol)] = k
        self.size, pairs = len(symbols), []
        for piece, turn in self.turns.items():
            cuts = [(numbers.get(piece[:k]), numbers.get(piece[k:])) for k in range(1, len(piece))]
            pairs += [(a * self.size + b, turn, numbers[piece]) for a, b in cuts if a and b]
        self.pairs, self.pair_turns, self.pair_symbols = np.array([*sorted(pairs), (1 << 62, 0, 0)]).T.copy()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, between those that begin and end it, 4 bytes each, lowest byte first."""
        stretches = [STRETCH.findall(self.library.normalize(text)) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set(chain.from_iterable(stretches)).difference(self.known)
        short = [s for s in new if len(s) <= SHORT]
        found = dict(zip(short, self._side_by_side(short), strict=True)) | {s: self.merged(s) for s in new if len(s) > SHORT}
        # The library puts a space before each text, which a stretch has already; a space alone merges nothing.
        checked = [s for s in found if s != SPACE]
        for s, ids in zip(checked, self.library.encode([s[1:] for s in checked]), strict=True):
            if found[s] != ids:
                raise ValueError(f"{s!r} has the ids {found[s]} here, but {ids} in the sentencepiece library")
        # Bytes are joined faster than lists, and Python's garbage collector passes over them.
        self.known |= {s: pack(f"<{len(ids)}I", *ids) for s, ids in found.items()}
        begin, end = pack("<I", self.library.bos_id()), pack("<I", self.library.eos_id())
        return [b"".join([begin, *map(self.known.__getitem__, found), end]) for found in stretches]

    def _spelt(self, symbols: Iterable[str]) -> list[int]:
        """The ids of symbols; a character that is no piece is spelt in bytes."""
        return [k for s in symbols for k in ([self.ids[s]] if s in self.ids else self.bytes[list(s.encode())].tolist())]

    def merged(self, text: str) -> list[int]:
        """The ids of one stretch, by an agenda of its own."""
        turns, symbols = self.turns, list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        agenda = [(turns[a + b], k, a + b) for k, (a, b) in enumerate(zip(text, text[1:], strict=False)) if a + b in turns]
        heapify(agenda)
        while agenda:
            _, k, pair = heappop(agenda)
            right = after[k]
            # An earlier merge may have taken either symbol.
            if not symbols[k] or right == len(text) or symbols[k] + symbols[right] != pair:
                continue
            symbols[k], symbols[right], after[k] = pair, "", after[right]
            if after[k] < len(text):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < len(text):
                    pair = symbols[left] + symbols[after[left]]
                    if pair in turns:
                        heappush(agenda, (turns[pair], left, pair))
        return self._spelt(filter(None, symbols))

    def _side_by_side(self, stretches: list[str]) -> list[list[int]]:
        """The ids of short stretches.  In each step every stretch merges the first pair of its agenda."""
        if not stretches:
            return []
        text = "".join(stretches)
        symbols = self.of_character[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
        starts, n = np.cumsum(lengths) - lengths, len(symbols)
        offsets = np.arange(n) - np.repeat(starts, lengths)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[starts + lengths - 1], before[starts] = n, n
        # One more place, without a symbol, stands beyond both ends of every stretch.
        symbols, after, before = np.append(symbols, 0), np.append(after, n), np.append(before, n)
        agenda, joined = np.full(n + 1, NEVER), np.zeros(n + 1, np.int64)

        def enter(left: np.ndarray) -> None:
            key = symbols[left] * self.size + symbols[after[left]]
            at = np.searchsorted(self.pairs, key)
            fits = self.pairs[at] == key
            agenda[left] = np.where(fits, self.pair_turns[at] * SHORT + offsets[np.minimum(left, n - 1)], NEVER)
            joined[left] = self.pair_symbols[at]

        enter(np.arange(n))
        while True:
            first = np.minimum.reduceat(agenda[:n], starts)
            going = first < NEVER
            if not going.any():
                break
            left = starts[going] + first[going] % SHORT
            right = after[left]
            symbols[left], symbols[right], agenda[right] = joined[left], -1, NEVER
            after[left] = after[right]
            before[after[left]] = left
            enter(left)
            enter(before[left])
        places = np.flatnonzero(symbols[:n] >= 0)
        ids = self.piece_ids[symbols[places]]
        # What is no piece is still the one character that stood there; it is spelt in bytes.
        odd = ids < 0
        spelt = [text[k].encode() for k in places[odd].tolist()]
        widths = np.ones(len(ids), np.int64)
        widths[odd] = [len(letter) for letter in spelt]
        flat = np.repeat(ids, widths)
        flat[np.repeat(odd, widths)] = self.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
        flat, ends = flat.tolist(), np.add.reduceat(widths, np.searchsorted(places, starts)).cumsum().tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def encoded(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``doc_id, ids``: each text's ids with those of its begin and end, 4 bytes each, lowest byte first.

    The vocabulary must be of the merge type, with a piece for each byte.  Every
    new word of a batch is also encoded by the sentencepiece library; other ids
    there are an error.  A null or empty text has the ids of begin and end alone;
    other columns are ignored, and an empty table gives an empty result.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger(SentencePieceProcessor(model_file=model_file))
        for b in batches:
            ids, texts, size = [], [], 0
            for k, value in enumerate(b.column(1), 1):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS or k == b.num_rows:
                    ids += merger.encode(texts)
                    texts, size = [], 0
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(rows, "doc_id long, ids binary")


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens`` with the column ``decoded``, the text that its ``ids`` stand for.

    Begin and end stand for no text, nor does an empty or null value.
    """
    names = [*tokens.columns, "decoded"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_file=model_file)
        for b in batches:
            texts = [library.decode(np.frombuffer(v.as_py() or b"", "<u4").tolist()) or "" for v in b.column("ids")]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names)

    return tokens.mapInArrow(rows, StructType([*tokens.schema, StructField("decoded", StringType())]))


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
