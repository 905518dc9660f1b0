"""Chat turns as token ids with a loss mask.

A turn is assembled from token segments: role and text are encoded on their own
and three reserved ids, which no text can produce, are spliced in between.  In
the formatted text the reserved ids read ``<turn>``, ``<text>`` and ``</turn>``;
where a role or text holds one of these strings itself, a backslash breaks it
up, and backslashes are doubled, so the original can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.packing import encoding

#: What marks the start of a turn, the end of its role and the end of its text.
CONTROLS = ("<turn>", "<text>", "</turn>")
_CONTROL = re.compile(r"<(?=turn>|text>|/turn>)")
TURN_TYPE = "conv_id long, turn long, ids array<int>, loss array<boolean>"


def escaped(text: str) -> str:
    """The text without control strings in it."""
    return _CONTROL.sub(r"<\\", text.replace("\\", "\\\\"))


def restored(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(\\?)", r"\1", text)


def formatted_turns(turns: DataFrame, ranks_file: str, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per turn with its token ids and loss mask, columns as in ``TURN_TYPE``.

    The ids of a conversation are those of its rows by ``turn``; rows are kept
    apart so that a conversation can have any length.  The mask is true for the
    text of the trained roles alone.  A null role or text is empty.  Rows of a
    conversation with the same turn number are all kept.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks_file)
        start, middle, end = range(tokens.n_vocab, tokens.n_vocab + 3)
        for b in batches:
            ids, loss = [], []
            for role, text in zip(b.column(2), b.column(3), strict=True):
                name = role.as_py() or ""
                head = [start, *tokens.encode_ordinary(escaped(name)), middle]
                body = tokens.encode_ordinary(escaped(text.as_py() or ""))
                # The mask is the running sum of where training starts and stops.
                change = np.zeros(len(head) + len(body) + 1, np.int8)
                if name in trained_roles:
                    change[len(head)] += 1
                    change[len(head) + len(body)] -= 1
                ids.append([*head, *body, end])
                loss.append(np.cumsum(change).astype(bool))
            arrays = [b.column(0), b.column(1), pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "turn", "ids", "loss"])

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(rows, TURN_TYPE)


def read_back(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """``conv_id, turn, role, text, loss_text, formatted_chars`` of each formatted turn, from its ids and mask alone."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks_file)
        middle = tokens.n_vocab + 1
        names = ["conv_id", "turn", "role", "text", "loss_text", "formatted_chars"]
        for b in batches:
            out = []
            for ids, loss in zip(b.column(2), b.column(3), strict=True):
                ids = ids.values.to_pylist()
                at = ids.index(middle)
                role, text = tokens.decode(ids[1:at]), tokens.decode(ids[at + 1 : -1])
                trained = tokens.decode([k for k, on in zip(ids, loss.values.to_pylist(), strict=True) if on])
                out.append((restored(role), restored(text), restored(trained), len(role) + len(text) + len("".join(CONTROLS))))
            columns = list(zip(*out, strict=True)) if out else [[]] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *arrays], names)

    rows_type = "conv_id long, turn long, role string, text string, loss_text string, formatted_chars long"
    return formatted.mapInArrow(rows, rows_type)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation a digest of all its turns and one of all trained text.

    Turns are taken in order and hashed as they pass, so a conversation of any
    length takes little memory; its digest is one after the other by nature.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, state = object(), None

        def result(done: list) -> pa.RecordBatch:
            columns = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def closed() -> tuple:
            n, whole, chars, trained, size = state
            return current, n, whole.hexdigest(), chars, trained.hexdigest(), size

        for b in batches:
            done = []
            for conv_id, role, text, loss_text, size in zip(*(b.column(k).to_pylist() for k in (0, 2, 3, 4, 5)), strict=True):
                if conv_id != current:
                    if state:
                        done.append(closed())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss_text)
                state[3].update(loss_text.encode())
                state[4] += size
            if done:
                yield result(done)
        if state:
            yield result([closed()])

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows_type = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return in_order.mapInArrow(rows, rows_type)
