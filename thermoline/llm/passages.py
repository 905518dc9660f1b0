"""Passages that repeat across documents, wherever they stand in a text.

Texts are cut into pieces at points that their own words set: of every
``WINDOW`` neighbouring five-word shingles the one with the smallest hash starts a
piece.  A passage is therefore cut alike wherever it stands, and a piece that an
earlier document has too is a repeated one.  Repeated pieces in a row are one
passage, which is followed to both sides as far as some other document has the
same words there.

Lines too short to hold a whole piece are compared as they are: their MinHash
bands must occur in several documents, equal lines become one, similar ones are
joined and verified on their shingles, and linked lines form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.llm.jaccard import passes, runs_needed, similar_texts, slot_filter
from thermoline.llm.text import mixed, shingles, windowed, words
from thermoline.sources.tables import stored

#: Shingles of which one starts a piece.
WINDOW = 10
#: Words in a shingle.
SHINGLE = 5
#: Words from which on a passage always holds a whole piece.
LEAST = 2 * WINDOW + SHINGLE - 1
#: Values that a task gathers before it hands them on.
BLOCK = 1 << 17
#: Bits of the filters for pieces and bands that occur in several documents.
FILTER_BITS = 1 << 26

_POWERS = np.cumprod(np.full(WINDOW + 1, np.uint64(0x9E3779B97F4A7C15)))
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cuts(s: np.ndarray) -> np.ndarray:
    """Places among a text's shingles at which pieces start; none in a text too short for a passage."""
    if len(s) < 2 * WINDOW:
        return np.zeros(0, np.int64)
    low = windowed(s, WINDOW, np.minimum)
    # A shingle is the smallest of some window when no window around it has only smaller ones.
    around = np.concatenate([np.zeros(WINDOW - 1, np.uint64), low, np.zeros(WINDOW - 1, np.uint64)])
    return np.flatnonzero(windowed(around, WINDOW, np.maximum) == s)


def pieces(s: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for the content of each piece."""
    return np.add.reduceat(mixed(s * np.uint64(3)), at).view(np.int64) if len(at) else at


def short_lines(text: bytes, first: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of each line with a shingle but too short for a passage, and its shingles.

    The last shingle is repeated up to a common length, which leaves the set as it is.
    """
    line = np.cumsum(np.frombuffer(text, np.uint8) == 0x0A)[first] if len(first) else first
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    n = np.diff(starts, append=len(first))
    short = (n >= SHINGLE) & (n < LEAST)
    starts, n = starts[short], n[short]
    if not len(starts):
        return starts, starts, np.zeros((0, LEAST - SHINGLE), np.uint64)
    return starts, starts + n - 1, s[starts[:, None] + np.minimum(np.arange(LEAST - SHINGLE), n[:, None] - SHINGLE)]


def sampled(members: np.ndarray, functions: int) -> np.ndarray:
    """Per line and hash function the smallest hash."""
    return np.stack([mixed((members * f).min(axis=1)) for f in _FACTORS[:functions]], axis=1).view(np.int64)


def _characters(data: bytes) -> np.ndarray:
    """Characters before each byte of a text and before its end."""
    return np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """One batch of the documents' columns; a matrix becomes a column of lists."""
    columns = []
    for parts, field in zip(zip(*rows, strict=True), schema, strict=True):
        x = np.concatenate(parts)
        if x.ndim == 2:
            ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel(), field.type.value_type)))
        else:
            columns.append(pa.array(x, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _read(docs: DataFrame, found_in, schema: pa.Schema, types: str) -> DataFrame:
    """The rows that ``found_in`` finds in each document's ``(id, text, word hashes, first bytes, ends, shingles)``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, held = [], 0
            for owner, value in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                text = value.as_py() or ""
                hashes, first, after = words(text)
                columns = found_in(owner, text.encode("utf-8", "surrogatepass"), hashes, first, after, shingles(hashes, SHINGLE))
                if len(columns[0]):
                    found.append(columns)
                    held += len(columns[0])
                if held > BLOCK:
                    yield _table(found, schema)
                    found, held = [], 0
            if found:
                yield _table(found, schema)

    return docs.select("doc_id", "text").mapInArrow(rows, types)


def _marks(docs: DataFrame, bands: int) -> DataFrame:
    """``mark``, a piece or a band of a short line, once for each document that has it."""

    def marks(owner, data, hashes, first, after, s):
        low = sampled(short_lines(data, first, s)[2], bands)
        return (np.unique(np.concatenate([low.ravel(), pieces(s, cuts(s))])),)

    return _read(docs, marks, pa.schema([("mark", pa.int64())]), "mark long")


def _shared(docs: DataFrame, shared: np.ndarray, bands: int) -> DataFrame:
    """``owner, nth, piece, start, end, c0, c1, new, line`` of the pieces and short lines that the filter lets pass.

    ``nth`` counts a document's pieces and is -1 for lines.  ``start`` and ``end``
    are the first and last word, ``c0`` and ``c1`` the characters around them, and
    ``new`` is 1 at a document's first piece of equal ones.
    """

    def found(owner, data, hashes, first, after, s):
        at = cuts(s)
        piece = pieces(s, at)
        hit = np.flatnonzero(passes(shared, piece)) if len(at) else at
        new = np.zeros(len(at), np.int64)
        new[np.unique(piece, return_index=True)[1]] = 1
        ends = np.append(at[1:], len(s)) + SHINGLE - 2
        start, last, members = short_lines(data, first, s)
        near = np.flatnonzero(passes(shared, sampled(members, bands)).any(axis=1)) if len(start) else start
        start, last, members = start[near], last[near], members[near]
        text = [data[a:b].decode("utf-8", "replace") for a, b in zip(first[start], after[last], strict=True)]
        # Equal lines get equal numbers, which stand for them from here on.
        content = mixed(members * np.uint64(3)).sum(axis=1, dtype=np.uint64).view(np.int64)
        n, x, y = len(hit) + len(start), np.append(at[hit], start), np.append(ends[hit] if len(at) else at, last)
        chars = _characters(data) if n else np.zeros(1, np.int64)
        line = np.array([None] * len(hit) + text, object)
        nth, piece = np.append(hit, np.full(len(start), -1)), np.append(piece[hit], content)
        return np.full(n, owner), nth, piece, x, y, chars[first[x]], chars[after[y]], np.append(new[hit], np.zeros(len(start), np.int64)), line

    names = [(c, pa.int64()) for c in ("owner", "nth", "piece", "start", "end", "c0", "c1", "new")]
    types = ", ".join(f"{c} long" for c, _ in names)
    return _read(docs, found, pa.schema([*names, ("line", pa.string())]), f"{types}, line string")


def _edge(piece: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A number for one side of a piece."""
    return mixed(piece.view(np.uint64) * np.uint64(2) + np.asarray(right, np.uint64)).view(np.int64)


def _spot(owner: np.ndarray, nth: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A number for one side of a document's piece."""
    return _edge((mixed(owner.astype(np.int64).view(np.uint64)) + nth.astype(np.uint64)).view(np.int64), right)


class _Recent:
    """Tells which keys of a document may add something to the smallest and another id known for each key.

    Passages that very many documents share have the same keys in all of them.  A
    table of fixed size remembers keys; one that was forgotten counts as new.
    """

    def __init__(self, slots: int = 1 << 20):
        self.keys, self.low, self.one = np.zeros(slots, np.int64), np.zeros(slots, np.int64), np.zeros(slots, bool)

    def new(self, owner: int, keys: np.ndarray) -> np.ndarray:
        keys = np.unique(keys)
        at = keys & (len(self.keys) - 1)
        known, low = self.keys[at] == keys, self.low[at]
        second = known & self.one[at] & (low != owner)
        fresh = ~known | (owner < low) | second
        self.keys[at], self.low[at] = keys, np.where(known, np.minimum(low, owner), owner)
        self.one[at] = ~known | (self.one[at] & ~second)
        return keys[fresh]


def _edges(docs: DataFrame, wanted: np.ndarray, ends: np.ndarray) -> DataFrame:
    """``owner, nth, right, keys, chars``: what stands beside the pieces at which passages end.

    A passage goes on for ``WINDOW`` words at most, or it would hold another
    piece.  ``keys`` has a number for the piece with one, two and more of these
    words, ``chars`` the character at which it starts or ends with none, one and more.
    Only the documents' own ends have such a row; what others have beside equal
    pieces is in rows without ``chars``, each key about once in a task.
    """
    types = "owner long, nth long, right int, keys array<long>, chars array<int>"
    names = ["owner", "nth", "right", "keys", "chars"]

    def row_batch(rows: list[tuple]) -> pa.RecordBatch:
        owner, nth, right, keys, chars = zip(*rows, strict=True)
        sizes = [np.cumsum([0, *map(len, x)]).astype(np.int32) for x in (keys, chars)]
        lists = [pa.ListArray.from_arrays(pa.array(n), pa.array(np.concatenate(x), t)) for n, x, t in zip(sizes, (keys, chars), (pa.int64(), pa.int32()), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(nth), pa.array(right, pa.int32()), *lists], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = _Recent()
        for b in batches:
            found, held = [], 0
            for owner, value in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                text = value.as_py() or ""
                hashes, first, after = words(text)
                s = shingles(hashes, SHINGLE)
                at = cuts(s)
                piece, stops, chars = pieces(s, at), np.append(at[1:], len(s)) + SHINGLE - 2, None
                for right in (0, 1) if len(at) else ():
                    edge = _edge(piece, right)
                    hit = np.flatnonzero(passes(wanted, edge))
                    if not len(hit):
                        continue
                    place = (stops if right else at)[hit][:, None] + np.arange(WINDOW + 1) * (1 if right else -1)
                    there = (place >= 0) & (place < len(hashes))
                    place = np.clip(place, 0, len(hashes) - 1)
                    # Beyond the text's end no two documents agree: the keys there hold the document's own id.
                    keys = np.where(there, hashes[place], mixed(np.array([owner]).view(np.uint64)))
                    keys[:, 0] = edge[hit].view(np.uint64)
                    keys = mixed(np.cumsum(keys * _POWERS, axis=1, dtype=np.uint64))[:, 1:].view(np.int64)
                    found.append((owner, -1, right, recent.new(owner, keys[there[:, 1:]]), _NONE))
                    own = np.flatnonzero(passes(ends, _spot(np.full(len(hit), owner), hit, right)))
                    if len(own):
                        chars = _characters(text.encode("utf-8", "surrogatepass")) if chars is None else chars
                        beside = chars[(after if right else first)[place[own]]]
                        found += zip([owner] * len(own), hit[own].tolist(), [right] * len(own), keys[own], beside, strict=True)
                    held += len(own) * 20 + len(found[-1][3])
                if held > BLOCK:
                    yield row_batch(found)
                    found, held = [], 0
            if found:
                yield row_batch(found)

    return docs.select("doc_id", "text").mapInArrow(rows, types)


_NONE = np.zeros(0, np.int64)


def _numbers(ends: DataFrame, number, columns: list[str]) -> DataFrame:
    """``number`` of the columns, as a table of one column."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(number(*[np.array(c) for c in b.columns]))], ["number"])

    return ends.select(*columns).distinct().mapInArrow(rows, "number long")


def _long_passages(docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """``owner, start, end, first_id, n_docs, removed`` of the passages that hold whole pieces."""
    holders = found.groupBy("piece").agg(F.min("owner").alias("first_id"), F.sum("new").alias("n_docs"))
    holders = _stored(holders.filter("n_docs > 1"))
    # Plain shuffles on both sides, which Spark can split where a piece is very common.
    met = found.join(holders, "piece").withColumn("removed", F.col("owner") != F.col("first_id"))
    # What stays ends where the next piece is in no other document, or is removed.
    in_text = Window.partitionBy("owner").orderBy("nth")
    for name, near, step in (("open0", F.lag("nth"), -1), ("open1", F.lead("nth"), 1)):
        met = met.withColumn(name, F.coalesce(near.over(in_text) != F.col("nth") + step, F.lit(True)))
    in_row = Window.partitionBy("owner", "removed").orderBy("nth")
    met = met.withColumn("row", F.col("nth") - F.row_number().over(in_row))
    runs = met.groupBy("owner", "removed", "row").agg(
        F.min("first_id").alias("first_id"),
        F.max("n_docs").alias("n_docs"),
        F.min(F.struct("nth", "start", "c0", "piece", F.col("open0").alias("open"))).alias("left"),
        F.max(F.struct("nth", "end", "c1", "piece", F.col("open1").alias("open"))).alias("right"),
    )
    runs = _stored(runs)

    sides = [runs.select("owner", "removed", "row", F.lit(k).alias("right"), f"{side}.nth", f"{side}.piece", f"{side}.open") for k, side in enumerate(("left", "right"))]
    ends = sides[0].union(sides[1]).filter("open OR removed").drop("open")
    wanted = slot_filter(_numbers(ends, _edge, ["piece", "right"]), FILTER_BITS)
    around = _stored(_edges(docs, wanted, slot_filter(_numbers(ends, _spot, ["owner", "nth", "right"]), FILTER_BITS)))
    keys = around.filter("nth < 0").select("owner", F.explode("keys").alias("key")).groupBy("key")
    keys = _stored(keys.agg(F.min("owner").alias("low"), F.max("owner").alias("high")).filter("low < high"))
    at = ends.join(around, ["owner", "nth", "right"])
    steps = at.select("owner", "removed", "row", "right", "chars", F.posexplode("keys").alias("step", "key")).join(keys, "key")
    # What is removed must go on in an earlier document, what stays in a later one.
    steps = steps.filter((F.col("removed") & (F.col("low") < F.col("owner"))) | (~F.col("removed") & (F.col("high") > F.col("owner"))))
    more, char = F.col("step") + 1, F.get("chars", F.col("step") + 1)
    most = steps.groupBy("owner", "removed", "row").agg(
        *[f(F.when(F.col("right") == right, value)).alias(f"{name}{right}")
          for right, f in ((0, F.min), (1, F.max)) for name, value in (("char", char), ("more", more if right else -more))]
    )
    spans = runs.join(most, ["owner", "removed", "row"], "left").select(
        "owner", "removed", "first_id", "n_docs",
        F.coalesce("char0", "left.c0").alias("c0"), F.coalesce("char1", "right.c1").alias("c1"),
        (F.col("left.start") + F.coalesce("more0", F.lit(0))).alias("w0"),
        (F.col("right.end") + F.coalesce("more1", F.lit(0)) + 1).alias("w1"),
    )
    # Passages with few changed words between them are one: the shingles that both
    # texts have are most of those in the whole, if the other text is as long.
    by_word = Window.partitionBy("owner", "removed").orderBy("w0", "w1")
    last = F.lag(F.struct("w0", "w1")).over(by_word)
    less = SHINGLE - 1
    changed = F.greatest(F.col("w0") - F.col("last.w1") + less, F.lit(0))
    common = F.greatest(F.col("w1") - F.col("last.w0") - less - changed, F.lit(0))
    near = common >= threshold * (common + 2 * changed)
    spans = spans.withColumn("last", last).withColumn("passage", F.sum(F.when(near, 0).otherwise(1)).over(by_word))
    spans = spans.groupBy("owner", "removed", "passage").agg(
        F.min("c0").cast("long").alias("start"), F.max("c1").cast("long").alias("end"), F.min("first_id").alias("first_id"),
        F.max("n_docs").alias("n_docs"), (F.max("w1") - F.min("w0")).alias("words"),
    )
    return spans.filter(F.col("words") >= LEAST).select("owner", "start", "end", "first_id", "n_docs", "removed")


def _line_passages(found: DataFrame, threshold: float) -> DataFrame:
    """``owner, start, end, first_id, n_docs, removed`` of short lines like one in another document."""
    found = found.select("owner", F.col("c0").alias("start"), F.col("c1").alias("end"), F.col("piece").alias("content"), "line")
    contents = found.groupBy(F.col("content").alias("doc_id")).agg(F.first("line").alias("text"))
    names = similar_texts(_stored(contents), threshold, count_links=False)
    owned = found.join(names.select(F.col("doc_id").alias("content"), F.col("class_id").alias("class")), "content")
    owned = _stored(owned.select("owner", "start", "end", "class"))
    classes = owned.select("class", "owner").distinct().groupBy("class")
    classes = _stored(classes.agg(F.min("owner").alias("first_id"), F.count("*").alias("n_docs")).filter("n_docs > 1"))
    removed = (F.col("owner") != F.col("first_id")).alias("removed")
    return owned.join(classes, "class").select("owner", "start", "end", "first_id", "n_docs", removed)


def _stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder as a table, which takes far less room than a checkpoint."""
    return stored(df, "passages")


def repeated_passages(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The passages that documents have in common: ``doc_id, start, end, first_id, n_docs, removed``.

    ``start`` and ``end`` are characters of the text.  A passage has ``LEAST``
    words or more, each part of which another document has; a few changed words
    inside it belong to it while, by its length, the Jaccard similarity of the
    five-word shingles is ``threshold`` or more.  Shorter passages are whole lines
    of five words or more, similar by the same measure, also through others.
    Overlapping passages with the same fate are one.  What an earlier document has
    is ``removed``; the first one keeps it.  ``first_id`` is the first document with a part of it.  ``n_docs`` is the
    largest number of documents that share one of its pieces or lines.

    Documents without a common passage, among them those with null or short text,
    have no row, and what repeats only within one document isn't reported.  Columns
    other than ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    bands = runs_needed(threshold, recall)
    marks = _marks(docs, bands).groupBy("mark").count().filter("count > 1").select("mark")
    shared = slot_filter(marks, FILTER_BITS)
    found = _stored(_shared(docs, shared, bands))
    lines, long = found.filter("nth < 0"), found.filter("nth >= 0").drop("line")
    spans = _line_passages(lines, threshold).union(_long_passages(docs, long, threshold))
    # What a document loses can't be what it keeps for others.
    lost = F.max(F.when(F.col("removed"), F.col("end"))).over(Window.partitionBy("owner").orderBy("start"))
    spans = spans.withColumn("lost", lost).filter("removed OR lost IS NULL OR lost < end")
    # Passages of one document that touch each other are one.
    by_start = Window.partitionBy("owner", "removed").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    spans = spans.withColumn("run", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        spans.groupBy(F.col("owner").alias("doc_id"), "removed", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"), F.max("n_docs").alias("n_docs"))
        .select("doc_id", "start", "end", "first_id", "n_docs", "removed")
    )
