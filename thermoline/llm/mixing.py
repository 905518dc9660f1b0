"""Mixing documents to target weights for source, language and topic.

Token counts per source, language and topic are raked: scaled to the targets of
one dimension after the other until all of them hold.  What a cell should give
against what it has is the probability with which its documents are taken.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.text import words

#: Topics, and slots that words are hashed to for them.
TOPICS = 6
SLOTS = 1024
#: Rounds after which the topics' centres stay where they are.
LEARNING_ROUNDS = 20
ROUNDS = 30
#: Steps in which targets beyond what a value has are shared out.
LIMIT_STEPS = 8
#: Cells up to which they are raked in memory; more are raked as a table.
CELLS = 1 << 16
#: Stands for all values that have no target of their own; the others have a "=" before them.
OTHER = "*"


def _used_words(docs: DataFrame) -> DataFrame:
    """``doc_id, wait, slots, used`` of each text with a word: its word slots and how much it uses each of them.

    ``wait`` is an exponential draw that depends on the id alone.
    """
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    names = ["doc_id", "wait", "slots", "used"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = [np.bincount((words(t.as_py() or "")[0] % np.uint64(SLOTS)).astype(np.int64)) for t in b.column(2)]
            slots = [np.flatnonzero(c) for c in counts]
            used = [np.log1p(c[s]).astype("<f4").tobytes() for c, s in zip(counts, slots, strict=True)]
            packed = pa.array([s.astype("<u2").tobytes() for s in slots], pa.binary())
            found = pa.RecordBatch.from_arrays([*b.columns[:2], packed, pa.array(used, pa.binary())], names)
            yield found.filter(pa.array([len(s) > 0 for s in slots], pa.bool_()))

    return docs.select("doc_id", (-F.log(draw)).alias("wait"), "text").mapInArrow(
        rows, "doc_id long, wait double, slots binary, used binary"
    )


def _unpacked(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots of all texts of a batch, one after the other, how much they are used, and where each text starts."""
    slots, used = b.column("slots").to_pylist(), b.column("used").to_pylist()
    sizes = np.array([len(s) // 2 for s in slots], np.int64)
    return np.frombuffer(b"".join(slots), "<u2").astype(np.int64), np.frombuffer(b"".join(used), "<f4"), np.cumsum(sizes) - sizes


def _compared(b: pa.RecordBatch, rarity: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots, weights of length 1 for each text, sizes of the texts, and their likeness to each centre."""
    slots, used, starts = _unpacked(b)
    sizes = np.diff(starts, append=len(slots))
    x = used * rarity[slots]
    x /= np.repeat(np.maximum(1e-6, np.sqrt(np.add.reduceat(x * x, starts))), sizes)
    return slots, x, sizes, np.array([np.add.reduceat(x * c[slots], starts) for c in centres]).reshape(len(centres), len(sizes))


def _summed(rows: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of the ``size`` whole numbers that ``of`` gives for each batch; exact, so in any order."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(b).astype(np.int64) for b in batches if b.num_rows), np.zeros(size, np.int64))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(total[places])], ["place", "total"])

    whole = np.zeros(size, np.int64)
    for place, total in rows.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        whole[place] = total
    return whole


def _start(rows: DataFrame, rarity: np.ndarray, centres: np.ndarray) -> np.ndarray | None:
    """The weights of one text, drawn from all with odds by its distance from the nearest centre."""

    def soonest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                likeness = _compared(b, rarity, centres)[3].max(axis=0, initial=0)
                waits = b.column("wait").to_numpy() / np.maximum(1e-6, 1 - likeness)
                k = int(waits.argmin())
                yield b.slice(k, 1).set_column(1, "wait", pa.array(waits[k : k + 1]))

    found = rows.mapInArrow(soonest, rows.schema).orderBy("wait", "doc_id").first()
    if found is None:
        return None
    slots, x, _, _ = _compared(pa.RecordBatch.from_pylist([found.asDict()]), rarity, centres)
    return np.bincount(slots, x, SLOTS).astype(np.float32)


def learn_topics(docs: DataFrame, topics: int = TOPICS, rounds: int = LEARNING_ROUNDS) -> np.ndarray:
    """Weights of each word slot for each topic: clusters of all documents by the words used.

    Rare words weigh more.  Each round puts every document to its nearest centre
    and moves the centres to the mean of theirs, until they stay where they are.
    """
    rows = _used_words(docs).checkpoint()
    uses = _summed(rows, lambda b: np.bincount(_unpacked(b)[0], minlength=SLOTS), SLOTS)
    rarity = np.log((1 + rows.count()) / (1 + uses)).astype(np.float32)
    centres = np.zeros((0, SLOTS), np.float32)
    while len(centres) < topics and (start := _start(rows, rarity, centres)) is not None:
        centres = np.vstack([centres, start])
    for _ in range(rounds if len(centres) else 0):

        def moved(b: pa.RecordBatch, centres: np.ndarray = centres) -> np.ndarray:
            slots, x, sizes, likeness = _compared(b, rarity, centres)
            places = np.repeat(likeness.argmax(axis=0), sizes) * SLOTS + slots
            return np.bincount(places, np.rint(x * np.float32(1 << 20)), centres.size)

        total = _summed(rows, moved, centres.size).reshape(centres.shape)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        before, centres = centres, np.where(length > 0, total / np.maximum(1, length), centres).astype(np.float32)
        if np.array_equal(before, centres):
            break
    return np.vstack([centres * rarity, np.zeros((topics - len(centres), SLOTS), np.float32)]).T.copy()


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``doc_id, source, lang, topic, tokens``: the nearest topic of each text and its number of words."""
    names = ["doc_id", "source", "lang", "topic", "tokens"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            topics, tokens = [], []
            for t in b.column(3):
                slots = (words(t.as_py() or "")[0] % np.uint64(SLOTS)).astype(np.int64)
                used = np.log1p(np.bincount(slots, minlength=SLOTS).astype(np.float32))
                topics.append(str(int((used @ centres).argmax())))
                tokens.append(len(slots))
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(topics, pa.string()), pa.array(tokens, pa.int64())], names)

    rows_type = "doc_id long, source string, lang string, topic string, tokens long"
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(rows, rows_type)


def tempered(
    rows: DataFrame, names: tuple[str, ...], power: float = 0.7, most: float | None = None
) -> dict[str, DataFrame]:
    """Target shares ``group, target`` that favour what is rare: tokens of each value raised to ``power``.

    With ``most``, no value gets more than so many times the share that it has,
    and what that leaves goes to the others.  A sample that keeps a large part of
    all tokens could not reach higher targets, since no value can give more than
    it has.  Null is a value like others.
    """
    targets = {}
    for name in names:
        sums = rows.groupBy(_group(name).alias("group")).agg(F.sum("tokens").alias("n")).filter("n > 0")
        found = sums.select("group", "n", F.pow("n", F.lit(power)).alias("target")).checkpoint()
        if most is None:
            targets[name] = found.select("group", "target")
            continue
        total, weight = found.agg(F.sum("n"), F.sum("target")).first()
        limit = F.col("n") * (most / (total or 1))
        scale = 1.0 / (weight or 1)
        # Each step takes values at their limit out of the sharing; a few steps are enough.
        for _ in range(LIMIT_STEPS):
            full = F.col("target") * scale >= limit
            held, free = found.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("target")))).first()
            if not held or not free or math.isclose(scale, (1 - held) / free):
                break
            scale = (1 - held) / free
        targets[name] = found.select("group", F.least(F.col("target") * scale, limit).alias("target"))
    return targets


def _group(name: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(OTHER))


def raked(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], keep: float, rounds: int = ROUNDS) -> np.ndarray:
    """Tokens to take of each cell, ``keep`` of all, so that each group has its target share.

    ``groups`` has the group of each cell by dimension.  No cell gives more than
    it has; what that leaves short, other cells of its groups make up for in the
    next round.  Groups without tokens leave their share to the others.
    """
    x, total = tokens * keep, tokens.sum() * keep
    for _ in range(rounds):
        for group, target in zip(groups, targets, strict=True):
            have = np.bincount(group, x, len(target))
            wanted = np.where(have > 0, target, 0)
            x = np.minimum(tokens, x * (total * wanted / max(1e-12, wanted.sum()) / np.maximum(have, 1e-12))[group])
    return x


def raked_table(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float, rounds: int = ROUNDS) -> DataFrame:
    """Like ``raked`` for any number of cells and groups: ``cells`` with the tokens to take of each, ``x``."""
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * keep
    goals = {}
    for name, target in targets.items():
        there = cells.filter("tokens > 0").select(F.col(f"of_{name}").alias("group")).distinct()
        found = target.join(there, "group").checkpoint()
        whole = max(1e-12, found.agg(F.sum("target")).first()[0] or 0)
        goals[name] = found.select(F.col("group").alias(f"of_{name}"), (F.col("target") * (total / whole)).alias("goal"))
    x = cells.withColumn("x", F.col("tokens") * F.lit(float(keep)))
    for _ in range(rounds):
        for name, goal in goals.items():
            key = f"of_{name}"
            have = x.groupBy(key).agg(F.sum("x").alias("have")).join(goal, key)
            factor = have.select(key, (F.col("goal") / F.greatest("have", F.lit(1e-12))).alias("factor"))
            taken = F.least(F.col("tokens").cast("double"), F.col("x") * F.coalesce("factor", F.lit(0.0)))
            x = x.join(factor, key, "left").select(*cells.columns, taken.alias("x")).checkpoint()
    return x


def mixed_sample(
    rows: DataFrame, targets: Mapping[str, Mapping[str, float] | DataFrame], keep: float = 0.8, seed: int = 0
) -> DataFrame:
    """The ``rows (doc_id, tokens, ...)`` with ``probability`` and ``sampled``.

    ``targets`` gives, for each dimension (a column of ``rows``), the share of
    tokens by value, or a table of shares as from ``tempered``.  Values that a
    mapping doesn't name, null among them, have what is left together, in their
    present proportions.  About ``keep`` of all tokens are taken.  A document's
    draw depends on its id and the seed alone.  Documents without tokens are
    taken like others of their cell.
    """
    spark, shares, groups = rows.sparkSession, {}, []
    for name, given in targets.items():
        group = _group(name)
        if not isinstance(given, DataFrame):
            group = F.when(F.col(name).isin(*given), group).otherwise(F.lit(OTHER))
            named = [(f"={value}", float(share)) for value, share in given.items()]
            given = spark.createDataFrame([*named, (OTHER, max(0.0, 1.0 - sum(given.values())))], "group string, target double")
        shares[name] = given
        groups.append(group.alias(f"of_{name}"))
    keys = [f"of_{name}" for name in targets]
    cells = rows.select("tokens", *groups).groupBy(*keys).agg(F.sum("tokens").alias("tokens")).checkpoint()
    if cells.count() <= CELLS:
        known = cells.toPandas()
        tokens, codes, wanted = known["tokens"].to_numpy(float), [], []
        for name, key in zip(targets, keys, strict=True):
            # Only groups that have a cell, so there are no more than cells.
            there = shares[name].join(cells.select(F.col(key).alias("group")).distinct(), "group").collect()
            found = {r["group"]: r["target"] for r in there}
            code, values = pd.factorize(known[key])
            codes.append(code)
            wanted.append(np.array([found.get(v, 0.0) for v in values]))
        known["x"] = raked(tokens, codes, wanted, keep)
        schema = ", ".join(f"{k} string" for k in keys) + ", tokens long, x double"
        known = F.broadcast(spark.createDataFrame([tuple(r) for r in known[[*keys, "tokens", "x"]].itertuples(index=False)], schema))
    else:
        known = raked_table(cells, shares, keep)
    probability = F.when(F.col("tokens") > 0, F.col("x") / F.col("tokens")).otherwise(F.lit(float(keep)))
    known = known.select(*keys, probability.alias("probability"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    marked = rows.select("*", *groups).join(known, keys).drop(*keys)
    return marked.withColumn("sampled", draw < F.col("probability"))
