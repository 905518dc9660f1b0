"""Similarity join on word shingles: links between texts that share most of them.

Texts become sets of five-word shingles, and each set keeps a signature: per
hash function, the shingle with the smallest hash.  A path is a run of such
sampled shingles; texts on the same path share all of them.  Every run starts
from its own position of the signature.  Buckets (texts on one path) that are
small are compared pair by pair, each within one task; the largest are compared
with one of their own texts and then split along further sampled shingles.

Links are verified on the full sets.  Only the texts that met another one in a
bucket are read again for that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.graph import components
from thermoline.llm.text import mixed, shingles, words
from thermoline.sources.tables import stored

#: Sampled shingles per text.
SIGNATURE = 64
#: Texts up to which a bucket is compared pair by pair.
SMALL = 64
#: Texts, and shingles in all of them, up to which a task compares a bucket at once.
GROUP = 2000
GROUP_SHINGLES = 1 << 21
#: A larger bucket is split ``BRANCHES`` times, by ``STEP`` more sampled shingles each time.
#: Of two texts at a similarity of 0.8, all but 4 % stay together in one of these splits.
STEP = 4
BRANCHES = 6
#: Steps after which large buckets are compared part by part instead of being split again.
DEPTH = 16
#: Bits of the filter that marks the texts to read again.
FILTER_BITS = 1 << 23

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the given probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold)))


def shingle_set(text: str, size: int = 5) -> np.ndarray:
    return np.unique(shingles(words(text)[0], size))


def signature(members: np.ndarray) -> np.ndarray:
    """Per hash function the smallest value over the set, a block at a time."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(members), 4096):
        np.minimum(low, (_FACTORS[:, None] * members[None, k : k + 4096]).min(axis=1), out=low)
    return mixed(low)


def _described(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n, print, bits, sampled`` of each text with a word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for i in range(b.num_rows):
                s = shingle_set(b.column(1)[i].as_py() or "", size)
                if len(s):
                    low = signature(s)
                    bits = np.packbits((low & np.uint64(1)).astype(bool)).view(np.int64)[0]
                    whole = mixed(s ^ np.uint64(len(s))).sum(dtype=np.uint64)
                    sampled = low.view(np.int64).astype(np.int32)
                    out.append((b.column(0)[i].as_py(), len(s), int(whole.view(np.int64)), int(bits), sampled))
            names = ["doc_id", "n", "print", "bits", "sampled"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    return docs.mapInArrow(rows, "doc_id long, n long, print long, bits long, sampled array<int>")


def slot_filter(values: DataFrame, bits: int) -> np.ndarray:
    """A bit for each value of the one column modulo ``bits``, a power of two: a filter of fixed size."""
    slot = (F.pmod(F.col(values.columns[0]), F.lit(bits)) + 1).alias("slot")
    maps = (
        values.select(slot)
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("map"))
    )
    marked = np.zeros(bits // 8, np.uint8)
    for bucket, packed in maps.toLocalIterator():
        marked[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(packed, np.uint8)
    return marked


def passes(marked: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values the filter lets pass: all that it was built from, and few others."""
    slots = values.astype(np.int64) & (len(marked) * 8 - 1)
    return (marked[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _sets(docs: DataFrame, wanted: np.ndarray, size: int) -> DataFrame:
    """``doc_id, members`` of the texts that the filter lets pass."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in np.flatnonzero(passes(wanted, b.column(0).to_numpy())):
                members = shingle_set(b.column(1)[int(i)].as_py() or "", size).view(np.int64)
                if len(members):
                    ids = pa.array([b.column(0)[int(i)].as_py()], pa.int64())
                    yield pa.RecordBatch.from_arrays([ids, pa.array([members], pa.list_(pa.int64()))], ["doc_id", "members"])

    return docs.filter("doc_id IS NOT NULL").mapInArrow(rows, "doc_id long, members array<long>")


def _may_match(threshold: float) -> Column:
    """Whether texts ``x`` and ``y`` can reach the threshold, by size and by one bit per hash function.

    At the threshold a bit differs with probability ``(1 - threshold) / 2``;
    five standard deviations more are allowed.
    """
    p = (1 - threshold) / 2
    most = math.ceil(SIGNATURE * p + 5 * math.sqrt(SIGNATURE * p * (1 - p)))
    near_size = F.least("x.n", "y.n") >= threshold * F.greatest("x.n", "y.n")
    return near_size & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= most)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose sets have at least the threshold's Jaccard similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("members").alias("p"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("members").alias("q"))
    common = F.size(F.array_intersect("p", "q"))
    similar = common >= threshold * (F.size("p") + F.size("q") - common)
    return pairs.select("a", "b").distinct().join(left, "a").join(right, "b").filter(similar).select("a", "b").checkpoint()


def _buckets(rows: DataFrame) -> DataFrame:
    """The rows that share their path with another, with the number of rows and shingles on it."""
    sizes = rows.groupBy("path").agg(F.count("*").alias("on_path"), F.sum("n").alias("shingles"))
    sizes = sizes.filter("on_path > 1").checkpoint()
    return stored(rows.join(sizes, "path"), "buckets")


def _small_pairs(some: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``some`` texts with those on the same path, unless known to be in one group."""
    x, y = some.alias("x"), rows.alias("y")
    same_path = (F.col("x.path") == F.col("y.path")) & (F.col("x.doc_id") != F.col("y.doc_id"))
    return x.join(y, same_path & (F.col("x.root") != F.col("y.root")) & _may_match(threshold)).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    )


def _rooted(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with ``root`` set to the group that their text is in by now."""
    return rows.drop("root").join(groups, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))


def _similar(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a table's texts, and which of them are similar, compared on the full sets."""
    ids = table.column("doc_id").to_numpy()
    lists = table.column("members").combine_chunks()
    n = np.diff(lists.offsets.to_numpy())
    _, column, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), n)
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        holds = np.zeros((len(ids), 2048), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    return ids, common >= threshold * (n[:, None] + n[None, :] - common) - 1e-3


def joined(table: pa.Table, threshold: float) -> pa.Table:
    """Links that hold together the groups of similar texts in one bucket."""
    ids, similar = _similar(table, threshold)
    found, unseen = [], np.ones(len(ids), bool)
    for first in range(len(ids)):
        reached = [first] if unseen[first] else []
        unseen[first] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(similar[at] & unseen)
            unseen[new] = False
            found += [(min(ids[at], ids[k]), max(ids[at], ids[k])) for k in new]
            reached += new.tolist()
    a, b = zip(*found, strict=True) if found else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _parts(texts: Column, shingles: Column) -> Column:
    """Parts into which texts are cut so that two of them fit into one task."""
    return F.ceil(F.greatest(texts / (GROUP / 2), shingles / (GROUP_SHINGLES / 2))).cast("int").alias("parts")


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """``key, doc_id, part, low, high``: each row in every pair of ``parts`` that its own part belongs to."""
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    placed = rows.select("doc_id", key, part, other)
    return placed.select(key, "doc_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _link_counts(classes: DataFrame, texts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``first_id, n_links``: to how many texts each text of a class is similar.

    Classes are cut into parts, and each two parts are compared in one task,
    which returns counts, not pairs.
    """
    members = classes.join(texts.select(F.col("doc_id").alias("first_id"), "n"), "first_id")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"), _parts(F.count("*"), F.sum("n"))).checkpoint()
    members = members.join(sizes, "component")
    placed = _in_blocks(members.filter("size > 2").withColumnRenamed("first_id", "doc_id"), "component")

    def counted(table: pa.Table) -> pa.Table:
        ids, similar = _similar(table, threshold)
        part = table.column("part").to_numpy()
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            similar &= part[:, None] != part[None, :]
        else:
            np.fill_diagonal(similar, False)
        return pa.table({"first_id": pa.array(ids, pa.int64()), "n_links": pa.array(similar.sum(axis=1), pa.int64())})

    found = placed.join(sets, "doc_id").groupBy("component", "low", "high").applyInArrow(counted, "first_id long, n_links long")
    found = found.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    # Two texts that are a class are linked to each other.
    return found.union(members.filter("size = 2").select("first_id", F.lit(1).cast("long")))


def similar_texts(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.998, size: int = 5, count_links: bool = True
) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_copies``.

    Two texts are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``threshold`` or more.  Texts that are linked, also
    through others, are one class, named by its smallest ``doc_id``.  ``n_copies``
    counts the documents with exactly this set, ``n_links`` the different texts
    of its class that this one is similar to; without ``count_links`` it is null.

    A text of fewer than ``size`` words is one shingle.  A null text or one
    without words is in a class of its own.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    described = _described(docs, size).checkpoint()
    copies = (
        described.groupBy("n", "print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")).checkpoint()
    )
    texts = described.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").checkpoint()

    runs = range(runs_needed(threshold, recall))
    starts = F.explode(F.array(*[F.xxhash64(F.lit(r), F.col("sampled")[r]) for r in runs])).alias("path")
    met = _buckets(texts.select("doc_id", "n", "bits", F.col("doc_id").alias("root"), starts))
    large = met.filter(F.col("on_path") > SMALL)
    small = met.filter(F.col("on_path") <= SMALL)
    pairs = _small_pairs(small, small, threshold).distinct().checkpoint()
    again = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(large.select("doc_id"))
    sets = _sets(docs, slot_filter(again, FILTER_BITS), size).checkpoint()
    links = _verified(pairs, sets, threshold)

    depth = 0
    while large.take(1):
        depth += 1
        if depth > DEPTH:
            placed = _in_blocks(large.withColumn("parts", _parts(F.col("on_path"), F.col("shingles"))), "path")
            blocks = placed.join(sets, "doc_id").groupBy("path", "low", "high")
            links = links.union(blocks.applyInArrow(lambda t: joined(t, threshold), "a long, b long").checkpoint())
            break
        fits = (F.col("on_path") <= GROUP) & (F.col("shingles") <= GROUP_SHINGLES)
        bucket = large.filter(fits).select("path", "doc_id").join(sets, "doc_id").groupBy("path")
        links = links.union(bucket.applyInArrow(lambda t: joined(t, threshold), "a long, b long").checkpoint())
        large = large.filter(~fits)
        if not large.take(1):
            break
        # One text of each bucket, another one on each path, is compared with all.
        # Texts in the group of that one need no further comparison on this path.
        order = F.struct(F.xxhash64("path", "doc_id").alias("h"), "doc_id", "n", "bits", "root")
        leaders = large.groupBy("path").agg(F.min(order).alias("y")).select("path", "y.*").checkpoint()
        stars = large.alias("x").join(leaders.alias("y"), "path").filter("x.root <> y.root").filter(_may_match(threshold))
        ends = F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
        links = stored(links.union(_verified(stars.select(*ends), sets, threshold)).distinct(), "links")
        groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("root"))
        rows = _rooted(large, groups)
        led = _rooted(leaders, groups).select("path", F.col("root").alias("led_by"))
        rows = rows.join(led, "path").withColumn("apart", F.col("root") != F.col("led_by")).checkpoint()
        apart = rows.groupBy("path").agg(F.count_if("apart").alias("n_apart")).filter("n_apart > 0").checkpoint()
        # A few texts apart from the rest are compared with the whole bucket.
        left = rows.join(apart.filter(F.col("n_apart") <= SMALL), "path").checkpoint()
        links = links.union(_verified(_small_pairs(left.filter("apart"), left, threshold), sets, threshold))
        branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch")
        split = (
            rows.join(apart.filter(F.col("n_apart") > SMALL), "path", "left_semi")
            .select("doc_id", "n", "bits", "root", "path", branch)
            .join(texts.select("doc_id", "sampled"), "doc_id")
        )
        at = [F.pmod(F.xxhash64("path", "branch", F.lit(k)), F.lit(SIGNATURE)).cast("int") for k in range(STEP)]
        longer = F.xxhash64("path", "branch", *[F.get("sampled", k) for k in at]).alias("path")
        split = split.select("doc_id", "n", "bits", "root", longer)
        large = _buckets(split)

    links = links.distinct().checkpoint()
    classes = components(links).select(F.col("node").alias("first_id"), "component")
    if count_links:
        ends = _link_counts(classes, texts, sets, threshold)
    else:
        ends = classes.select("first_id", F.lit(None).cast("long").alias("n_links"))
    groups = copies.join(classes, "first_id", "left").join(ends, "first_id", "left").checkpoint()
    members = described.select("doc_id", "n", "print").join(groups, ["n", "print"])
    return (
        docs.select("doc_id")
        .join(members, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("component", "first_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0 if count_links else None)).alias("n_links"),
            F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        )
    )
